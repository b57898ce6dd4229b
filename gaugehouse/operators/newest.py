"""Deduplicate rows by keeping the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import aggregate


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Null keys group together.

    Nulls sort first and the remaining columns break ties, so the result is deterministic. Using an
    aggregate instead of a window lets each task reduce a hot key to one row before the shuffle.
    `count_as` names an optional column with the number of input rows for the key.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    count_aggs = {count_as: "count(*)"} if count_as else {}
    # This aggregate sorts its input, and a hash compares faster than ids with a common prefix.
    group_exprs = [f"hash({', '.join(key)}) AS key_hash", *key]
    latest_df = aggregate(
        df, group_exprs, newest=f"max(struct({', '.join(sort_cols)}))", **count_aggs
    )
    output_cols = [name if name in key else f"newest.{name}" for name in df.columns]
    return latest_df.selectExpr(*output_cols, *count_aggs)
