"""Find runs of equal values (gaps and islands) in each key's ordered history, even for hot keys.

A window partitioned by key would send a hot key to one task. Instead, rows are range-partitioned by
(key, order), which splits long histories into *segments*, and runs are found within each segment.
Only the first and last key of a partition can span other partitions, so merging segments takes at
most two correction rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.columns import aggregate
from gaugehouse.sources.scratch import materialize


def find_value_runs(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    *,
    ranges: int | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Return one row per run of consecutive rows with equal `value_cols`, using null-safe equality.

    The key must be non-null, and `order_by` must be unique within each key. The result contains
    the key, the `order_by` and `value_cols` columns of the run's first row, and:

    - `run_no`, the 1-based run number within the key, and `run_length`, the number of rows;
    - `previous`, a struct of the previous run's values, null for the first run;
    - `following`, a struct of the `order_by` columns that start the next run, null for the last.

    `ranges` sets the number of range partitions, which otherwise depends on the data size. `weight`
    is a SQL expression for the number of rows that each input row represents.
    """
    key = list(key)
    partitioned_df = df.repartitionByRange(
        *([ranges] if ranges else []), *key, *order_by
    ).selectExpr(
        *key,
        "spark_partition_id() AS range_no",
        f"struct({', '.join(order_by)}) AS start",
        f"struct({', '.join(value_cols)}) AS value",
        f"{weight} AS weight",
    )
    runs_df = materialize(_runs_within_partitions(partitioned_df, key))
    boundaries_df = F.broadcast(_summarize_partition_boundaries(runs_df, key))
    return (
        runs_df.join(boundaries_df, [*key, "range_no"], "left")
        .where("run_no > 1 OR continues IS NOT TRUE")
        .selectExpr(
            *key,
            "start.*",
            "value.*",
            "run_no + coalesce(run_shift, 0L) AS run_no",
            "run_length + IF(next_start IS NULL, coalesce(overhang, 0L), 0L) AS run_length",
            "IF(run_no = 1, value_before, previous) AS previous",
            "coalesce(next_start, start_after) AS following",
        )
    )


def _runs_within_partitions(partitioned_df: DataFrame, key: list[str]) -> DataFrame:
    segment_window = f"PARTITION BY range_no, {', '.join(key)} ORDER BY start"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        partitioned_df.selectExpr(
            "*",
            f"sum(weight) OVER ({segment_window}) - weight + 1 AS position",
            f"lag(value) OVER ({segment_window}) AS previous",
            f"sum(weight) OVER ({segment_window} {unbounded_frame}) AS piece_rows",
        )
        .where("NOT value <=> previous")
        .selectExpr(
            *partitioned_df.columns,
            "previous",
            f"row_number() OVER ({segment_window}) AS run_no",
            f"coalesce(lead(position) OVER ({segment_window}), piece_rows + 1) - position AS run_length",
            f"lead(start) OVER ({segment_window}) AS next_start",
        )
    )


def _summarize_partition_boundaries(runs_df: DataFrame, key: list[str]) -> DataFrame:
    """Compute the per-segment corrections needed to merge runs across partition boundaries."""
    key_sql = ", ".join(key)
    boundary_keys_df = aggregate(
        runs_df,
        ["range_no"],
        edges=f"array(min(struct({key_sql})), max(struct({key_sql})))",
    ).selectExpr("inline(edges)")
    segments_df = aggregate(
        runs_df.join(F.broadcast(boundary_keys_df), key, "left_semi"),
        [*key, "range_no"],
        runs="count(*)",
        piece_rows="sum(run_length)",
        head="min_by(struct(start, value, run_length, next_start), run_no)",
        last_value="max_by(value, run_no)",
    )
    cumulative_window = f"(PARTITION BY {key_sql} ORDER BY range_no)"
    following_window = f"""(PARTITION BY {key_sql} ORDER BY range_no DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # Start of the segment's first run that is not a continuation, as a row offset within the key.
    first_new_run_expr = """CASE
        WHEN NOT continues THEN named_struct('at', rows_so_far - piece_rows, 'start', head.start)
        WHEN runs > 1 THEN named_struct(
            'at', rows_so_far - piece_rows + head.run_length, 'start', head.next_start)
        END"""
    return (
        segments_df.selectExpr(
            "*",
            f"lag(last_value) OVER {cumulative_window} AS value_before",
            f"head.value <=> lag(last_value) OVER {cumulative_window} AS continues",
            f"sum(piece_rows) OVER {cumulative_window} AS rows_so_far",
        )
        .selectExpr(
            "*",
            f"sum(runs - int(continues)) OVER {cumulative_window} - runs AS run_shift",
            f"min({first_new_run_expr}) OVER {following_window} AS next_opening",
            f"sum(piece_rows) OVER {following_window} AS rows_after",
        )
        .selectExpr(
            *key,
            "range_no",
            "continues",
            "value_before",
            "run_shift",
            "next_opening.start AS start_after",
            "coalesce(next_opening.at - rows_so_far, rows_after) AS overhang",
        )
    )
