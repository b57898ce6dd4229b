"""DataFrame operations that stay balanced and bounded under heavy key skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.columns import aggregate
from gaugehouse.sources.scratch import materialize

MAX_HOT_KEYS = 50_000
MIN_ROWS_PER_SALT = 256
MAX_LANGUAGES = 256


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    join_key: str,
    *,
    row_count: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `df` to a materialized `summary` with one row per key, salting hot keys.

    `row_count` names the summary column that holds each key's row count. Salt buckets are sized so
    that fewer than `MAX_HOT_KEYS` keys can need more than one, and only those keys are broadcast.
    """
    total_rows = (
        aggregate(summary, [], total=f"coalesce(sum({row_count}), 0)").first().total
    )
    salt_count_expr = (
        f"ceil({row_count} / {max(MIN_ROWS_PER_SALT, ceil(total_rows / MAX_HOT_KEYS))})"
    )
    hot_keys = summary.selectExpr(join_key, f"{salt_count_expr} AS lanes").where(
        "lanes > 1"
    )
    salted = df.join(F.broadcast(hot_keys), join_key, "left").selectExpr(
        *df.columns,
        f"pmod(xxhash64({', '.join(spread_by)}), coalesce(lanes, 1)) AS lane",
    )
    replicated = summary.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS lane"
    )
    return salted.join(replicated, [join_key, "lane"]).drop("lane")


def with_running_total(
    df: DataFrame, value: str, *, group: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add the inclusive running total of `value` per group. The `group` column must not be null.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    evenly and summed per partition, then offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(group, *order).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    range_keys = [group, "range_no"]
    totals = aggregate(partitioned, range_keys, total=f"sum({value})")
    # Cast back: summing decimal sums widens the type so far that further addition loses precision.
    total_type = totals.schema["total"].dataType.simpleString()
    cumsum_expr = f"CAST(sum(total) OVER (PARTITION BY {group} ORDER BY range_no) AS {total_type})"
    window = f"PARTITION BY {group}, range_no ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    return partitioned.join(
        totals.selectExpr(*range_keys, f"{cumsum_expr} - total AS shift"), range_keys
    ).selectExpr(*df.columns, f"shift + sum({value}) OVER ({window}) AS {name}")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows."""
    row_hash = F.xxhash64(*df.columns)
    # Prefilter so the final task receives on the order of `max_rows` rows, whatever the task count.
    prefiltered = df.where(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return prefiltered.distinct().orderBy(row_hash).limit(max_rows)


def count_docs_by_language(docs: DataFrame) -> dict[str, int]:
    """Return the document count for each non-null `lang`, sorted by language.

    Raises ValueError above `MAX_LANGUAGES`, which bounds every model with per-language components.
    """
    counts = (
        docs.where("lang IS NOT NULL").groupBy("lang").count().head(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return dict(sorted(counts))
