"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame

MAX_PARTITIONS = 2**31 - 1
SALT_BUCKETS = 2**14


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregate or join result for joining with a skewed DataFrame.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle.
    A side already partitioned by the join key is not reshuffled, so the hot key lands in one task.
    This coalesce merges no partitions, but hides the existing partitioning from the planner. It
    costs one shuffle of `df`, or nothing if `df` is small enough to broadcast.
    """
    return df.coalesce(MAX_PARTITIONS)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, which has one row per key, salting every key.

    Each key's rows are hashed on `spread_by` into up to `SALT_BUCKETS` buckets, and its lookup row
    is replicated only to the non-empty buckets. This adds two shuffles of the keys, but requires no
    row counts, broadcast or AQE.
    """
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {SALT_BUCKETS}) AS lane"
    )
    salted_lookup_df = (
        salted_df.select(join_key, "lane").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "lane"], how).drop("lane")
