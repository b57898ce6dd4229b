"""Size Spark tasks by row count.

Spark sizes tasks by compressed bytes. Messages and readings compress so well that one task can get
millions of rows, and sorting or hashing them exhausts its memory.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
# Expected number of rows in the skew detection sample for a key with `ROWS_PER_TASK` rows.
_SAMPLES_PER_TASK = 100


def fits_one_task(row_count: int) -> bool:
    """Return whether the rows fit in one task, in which case partitioning does not matter."""
    return row_count <= ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `ROWS_PER_TASK` rows each, rounded up to a core count multiple."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / ROWS_PER_TASK / cores), 1)


def partition_for_grouping(
    source_df: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Return `transform(source_df)`, partitioned to limit memory use when grouping by `key`.

    When most keys occur once or twice, map-side aggregation saves nothing and makes each task hold
    its whole input in memory. Large inputs are therefore shuffled into bounded partitions first.
    If a hot key would fill a partition, the shuffle is skipped in favour of map-side aggregation.
    `transform` must be row-wise; the source is counted and sampled before it to avoid its cost.
    """
    transformed_df = transform(source_df)
    row_count = source_df.count() if row_count is None else row_count
    if fits_one_task(row_count):
        return transformed_df
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_counts_df = (
        transform(source_df.sample(fraction, seed=0)).groupBy(*key).count()
    )
    if not sample_counts_df.where(
        sample_counts_df["count"] > fraction * ROWS_PER_TASK
    ).isEmpty():
        return transformed_df
    return transformed_df.repartition(
        estimate_task_count(source_df.sparkSession, row_count), *key
    )
