"""Staging and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Roughly halves the size of message data compared with Spark's default codec.
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is optional only in local mode, where it defaults to the system temp directory.
    """
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_path:
        return configured_path
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder, deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary("gaugehouse")


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), *, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage and gives later joins accurate size statistics. Filters on the
    `partition_by` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.parquet(
        path, mode="append", partitionBy=list(partition_by), compression=compression
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` in a new scratch table that is deleted when the context exits.

    Unlike a cache, the data is stored as compressed Parquet, and each read gets column pruning.
    """
    spark = rows.sparkSession
    scratch_folder = Folder(spark, create_scratch_folder(spark))
    try:
        rows.write.parquet(scratch_folder.path, mode="append", compression=COMPRESSION)
        yield spark.read.schema(rows.schema).parquet(scratch_folder.path)
    finally:
        scratch_folder.remove_temporary()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors until the context exits; lost partitions are recomputed.

    The cache is populated eagerly, because concurrent readers would otherwise each compute it.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
