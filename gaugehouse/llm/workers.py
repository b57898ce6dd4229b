"""Run NumPy code over text on the executors, in slices of bounded size."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.llm.arrays.ragged import Ragged, lengths_to_offsets
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import create_scratch_folder

SLICE_BYTES = 2**19
SLICE_ROWS = 2**12
BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and limit the Arrow batch size.

    Spark's default batch size is too large for text. An explicit session setting is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    with _prepare_lock:
        # If the package runs from an archive, spark-submit has already distributed it.
        if spark.sparkContext not in _prepared_contexts and package_dir.is_dir():
            folder = Folder(spark, create_scratch_folder(spark))
            folder.create_file(f"{package_dir.name}.zip", _archive_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.path}/{package_dir.name}.zip")
            _prepared_contexts.add(spark.sparkContext)


def to_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes. Nulls become empty byte strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def iter_slices(texts: pa.Array, *extra_columns: pa.Array) -> Iterator[tuple]:
    """Yield slices of a batch: the texts as `Ragged` bytes and the same rows of `extra_columns`.

    A slice has at most `SLICE_ROWS` rows, and at most `SLICE_BYTES` unless it is a single text.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        )
        end = int(np.clip(byte_limit_end, start + 1, start + SLICE_ROWS))
        yield Ragged.from_binary(texts[start:end]), *(
            column[start:end] for column in extra_columns
        )
        start = end


def make_slice_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct of `schema` for each row.

    The UDF's first argument must be a non-null binary column. `func` is called on each slice from
    `iter_slices` and must return a value for every row and field.
    """
    prepare_workers(spark)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(func(*batch_slice), arrow_schema)
            for batch_slice in iter_slices(*columns)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark as nondeterministic so Catalyst does not inline the UDF into filters and run it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `input_cols` via `make_slice_udf`."""
    result_col = unused_column_name(df, "result")
    computed_df = df.withColumn(
        result_col, make_slice_udf(df.sparkSession, func, schema)(*input_cols)
    )
    field_names = computed_df.schema[result_col].dataType.names
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def summarize_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's slices to produce any number of rows, such as counts."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(*batch.columns)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(slices))

    return df.mapInArrow(process_partition, schema)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name]).cast(field.type) for field in arrow_schema]
    return pa.record_batch(arrays, schema=arrow_schema)


def _archive_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
