"""Stream readers and base classes for starting and resuming streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gaugehouse.sources.files import Folder
from gaugehouse.sources.schemas import column_names
from gaugehouse.sources.table import MicroBatch

# A backlog is processed in micro-batches of at most this size, each committed separately.
MAX_BATCH_BYTES = 256 * 1024**3


def create_file_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of its age on arrival."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read existing and new Parquet files at `path` as a stream with the given schema."""
    parent, _, name = path.rpartition("/")
    if parent and name and Folder(spark, parent).is_file(name):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{parent}/{{{name}}}"
    stream = create_file_reader(spark, max_batch_bytes).schema(schema).parquet(path)
    return stream.selectExpr(*column_names(schema))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root` and resumes on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that defines the stream's processing and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last commit."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as "5 minutes".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class TableJob(StreamJob):
    """A job that applies each micro-batch to tables."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it is passed to `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        """Apply a micro-batch. After a failure, the batch is replayed with the same `step`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, which also gets a new query ID.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(batch, MicroBatch(query_id, batch_id))

        return self.prepare(stream).writeStream.foreachBatch(process_batch)
