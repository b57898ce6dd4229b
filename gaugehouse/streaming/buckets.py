"""Hash bucketing of a job's tables by station, so a batch reads only the buckets it needs."""

from pyspark.sql import SparkSession

from gaugehouse.sources.files import Folder
from gaugehouse.streaming.job import TableJob

DEFAULT_BUCKETS = 8
_BUCKET_COUNT_FILE = "_buckets"


class BucketedJob(TableJob):
    """A job that hashes stations into `buckets` buckets. Use enough that each is quick to scan.

    The first job at a root persists the bucket count. Later jobs reuse it and raise ValueError if
    given a different count, which would make them look up stations in the wrong buckets.
    """

    def __init__(self, spark: SparkSession, root: str, *, buckets: int | None = None):
        super().__init__(spark, root)
        if buckets is not None and buckets < 1:
            raise ValueError("there must be at least one bucket")
        folder = Folder(spark, root)
        if not folder.exists(_BUCKET_COUNT_FILE):
            # A stream with a checkpoint but no persisted bucket count used the default.
            use_requested = buckets and not folder.exists("checkpoint")
            folder.create_text(
                _BUCKET_COUNT_FILE, str(buckets if use_requested else DEFAULT_BUCKETS)
            )
        self.buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the tables at {root} have {self.buckets} buckets, not {buckets}"
            )

    def bucket_of(self, station_id: str) -> str:
        """Return a SQL expression for a station's bucket number."""
        return f"pmod(xxhash64({station_id}), {self.buckets})"
