"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder under `data/`. A numbered manifest under `_versions/`
then lists the folders that make up the table. Until the manifest exists, readers see the previous
version, so a job can safely fail at any point and can read a table while rewriting it. Files are
never overwritten. A table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugehouse.operators.columns import union_by_name
from gaugehouse.operators.sizing import fits_one_task, estimate_task_count
from gaugehouse.sources.catalog import build_empty_query
from gaugehouse.sources.files import Folder
from gaugehouse.sources.scratch import COMPRESSION

MAX_WRITES = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Prefix of every write ID from this process. A process may only delete its own writes.
_CURRENT_WRITE_ID = f"w{uuid4().hex[:16]}"

Transform = Callable[[DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """A micro-batch identifier. A stream's batches are committed in ascending `number` order."""

    stream: str
    number: int


Step = str | MicroBatch


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first write."""

    number: int = 0
    schema: str = ""
    description: str = ""
    column_descriptions: dict[str, str] = field(default_factory=dict)
    writes: dict[str, list[str]] = field(default_factory=dict)
    """Maps each partition, such as `month=2024-03-01`, to the IDs of the writes with its rows."""
    adopted: str | None = None
    """Path of external Parquet data that is part of the table until it is first rewritten."""
    steps: list[str] = field(default_factory=list)
    """The named step of this commit. The next commit moves it to a marker file under `_steps/`."""
    batches: dict[str, int] = field(default_factory=dict)
    """The highest committed batch number of each stream."""
    properties: dict[str, str] = field(default_factory=dict)

    def scattered(self, max_writes: int) -> set[str]:
        """Return the fragmented partitions, those with more than `max_writes` writes."""
        return {
            name for name, writes in self.writes.items() if len(writes) > max_writes
        }

    def without(self, writes: Mapping[str, Collection[str]]) -> "Version":
        """Return a copy of this version that excludes the given writes from each partition."""
        remaining = {
            name: [
                write_id
                for write_id in write_ids
                if write_id not in writes.get(name, ())
            ]
            for name, write_ids in self.writes.items()
        }
        return replace(
            self, writes={name: ids for name, ids in remaining.items() if ids}
        )


class Table:
    """A versioned Parquet table at `path`.

    `partition_by` maps partition column names to SQL expressions; their values must be dates,
    numbers or plain words. Rows are shuffled by partition to produce well-sized files, unless a
    write disables `rebalance` because they are already well distributed. Given an approximate
    `row_count`, a large write is range-partitioned so that no task sorts most of a partition.

    A write may pass a `step`, a run name or a micro-batch, as an idempotency key. Steps that were
    already committed are skipped, which makes restarts safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        description: str = "",
        *,
        column_descriptions: Mapping[str, str] | None = None,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.name = self.path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema)
        self.description = description
        self.column_descriptions = dict(column_descriptions or {})
        self.partition_by = dict(partition_by or {})
        self.sort_by = list(sort_by)
        self._declared = schema

    def version(self, number: int | None = None) -> Version:
        """Load a committed version, by default the latest."""
        number = self._latest() if number is None else number
        manifest = (
            json.loads(self._folder.read_text(_version_file_path(number)))
            if number
            else {}
        )
        return Version(**manifest)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._committed(1)

    def holds(self, step: Step | None) -> bool:
        """Return whether `step` was committed in this or any earlier version."""
        if step is None:
            return False
        if isinstance(step, MicroBatch):
            return step.number <= self.version().batches.get(step.stream, -1)
        return step in self.version().steps or self._folder.exists(
            _step_file_path(step)
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        *,
        partition_columns: bool = False,
    ) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table does not exist yet.

        To prune partitions, pass `partitions`, or enable `partition_columns` and filter on those
        columns. Adopted external data is always read in full.
        """
        return self._read(self.version(), partitions, partition_columns)

    def read_written(self, after: int, up_to: int) -> DataFrame:
        """Read the rows of version `up_to` that were added or rewritten since version `after`."""
        return self._added(self.version(after), self.version(up_to))

    def appended_partitions(self, after: int, up_to: int) -> set[str]:
        """Return the partitions appended to between two versions, ignoring rewrites."""
        return {
            partition
            for old, new in pairwise(map(self.version, range(after, up_to + 1)))
            if new.adopted == old.adopted and not old.without(new.writes).writes
            for partition in new.without(old.writes).writes
        }

    def partitions_of(self, rows: DataFrame, *columns: str) -> list[str]:
        """Return existing partitions matching `rows` on the partition `columns` (default: all)."""
        existing, columns = list(self.version().writes), columns or tuple(
            self.partition_by
        )
        if not (existing and columns):
            return existing
        spec_exprs = ", ".join(
            f"concat('{name}=', coalesce(CAST({name} AS STRING), '{_NULL_PARTITION}'))"
            for name in columns
        )
        values = rows.selectExpr(
            *(f"{self.partition_by[name]} AS {name}" for name in columns)
        )
        specs_df = values.distinct().selectExpr(f"array({spec_exprs}) AS parts")
        specs = {frozenset(row.parts) for row in specs_df.collect()}
        return [
            partition
            for partition in existing
            if {
                part
                for part in partition.split("/")
                if part.partition("=")[0] in columns
            }
            in specs
        ]

    def adopt(self, source: str) -> None:
        """Register external Parquet data as the table's content without copying or modifying it."""
        external_path = Folder(self.spark, source).path
        self._commit(replace(self.version(), writes={}, adopted=external_path), None)

    def append(
        self,
        rows: DataFrame,
        *,
        step: Step | None = None,
        rebalance: bool = True,
        row_count: int = 0,
        max_writes: int = MAX_WRITES,
        fold_by: Transform | None = None,
    ) -> None:
        """Append rows, then compact with `fold` so that small writes do not accumulate."""
        if not self.holds(step):
            base = self.version()
            pending = self._with_write(base, rows, rebalance, row_count)
            # An unpartitioned write produces a file even when there are no rows.
            is_empty_write = (
                not self.partition_by and self._added(base, pending).isEmpty()
            )
            self._commit(base if is_empty_write else pending, step)
        self.fold(max_writes, fold_by)

    def replace(
        self,
        rows: DataFrame,
        *,
        step: Step | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        rebalance: bool = True,
        row_count: int = 0,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Replace all rows.

        `verify` runs on the written rows before the commit and can raise to abort it.
        """
        if self.holds(step):
            return
        truncated = replace(self.version(), writes={}, adopted=None)
        pending = self._with_write(truncated, rows, rebalance, row_count)
        if verify:
            verify(self._read(pending))
        self._commit(pending, step, properties)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Transform,
        *,
        step: Step | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Rewrite the rows of `read(partitions)` with `transform`, leaving other files as is."""
        if self.holds(step):
            return
        base = self.version()
        other_writes = {
            name: ids for name, ids in base.writes.items() if name not in partitions
        }
        retained = replace(base, writes=other_writes, adopted=None)
        self._commit(
            self._with_write(retained, transform(self._read(base, partitions))),
            step,
            properties,
        )

    def fold(
        self,
        max_writes: int,
        transform: Transform | None = None,
        *,
        small_bytes: int = 0,
    ) -> None:
        """Compact small writes in partitions with over `max_writes` writes, applying `transform`.

        A write is small if it is no larger than `small_bytes` or than all smaller writes combined.
        The latter rule rewrites a row only when its write doubles, leaving large writes alone.
        """
        base, to_compact = self.version(), {}
        for partition in base.scattered(max_writes):
            sizes = {
                write_id: self._size(write_id, partition)
                for write_id in base.writes[partition]
            }
            sorted_ids = sorted(sizes, key=sizes.get)
            cumulative_sizes = accumulate(map(sizes.get, sorted_ids[:-1]))
            for count, (write_id, preceding_bytes) in enumerate(
                zip(sorted_ids[1:], cumulative_sizes, strict=True), start=2
            ):
                if sizes[write_id] <= max(preceding_bytes, small_bytes):
                    to_compact[partition] = sorted_ids[:count]
        if to_compact:
            df = self._read(Version(writes=to_compact))
            df = (
                transform(df)
                if transform
                else df if self.partition_by else df.hint("rebalance")
            )
            self._commit(self._with_write(base.without(to_compact), df), None)

    def locations(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return paths or globs that match exactly the files `read` scans, for external readers."""
        version = self.version()
        paths = self._folders(version, partitions)
        if len(paths) > 1:
            prefix = f"{self.path}/data/"
            paths = [
                prefix
                + "{"
                + ",".join(folder.removeprefix(prefix) for folder in paths)
                + "}"
            ]
        return [*paths, version.adopted] if version.adopted else paths

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted writes, for retention cleanup."""
        if not self._folder.exists("data"):
            return []
        existing = self._folder.partition_folders("data", 1 + len(self.partition_by))
        referenced = set(self._folders(self.version()))
        return [
            path
            for name in existing
            if (path := f"{self.path}/data/{name}") not in referenced
        ]

    def expire(self) -> None:
        """Delete the `unused_folders` written by this process. Queries still reading them fail."""
        for path in self.unused_folders():
            if path.startswith(f"{self.path}/data/write={_CURRENT_WRITE_ID}"):
                self._folder.remove(path.removeprefix(f"{self.path}/"))

    def _latest(self) -> int:
        # Version numbers are consecutive, so exponential search avoids listing a long history.
        upper_bound = 1
        while self._committed(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._committed(n)
        )

    def _committed(self, number: int) -> bool:
        return self._folder.exists(_version_file_path(number))

    def _size(self, write_id: str, partition: str) -> int:
        return self._folder.usage(_data_folder_path(write_id, partition)).bytes

    def _folders(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/{_data_folder_path(write_id, partition)}"
            for partition, write_ids in version.writes.items()
            if partitions is None or partition in partitions
            for write_id in write_ids
        ]

    def _derived(self) -> dict[str, str]:
        """Return a SQL expression for each partition column that is not in the table schema."""
        derived_columns = (
            name for name in self.partition_by if name not in self.schema.names
        )
        return {
            name: f"{self.partition_by[name]} AS {name}" for name in derived_columns
        }

    def _read(
        self,
        version: Version,
        partitions: Collection[str] | None = None,
        partition_columns: bool = False,
    ) -> DataFrame:
        columns = self.schema.names
        derived = self._derived() if partition_columns else {}
        dfs = []
        if folders := self._folders(version, partitions):
            reader = self.spark.read.schema(self.schema).option(
                "basePath", f"{self.path}/data"
            )
            dfs.append(reader.parquet(*folders).selectExpr(*columns, *derived))
        if version.adopted:
            external_df = self.spark.read.schema(self.schema).parquet(version.adopted)
            dfs.append(external_df.selectExpr(*columns, *derived.values()))
        if not dfs:
            return self.spark.sql(build_empty_query(self.schema)).selectExpr(
                "*", *derived.values()
            )
        return union_by_name(dfs)

    def _added(self, old: Version, new: Version) -> DataFrame:
        external_path = None if new.adopted == old.adopted else new.adopted
        return self._read(
            replace(new.without(old.writes), adopted=external_path), None, True
        )

    def _with_write(
        self, base: Version, rows: DataFrame, rebalance: bool = True, row_count: int = 0
    ) -> Version:
        rows = rows.selectExpr(*self.schema.names).to(self.schema)
        rows = rows.selectExpr("*", *self._derived().values())
        if self.partition_by and rebalance:
            rows = self._by_partition(rows, row_count)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)

        write_id = f"{_CURRENT_WRITE_ID}{uuid4().hex[:16]}"
        folder = _data_folder_path(write_id, "")
        writer = rows.write.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{folder}", compression=COMPRESSION)

        depth = len(self.partition_by)
        partitions = self._folder.partition_folders(folder, depth) if depth else [""]
        updated_writes = {
            name: [*base.writes.get(name, []), write_id] for name in partitions
        }
        return replace(base, writes=base.writes | updated_writes)

    def _by_partition(self, rows: DataFrame, row_count: int) -> DataFrame:
        if fits_one_task(row_count):
            return rows.hint("rebalance", *self.partition_by)
        range_keys = *self.partition_by, *self.sort_by, F.xxhash64(*self.schema.names)
        return rows.repartitionByRange(
            estimate_task_count(self.spark, row_count), *range_keys
        )

    def _commit(
        self,
        pending: Version,
        step: Step | None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        for previous_step in pending.steps:
            if not self._folder.exists(_step_file_path(previous_step)):
                self._folder.create_text(_step_file_path(previous_step), previous_step)
        version = replace(
            pending,
            number=pending.number + 1,
            schema=self._declared,
            description=self.description or pending.description,
            column_descriptions=pending.column_descriptions | self.column_descriptions,
            steps=[step] if isinstance(step, str) else [],
            batches=pending.batches
            | dict([step] if isinstance(step, MicroBatch) else []),
            properties=pending.properties | dict(properties or {}),
        )
        manifest = json.dumps(asdict(version), indent=1)
        self._folder.create_text(_version_file_path(version.number), manifest)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _step_file_path(step: str) -> str:
    return f"_steps/{sha256(step.encode()).hexdigest()}"


def _data_folder_path(write_id: str, partition: str) -> str:
    return f"data/write={write_id}/{partition}".rstrip("/")
