"""A maintenance job that keeps loads and reads efficient in a live warehouse."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import utc_date
from gaugehouse.functions.literals import instant_literal
from gaugehouse.functions.numbers import is_finite
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.plans.landing.compaction import compact_landing
from gaugehouse.plans.warehouse.backfill_loop import BackfillLoop
from gaugehouse.plans.warehouse.cycle import DailyCycle
from gaugehouse.plans.warehouse.loads import Warehouse
from gaugehouse.plans.warehouse.maintenance import cluster_facts
from gaugehouse.sources.files import Folder, StorageUsage
from gaugehouse.sources.table import Table

SMALL_WRITE_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class TableStorageStats:
    """Storage used by a table's own data, live or unused, and its remaining unused folders."""

    path: str
    before: StorageUsage
    after: StorageUsage
    unused_folders: list[str]


def run_maintenance(
    warehouse: Warehouse, *, expire: bool = False, keep_since: datetime | None = None
) -> list[TableStorageStats]:
    """Compact landing, cluster the facts, and compact the small writes of every table.

    Each step is a single commit that does not affect load results, so the job is safe to interrupt
    and rerun. Landing compaction drops superseded messages, which a rollback could have restored.
    Messages published at or after `keep_since` supersede nothing, so they can still be rolled back.

    With `expire`, unused folders written by this process are deleted. Folders from earlier runs
    are only reported, and are left to the storage retention policy.
    """
    jobs = warehouse, DailyCycle(warehouse), BackfillLoop(warehouse)
    tables = [table for job in jobs for table in job.tables if table.exists()]
    usage_before = list(map(_get_storage_usage, tables))

    def compact() -> None:
        exempt_filter = warehouse.is_withdrawn()
        if keep_since:
            exempt_filter = (
                f"({exempt_filter} OR publish_time >= {instant_literal(keep_since)})"
            )
        if warehouse.landing.exists():
            compact_landing(warehouse.landing.read(), warehouse.landing, exempt_filter)

    run_concurrently(warehouse.spark, compact, lambda: cluster_facts(warehouse.facts))
    for table in tables:
        table.fold(1, small_bytes=SMALL_WRITE_BYTES)
        if expire:
            table.expire()
    return [
        TableStorageStats(
            table.path, usage, _get_storage_usage(table), table.unused_folders()
        )
        for table, usage in zip(tables, usage_before, strict=True)
    ]


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Compute daily `row_count` for landing (by publish date) and facts, plus the facts' `value_sum`."""
    messages = warehouse.landing.read().selectExpr(
        "'landing' AS table_name", f"{utc_date('publish_time')} AS day_"
    )
    facts = warehouse.facts.read().selectExpr(
        "'measurement' AS table_name", "measurement_date AS day_", "measurement"
    )
    return aggregate(
        union_by_name([messages, facts]),
        ["table_name", "day_"],
        row_count="count(*)",
        value_sum=f"sum(measurement) FILTER (WHERE {is_finite('measurement')})",
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `compute_daily_totals` results by table and day."""
    return aggregate(
        union_by_name(
            [before.selectExpr("table_name", "day_", "row_count AS rows_before"), after]
        ),
        ["table_name", "day_"],
        rows_before="coalesce(sum(rows_before), 0)",
        rows_after="coalesce(sum(row_count), 0)",
        value_sum="sum(value_sum)",
    )


def _get_storage_usage(table: Table) -> StorageUsage:
    return Folder(table.spark, table.path).usage("data")
