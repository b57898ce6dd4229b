"""Keyed merges into tables. Only the partitions that a batch touches are read or rewritten."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import (
    aggregate,
    select_with_pushdown_barrier,
    all_not_null,
)
from gaugehouse.operators.sizing import partition_for_grouping
from gaugehouse.sources.table import Step, Table


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in a batch make a merge ambiguous."""


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `n_records` counts, ignoring keys that contain nulls."""
    return aggregate(df.where(all_not_null(key)), key, n_records="count(*)").where(
        "n_records > 1"
    )


def require_unique(batch_df: DataFrame, key: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example key if the batch contains duplicate keys."""
    example = repeated_keys(batch_df, key).selectExpr("min(struct(*))").first()[0]
    if example is not None:
        raise DuplicateKeyError(
            f"the batch holds a key more than once: {example.asDict()}"
        )


def upsert_rows(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `target_df` with all matching rows updated and unmatched batch rows inserted.

    Keys that contain nulls never match. Duplicate target keys are preserved. A full outer join
    cannot split skewed keys, so this uses a left join and then inserts the unmatched keys. Both
    uses of the join need the same columns, so they share one scan and shuffle of each side.
    """
    key = list(key)
    value_cols = [name for name in target_df.columns if name not in key]
    incoming_df = batch_df.selectExpr(
        *key, f"struct({', '.join(value_cols)}) AS incoming"
    )
    non_null_key_df = incoming_df.where(all_not_null(key))
    null_key_df = incoming_df.where(f"NOT {all_not_null(key)}")
    column_exprs = {name: name for name in key} | {"matched": "incoming IS NOT NULL"}
    column_exprs |= {
        name: f"IF(incoming IS NULL, {name}, incoming.{name})" for name in value_cols
    }
    updated_df = select_with_pushdown_barrier(
        target_df.join(non_null_key_df, key, "left"), [], column_exprs
    )
    unmatched_df = non_null_key_df.join(
        updated_df.where("matched").select(key).distinct(), key, "left_anti"
    )
    inserted_df = unmatched_df.union(null_key_df).selectExpr(*key, "incoming.*")
    return updated_df.drop("matched").union(inserted_df).selectExpr(*target_df.columns)


def merge_into(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    *,
    step: Step | None = None,
    properties: Mapping[str, str] | None = None,
    grouped: bool = False,
) -> None:
    """Merge a batch into a table using `upsert_rows`, creating the table if needed.

    A batch with duplicate keys is rejected before anything is written. Set `grouped` to skip this
    check if the batch is already grouped by its key. The key must determine the table partition.
    The batch is read several times, so it should be materialized or cached.
    """
    if table.holds(step):
        return
    if not grouped:
        require_unique(batch_df, key)
    table.rewrite(
        table.partitions_of(batch_df),
        lambda target_df: upsert_rows(target_df, batch_df, key),
        step=step,
        properties=properties,
    )


def unseen(
    table: Table, batch_df: DataFrame, key: Sequence[str], target_filter: str = "true"
) -> DataFrame:
    """Deduplicate the batch by key and return the rows whose keys are not yet in the table.

    Only the batch's partitions are scanned, so rows with the same key must share a partition.
    `target_filter` narrows the scan further and must be true for every key in the batch.
    """
    existing_keys_df = (
        table.read(table.partitions_of(batch_df)).where(target_filter).selectExpr(*key)
    )
    # The join co-partitions the existing keys with the batch, so count both when sizing tasks.
    partitioned_df = partition_for_grouping(
        batch_df,
        key,
        row_count=batch_df.selectExpr(*key).union(existing_keys_df).count(),
    )
    return partitioned_df.dropDuplicates(list(key)).join(
        existing_keys_df, list(key), "left_anti"
    )


def append_new_rows(
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    *,
    step: Step | None = None,
    target_filter: str = "true",
) -> None:
    """Append one row for each batch key that is not yet in the table. See `unseen`."""
    if not table.holds(step):
        table.append(unseen(table, batch_df, key, target_filter), step=step)
