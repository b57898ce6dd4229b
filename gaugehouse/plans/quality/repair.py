"""Enforce a unique, non-null fact key by quarantining the rows that violate it."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.columns import all_not_null
from gaugehouse.operators.key_tests import KeyTest, require_passing, run_key_tests
from gaugehouse.operators.multiset import apply_changes
from gaugehouse.operators.newest import get_latest_per_key
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import READING_KEY
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.table import Table

_COMPLETE_KEY = (
    f"IF({all_not_null(READING_KEY)}, struct({', '.join(READING_KEY)}), NULL)"
)
_TESTS = (
    KeyTest("measurement", "unique", _COMPLETE_KEY),
    KeyTest("measurement", "not_null", _COMPLETE_KEY),
)


def get_removed_facts_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for fact rows removed by repairs."""
    schema = f"{schemas.READING}, {schemas.LOAD_TIMESTAMP}, reason string"
    return Table(spark, path, schema, "Facts removed for a null or a repeated key")


def repair_fact_keys(facts: Table, quarantine: Table) -> DataFrame:
    """Deduplicate the facts by key, moving duplicates and null-key rows to `quarantine`.

    The most recently loaded row is kept, with ties broken by the highest measurement. Rows are
    written to `quarantine` before they are removed from the facts, and the repaired table must pass
    the key tests before readers see it. Returns the retained rows with their `rows_removed` count.
    """
    step = f"repair of {facts.path} version {facts.version().number}"
    df = facts.read()
    keyed_rows = df.where(all_not_null(READING_KEY))
    deduplicated = materialize(
        get_latest_per_key(
            keyed_rows, READING_KEY, ["loaded_at", "measurement"], count_as="key_rows"
        ).selectExpr(*df.columns, "key_rows - 1 AS rows_removed")
    )

    duplicate_keys = deduplicated.where("rows_removed > 0")
    candidates = keyed_rows.join(duplicate_keys, list(READING_KEY), "left_semi")
    duplicates = apply_changes(
        candidates, duplicate_keys.selectExpr(*df.columns, "-1L AS change"), "change"
    )
    null_key_rows = df.where(f"NOT {all_not_null(READING_KEY)}").selectExpr(
        "*", "'null_key' AS reason"
    )
    quarantine.append(
        null_key_rows.unionByName(
            duplicates.selectExpr("*", "'repeated_key' AS reason")
        ),
        step=step,
    )

    def verify_keys(written: DataFrame) -> None:
        require_passing(run_key_tests({"measurement": written}, _TESTS))

    facts.replace(deduplicated, verify=verify_keys)
    return deduplicated
