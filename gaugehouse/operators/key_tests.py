"""Declarative uniqueness and not-null tests for table keys."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from gaugehouse.functions.literals import text_literal
from gaugehouse.operators.columns import aggregate, union_by_name
from gaugehouse.operators.sizing import partition_for_grouping

RESULT_SCHEMA = (
    "model string, test string, row_count bigint, failures bigint, passed boolean"
)

# SQL expressions that compute each test's failure count from the per-key row counts.
_FAILURE_COUNT_EXPRS = {
    "unique": "count_if(tested_key IS NOT NULL AND key_rows > 1)",
    "not_null": "coalesce(sum(key_rows) FILTER (WHERE tested_key IS NULL), 0)",
}


class KeyTestError(ValueError):
    """Raised when a table fails a required key test."""


@dataclass(frozen=True)
class KeyTest:
    """A key test for one table. `key` is a SQL expression over the table's columns."""

    model: str
    test: Literal["unique", "not_null"]
    key: str


def run_key_tests(
    models: Mapping[str, DataFrame], tests: Iterable[KeyTest]
) -> DataFrame:
    """Return one result row per test. Tests on the same key share a single scan.

    A `unique` test counts the non-null keys that occur more than once; a `not_null` test counts
    the rows whose key is null.
    """
    tests_by_key = defaultdict(list)
    for test in tests:
        tests_by_key[test.model, test.key].append(test.test)

    def check_key(model: str, key: str, test_names: list[str]) -> DataFrame:
        keys_df = partition_for_grouping(
            models[model],
            ["tested_key"],
            lambda df: df.selectExpr(f"{key} AS tested_key"),
        )
        key_counts_df = aggregate(keys_df, ["tested_key"], key_rows="count(*)")
        map_entries = ", ".join(
            f"'{name}', {_FAILURE_COUNT_EXPRS[name]}" for name in test_names
        )
        totals_df = aggregate(
            key_counts_df,
            [],
            row_count="coalesce(sum(key_rows), 0)",
            tests=f"map({map_entries})",
        )
        return totals_df.selectExpr(
            f"{text_literal(model)} AS model",
            "row_count",
            "explode(tests) AS (test, failures)",
        )

    return union_by_name(
        check_key(*model_and_key, names)
        for model_and_key, names in tests_by_key.items()
    ).selectExpr("model", "test", "row_count", "failures", "failures = 0 AS passed")


def failed_tests(results_df: DataFrame) -> list[str]:
    """Return a message for each failed test, or an empty list if all tests passed."""
    failed_rows = results_df.where("NOT passed").collect()
    return sorted(
        f"{row.model}.{row.test}: {row.failures} failures" for row in failed_rows
    )


def require_passing(results_df: DataFrame) -> None:
    """Raise `KeyTestError` unless all tests passed."""
    if failures := failed_tests(results_df):
        raise KeyTestError("; ".join(failures))
