"""Small helpers for building query plans from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(
    rows: DataFrame, group_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by columns or aliased expressions, and compute the named SQL aggregates."""
    grouped = rows.groupBy(*map(F.expr, group_by))
    return grouped.agg(*(F.expr(f"{sql} AS {name}") for name, sql in measures.items()))


def select_with_pushdown_barrier(
    rows: DataFrame, keep_cols: Sequence[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Select `keep_cols` and add expensive `column_exprs` that later filters will not recompute.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse a payload for every field reference. A generator blocks this predicate pushdown.
    """
    computed_df = rows.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    return computed_df.selectExpr(
        *keep_cols, f"inline(array(struct({', '.join(column_exprs)})))"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
