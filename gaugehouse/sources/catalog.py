"""Helpers for exposing data to SQL users as temporary and catalog views."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugehouse.functions.literals import text_literal


def register_view(df: DataFrame, name: str, *, replace: bool = False) -> DataFrame:
    """Register `df` as a temporary view. Fails if the view exists, unless `replace` is set."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df.sparkSession.table(name)


def define_view(
    spark: SparkSession,
    name: str,
    query: str,
    description: str,
    *,
    columns: Mapping[str, str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Create a catalog view with `description` as its comment. `query` is evaluated on every read.

    If given, `columns` must map every view column to its comment, in order.
    """
    create_clause = "CREATE OR REPLACE" if replace else "CREATE"
    comments = [
        f"{column} COMMENT {text_literal(text)}"
        for column, text in (columns or {}).items()
    ]
    column_list = f"({', '.join(comments)})" if comments else ""
    spark.sql(
        f"{create_clause} VIEW IDENTIFIER({text_literal(name)}) {column_list} "
        f"COMMENT {text_literal(description)} AS {query}"
    )
    return spark.table(name)


def parquet_relation(path: str) -> str:
    """Return the `FROM` clause table reference for the Parquet data at `path`."""
    return f"parquet.`{path.replace('`', '``')}`"


def build_parquet_query(paths: Sequence[str], schema: StructType) -> str:
    """Build a query that selects the schema's columns from all the Parquet data at `paths`."""
    queries = (
        f"SELECT {', '.join(schema.names)} FROM {parquet_relation(path)}"
        for path in paths
    )
    return " UNION ALL ".join(queries) or build_empty_query(schema)


def build_empty_query(schema: StructType) -> str:
    """Build a query for an empty relation, which the optimizer removes from joins and unions."""
    null_columns = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"
