"""Multiset operations that update keyless tables by inserting and deleting copies of whole rows."""

from pyspark.sql import DataFrame

from gaugehouse.operators.columns import aggregate

COPIES_PER_BLOCK = 10_000


def net_changes(changes_df: DataFrame, count_col: str) -> DataFrame:
    """Sum the signed `count_col` over identical rows, and drop rows whose net count is zero."""
    columns = [name for name in changes_df.columns if name != count_col]
    return aggregate(changes_df, columns, **{count_col: f"sum({count_col})"}).where(
        f"{count_col} <> 0"
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    *,
    number_as: str | None = None,
    block: int = COPIES_PER_BLOCK,
) -> DataFrame:
    """Repeat each row `count_col` times. `number_as` names an optional 1-based copy index column.

    A row's first block of copies needs no shuffle. Extra blocks are repartitioned across all cores.
    """
    columns = [name for name in df.columns if name != count_col]
    first_blocks_df = df.where(f"{count_col} > 0").selectExpr("*", "1L AS first_copy")
    extra_blocks_df = (
        df.where(f"{count_col} > {block}")
        .selectExpr(
            "*", f"explode(sequence({block + 1}L, {count_col}, {block})) AS first_copy"
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns, "first_copy"
        )
    )
    sequence_expr = (
        f"sequence(first_copy, least(first_copy + {block - 1}, {count_col}))"
    )
    return (
        first_blocks_df.union(extra_blocks_df)
        .selectExpr(*columns, f"explode({sequence_expr}) AS copy_no")
        .selectExpr(*columns, *([f"copy_no AS {number_as}"] if number_as else []))
    )


def apply_changes(df: DataFrame, changes_df: DataFrame, count_col: str) -> DataFrame:
    """Return `df` with row copies inserted or deleted by the signed `count_col` in `changes_df`."""
    combined_df = df.selectExpr("*", f"1L AS {count_col}").unionByName(changes_df)
    return repeat_rows(net_changes(combined_df, count_col), count_col)
