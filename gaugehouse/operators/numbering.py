"""Consecutive row numbering for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from gaugehouse.functions.literals import number_array_literal
from gaugehouse.operators.columns import aggregate
from gaugehouse.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, *, first: int = 1
) -> DataFrame:
    """Add a column of consecutive row numbers, ordered by `order_by` and starting at `first`.

    An unpartitioned window would move all rows to one task. Instead, rows are range-partitioned
    and numbered per partition. Only each partition's first id and size are collected, for offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = sorted(
        aggregate(
            sorted_df, ["range_no"], start="min(serial)", size="count(*)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    for partition_id, start, size in partition_stats:
        offsets[partition_id] = first - start
        first += size
    return sorted_df.selectExpr(
        *df.columns,
        f"serial + {number_array_literal(offsets, 'bigint')}[range_no] AS {output_col}",
    )
