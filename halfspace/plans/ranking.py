"""Row numbering for tables and groups of any size, without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.plans.workspace import materialize
from halfspace.sources.tables import create_local_table


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row number in the given order and return the result with its row count.

    The rows are range-partitioned, sorted and checkpointed. Each row number is the row's index within
    its partition plus the row count of all preceding partitions.
    """
    with_offsets_df, (row_count,) = _with_partition_offsets(
        df, order_by, {output_col: "1"}
    )
    numbered_df = with_offsets_df.withColumn(
        output_col, F.expr(f"{output_col} + _id - _first_id")
    )
    return numbered_df.select(*df.columns, output_col), row_count


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **value_exprs: str
) -> tuple[DataFrame, list[int]]:
    """Add exclusive prefix sums of integer expressions and return the result with the grand totals."""
    with_offsets_df, totals = _with_partition_offsets(df, order_by, value_exprs)
    running_total_exprs = (
        f"{name} + sum({expr}) OVER (PARTITION BY _partition ORDER BY _id) - {expr} AS {name}"
        for name, expr in value_exprs.items()
    )
    return with_offsets_df.selectExpr(*df.columns, *running_total_exprs), totals


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    chunk: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by an integer column that is unique in the group.

    Each window partition covers only ``chunk`` consecutive values of ``order_col``, so a large group
    is distributed across many tasks.
    """
    chunk = chunk or settings.chunk_lines(df.sparkSession)
    chunked_df = df.withColumn("_chunk", F.expr(f"{order_col} DIV {chunk}"))
    offset_expr = f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY _chunk) - count AS _start"
    offsets_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .count()
        .selectExpr(*keys, "_chunk", offset_expr)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    )
    return (
        chunked_df.withColumn("_position", row_number)
        .join(offsets_df, [*keys, "_chunk"])
        .select(*df.columns, F.expr(f"_start + _position AS {output_col}"))
    )


def _with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], value_exprs: Mapping[str, str]
) -> tuple[DataFrame, list[int]]:
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _id",
        )
    )
    agg_exprs = (F.expr(f"sum({expr})") for expr in value_exprs.values())
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_id"), *agg_exprs).collect()
    )
    offsets, totals = [], [0] * len(value_exprs)
    for partition_id, first_id, *subtotals in sorted(partition_stats):
        offsets.append((partition_id, first_id, *totals))
        totals = [total + subtotal for total, subtotal in zip(totals, subtotals)]
    schema = ", ".join(
        ["_partition INT", *(f"{name} BIGINT" for name in ("_first_id", *value_exprs))]
    )
    offsets_df = create_local_table(df.sparkSession, offsets, schema)
    return sorted_df.join(F.broadcast(offsets_df), "_partition"), totals
