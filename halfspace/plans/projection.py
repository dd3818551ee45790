"""Projection helpers for expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Catalyst pushes a filter below a plain projection by inlining the projected expression at every
    reference. It cannot do this for generator output, so the columns come from a single-row generator.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in column_exprs.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
