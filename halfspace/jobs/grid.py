"""Load power grid cases into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace import settings
from halfspace.sources.grid_text import GridCases
from halfspace.sources.tables import write_tables


def load_cases(
    spark: SparkSession, input_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Write and return ``cases``, ``buses``, ``plants``, ``branches`` and ``measurements``."""
    with settings.override_conf(spark, settings.small_files_conf(spark)):
        cases = GridCases.read(spark, input_path)
    tables = {
        "cases": cases.summary(),
        "buses": cases.buses(),
        "plants": cases.plants(),
        "branches": cases.branches(),
        "measurements": cases.measurements(),
    }
    return write_tables(tables, output_path)
