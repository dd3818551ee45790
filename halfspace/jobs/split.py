"""Split a text dataset into shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.operators.splits import assign_shards
from halfspace.sources.text_files import LINE_KEY, read_lines, write_text_files


def split_files(
    spark: SparkSession, input_path: str, n_shards: int, output_path: str
) -> DataFrame:
    """Write all lines, unparsed and in order, to contiguous shards named ``00``, ``01`` and so on.

    Returns the shard assignment of each line. Unused shards are written as empty files.
    """
    lines = read_lines(spark, input_path).fillna({"line_text": ""})
    assignments = assign_shards(lines, LINE_KEY, n_shards)
    n_digits = len(str(n_shards))
    file_name_expr = f"lpad(CAST(shard AS STRING), {n_digits}, '0') AS file_name"
    shards = assignments.selectExpr(
        file_name_expr, "shard_line_no AS line_no", "line_text"
    )
    file_names = spark.range(n_shards).toDF("shard").selectExpr(file_name_expr)
    write_text_files(shards, output_path, names=file_names)
    return assignments.select(*LINE_KEY, "shard", "shard_line_no", "line_text")
