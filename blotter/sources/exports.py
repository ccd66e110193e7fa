"""Read CSV files as raw lines, so that every malformed line can be traced and quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordering import with_row_id


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return `line_id`, `file_name` and `line_text` for every line. IDs increase by file path, then by line."""
    lines_df = spark.read.text(folder).select(
        F.col("value").alias("line_text"),
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    numbered_df = with_row_id(
        lines_df, ["file_path", "file_block_start", "read_order"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line_text")
