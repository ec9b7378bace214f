"""Read text files into DataFrames of raw lines, the input format of the loaders.

A path may be a file, a directory or a glob pattern. Spark skips empty files, as well as marker and checksum files
(names starting with ``_`` or ``.``).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join
from shelflens.workspace import materialize


def add_preceding_sums(
    sizes: DataFrame, order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add exclusive prefix sums to a DataFrame with one row per file or input split.

    The sums are computed on the driver, which already holds the list of files and splits.
    """
    table = sizes.toArrow().sort_by([(name, "ascending") for name in order_by])
    for name, source in sum_columns.items():
        table = table.append_column(
            name, pc.subtract(pc.cumulative_sum(table[source]), table[source])
        )
    return sizes.sparkSession.createDataFrame(table)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, raw_text)`` for each line. Lines may end with LF, CR or CRLF."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("raw_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line_id, file_name, raw_text)`` for each line, numbered from 1 across all files in path order.

    ``file_name`` is the full path. Line numbers are derived from per-split line counts to avoid sorting the text.
    """
    lines = materialize(
        spark.read.text(path)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
            "value",
        )
        .toDF("file_name", "split", "serial", "raw_text")
    )
    split_key = ["file_name", "split"]
    split_sizes = lines.groupBy(*split_key).agg(
        F.min("serial").alias("first"), F.count("*").alias("n_lines")
    )
    line_id = (F.col("n_before") + F.col("serial") - F.col("first") + 1).alias(
        "line_id"
    )
    return lookup_join(
        lines, add_preceding_sums(split_sizes, split_key, n_before="n_lines"), split_key
    ).select(line_id, "file_name", "raw_text")
