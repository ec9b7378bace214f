"""Read and write TF-IDF scores as headerless CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.schemas import SCORES
from shelflens.sources import folders

# Multiline or compressed CSV files aren't splittable and are each read by one task, so keep them small.
ROWS_PER_FILE = 500_000

# Standard CSV quoting: escape quotes by doubling them and preserve whitespace. Quote every field, because readers
# strip an unquoted U+FEFF at the start of a file as a byte order mark.
_CSV_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_scores(scores: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the six score columns with at most :data:`ROWS_PER_FILE` rows per file. Fails if ``folder`` exists."""
    writer = folders.new_folder_writer(scores.select(*SCORES.fieldNames()))
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, compression=compression
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read compressed or uncompressed scores from a directory that has a success marker."""
    folders.require_complete(spark, folder)
    scores = spark.read.options(**_CSV_OPTIONS).csv(folder, SCORES, multiLine=True)
    # The CSV reader converts empty strings to null. Restore them, since scores never have a null ASIN or word.
    return scores.fillna("", ["asin", "word"])
