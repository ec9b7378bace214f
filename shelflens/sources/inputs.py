"""Read reviews and books in any input format supported by the analyses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.schemas import BOOKS, REVIEWS
from shelflens.sources import book_json, folders, tsv
from shelflens.sources.raw_files import read_numbered_lines
from shelflens.sources.tsv_repair import LOST, repair_reviews
from shelflens.workspace import materialize_and_observe

log = logging.getLogger(__name__)

REVIEW_FORMATS = ("parquet", "tsv", "plain-tsv")
BOOK_FORMATS = ("parquet", "json")


def read_plain_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of an unquoted TSV export, each with a ``status`` of intact, repaired or lost."""
    return repair_reviews(read_numbered_lines(spark, path))


def _read_repaired_reviews(
    spark: SparkSession, path: str, quarantine_dir: str | None
) -> DataFrame:
    is_unrecoverable = F.col("status") == LOST
    records, n_unrecoverable = materialize_and_observe(
        read_plain_export(spark, path), F.count_if(is_unrecoverable)
    )
    if n_unrecoverable and not quarantine_dir:
        raise ValueError(
            f"{n_unrecoverable} records of {path} can't be mended; name a quarantine folder to go on without them"
        )
    if n_unrecoverable:
        folders.new_folder_writer(
            records.filter(is_unrecoverable).select("file_name", "line_id", "raw_text")
        ).json(quarantine_dir)
        log.warning(
            "%d records of %s can't be mended and were set aside in %s",
            n_unrecoverable,
            path,
            quarantine_dir,
        )
    return records.filter(~is_unrecoverable).select(*REVIEWS.fieldNames())


def read_reviews(
    spark: SparkSession, path: str, file_format: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read reviews in the given format and return the ten review columns.

    ``tsv`` is this library's own export format. ``plain-tsv`` is an unquoted export, whose fragmented records are
    reassembled. Unrecoverable records are written to the new directory ``quarantine_dir``, or raise ``ValueError``
    if it isn't set.
    """
    if file_format == "parquet":
        return spark.read.schema(REVIEWS).parquet(path)
    if file_format == "tsv":
        return tsv.read_tsv(spark, path, REVIEWS)
    if file_format == "plain-tsv":
        return _read_repaired_reviews(spark, path, quarantine_dir)
    raise ValueError(f"Reviews come as one of {REVIEW_FORMATS}, not {file_format!r}")


def read_books(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read books in the given format and return the book columns."""
    if file_format == "parquet":
        return spark.read.schema(BOOKS).parquet(path)
    if file_format == "json":
        return book_json.read_books(spark, path)
    raise ValueError(f"Books come as one of {BOOK_FORMATS}, not {file_format!r}")
