"""Queries that load raw dumps, export snapshots and run the analyses on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.books import best_rank
from shelflens.jobs import analysis, loading
from shelflens.schemas import BOOK_DETAILS, BOOK_LISTING, REQUEST_LOGS, REVIEWS
from shelflens.sources import book_json, tsv
from shelflens.sources.review_csv import parse_records
from shelflens.sources.store import create_scratch_store
from shelflens.sources.tables import read_repartitioned, read_table, read_uploads
from shelflens.sources.tsv_repair import repair_reviews
from shelflens.workspace import scratch_path

_DUMP_STORE = "dump"


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_repartitioned(spark, data_dir, "review_csv"))


def scan_reviews_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an unquoted TSV export into reviews, flagging corrupt lines."""
    parsed = tsv.parse_plain_lines(read_table(spark, data_dir, "review_tsv"), REVIEWS)
    return parsed.select("file_name", "is_corrupt", *REVIEWS.fieldNames())


def repair_reviews_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an unquoted TSV export, repairing records split by embedded tabs or newlines."""
    return repair_reviews(read_table(spark, data_dir, "review_tsv"))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the review dump and return the reviews that pass validation."""
    validated = loading.clean_reviews(
        _read_csv_records(spark, data_dir), read_table(spark, data_dir, "reviews")
    )
    return validated.filter(F.col("status") == loading.LOADED).select(
        *REVIEWS.fieldNames()
    )


def load_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV review dump and return each record's status, with stored values for loaded records."""
    load_results = loading.load_reviews(
        create_scratch_store(spark), _read_csv_records(spark, data_dir), _DUMP_STORE
    )
    stored_cols = [
        F.when(F.col("status") == loading.LOADED, F.col(name)).alias(name)
        for name in REVIEWS.fieldNames()
    ]
    return load_results.select("record_id", "status", *stored_cols)


def load_books_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a catalog dump in relaxed JSON Lines and return each line's status and main fields."""
    load_results = loading.load_books(
        create_scratch_store(spark),
        read_repartitioned(spark, data_dir, "book_json"),
        _DUMP_STORE,
    )
    return load_results.select(
        "line_id",
        "status",
        "oid",
        *BOOK_LISTING.fieldNames(),
        "related.also_bought",
        best_rank("sales_rank").alias("best_rank"),
    )


def load_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded JSON arrays of log records and return each element's status and values."""
    load_results = loading.load_request_logs(
        create_scratch_store(spark),
        read_uploads(spark, data_dir, "request_logs"),
        _DUMP_STORE,
    )
    return load_results.select(
        "file_id", "element_no", "status", *REQUEST_LOGS.fieldNames()
    )


def load_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded JSON arrays of book details and return each element's status and values."""
    load_results = loading.load_book_details(
        create_scratch_store(spark),
        read_uploads(spark, data_dir, "book_details"),
        _DUMP_STORE,
    )
    return load_results.select(
        "file_id", "element_no", "status", *BOOK_DETAILS.fieldNames()
    )


def export_reviews_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review table to TSV files and read them back."""
    source_tables = {"reviews": read_repartitioned(spark, data_dir, "reviews")}
    export_paths = analysis.export_tables(
        source_tables, scratch_path(spark, "snapshot")
    )
    return tsv.read_tsv(spark, export_paths["reviews"], REVIEWS)


def export_books_jsonl(
    spark: SparkSession, data_dir: str, infer_schema: bool = False
) -> DataFrame:
    """Export the book documents as JSON Lines and read them back."""
    output_dir = scratch_path(spark, "books")
    book_json.write_books(read_table(spark, data_dir, "books"), output_dir)
    books = book_json.read_books(spark, output_dir, infer_schema)
    return books.select(
        "oid",
        *BOOK_LISTING.fieldNames(),
        "related.*",
        best_rank("sales_rank").alias("best_rank"),
    )


def book_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's listing fields, renamed to match the document store's schema."""
    listings = read_table(spark, data_dir, "books").select(
        "oid", *BOOK_LISTING.fieldNames()
    )
    return listings.withColumnsRenamed(book_json.FIELD_NAMES)


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot reviews and books to files, export compressed TF-IDF scores and report the correlation."""
    run_dir = scratch_path(spark, "run")
    tsv.write_tsv(read_repartitioned(spark, data_dir, "reviews"), f"{run_dir}/reviews")
    book_json.write_books(read_table(spark, data_dir, "books"), f"{run_dir}/books")
    return analysis.run_analytics(
        spark, f"{run_dir}/reviews", f"{run_dir}/books", f"{run_dir}/scores"
    )


def load_export_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dumps, export a snapshot and run both analyses as one restartable job."""
    book_lines = read_repartitioned(spark, data_dir, "book_json")
    return analysis.load_export_analyze(
        create_scratch_store(spark),
        _read_csv_records(spark, data_dir),
        book_lines,
        _DUMP_STORE,
    )
