"""File-based entry points for the batch ingestion jobs, with the common signature ``(store, path, batch)``.

Each job returns one row per input record or affected book, with a ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens import schemas
from shelflens.jobs import appending, catalog_upkeep, loading, tables
from shelflens.jobs.term_index import TermIndex
from shelflens.sources.json_arrays import read_array_files
from shelflens.sources.raw_files import read_numbered_lines
from shelflens.sources.review_csv import read_records
from shelflens.sources.store import Store
from shelflens.sources.tsv_repair import repair_records


def _read_parquet(store: Store, path: str, table_name: str) -> DataFrame:
    return store.spark.read.schema(schemas.TABLES[table_name]).parquet(path)


def load_reviews(store: Store, path: str, batch: str) -> DataFrame:
    """Bulk-load CSV review dumps."""
    return loading.load_reviews(store, read_records(store.spark, path), batch)


def load_review_export(store: Store, path: str, batch: str) -> DataFrame:
    """Bulk-load an unquoted TSV review export, repairing malformed records."""
    records = repair_records(read_numbered_lines(store.spark, path))
    return loading.load_reviews(
        store,
        records.select(F.col("line_id").alias("record_id"), "raw_text", "fields"),
        batch,
    )


def load_books(store: Store, path: str, batch: str) -> DataFrame:
    """Bulk-load catalogue dumps in relaxed JSON Lines format."""
    return loading.load_books(store, read_numbered_lines(store.spark, path), batch)


def load_request_logs(store: Store, path: str, batch: str) -> DataFrame:
    """Bulk-load files that each contain a JSON array of log records."""
    return loading.load_request_logs(store, read_array_files(store.spark, path), batch)


def load_book_details(store: Store, path: str, batch: str) -> DataFrame:
    """Bulk-load files that each contain a JSON array of book details."""
    return loading.load_book_details(store, read_array_files(store.spark, path), batch)


def add_books(store: Store, path: str, batch: str) -> DataFrame:
    """Append new books from Parquet book submissions."""
    return appending.add_books(
        store, _read_parquet(store, path, "book_submissions"), batch
    )


def add_reviews(store: Store, path: str, batch: str) -> DataFrame:
    """Append new reviews of existing books from Parquet review submissions."""
    books = store.table(tables.BOOKS).read()
    return appending.add_reviews(
        store, _read_parquet(store, path, "review_submissions"), books, batch
    )


def add_request_logs(store: Store, path: str, batch: str) -> DataFrame:
    """Append new, complete log records from JSON array files."""
    logs = appending.append_request_logs(
        store, read_array_files(store.spark, path), batch
    )
    return logs.filter("is_new").withColumn("status", F.lit(appending.ADDED))


def add_page_details(store: Store, path: str, batch: str) -> DataFrame:
    """Append titles and authors from a Parquet table of fetched pages to the book details table."""
    return catalog_upkeep.store_page_details(
        store, _read_parquet(store, path, "book_pages"), batch
    )


def merge_page_details(store: Store, path: str, batch: str) -> DataFrame:
    """Upsert titles and authors from a Parquet table of fetched pages into the current details table."""
    catalog_upkeep.init_current_details(store, store.table(tables.BOOK_DETAILS).read())
    merged = catalog_upkeep.merge_scraped_details(
        store, _read_parquet(store, path, "book_pages"), batch
    )
    return merged.withColumnRenamed("outcome", "status")


def refresh_catalog(store: Store, path: str, batch: str) -> DataFrame:
    """Upsert a newer dump in relaxed JSON Lines format into the current books table."""
    catalog_upkeep.init_current_books(store, store.table(tables.BOOKS).read())
    refreshed = catalog_upkeep.refresh_catalog(
        store, read_numbered_lines(store.spark, path), batch
    )
    return refreshed.withColumnRenamed("outcome", "status")


def index_reviews(store: Store, path: str, batch: str) -> DataFrame:
    """Add the term counts of Parquet review submissions to the term index."""
    index = TermIndex(store)
    index.build(store.table(tables.REVIEWS).read())
    added = index.add_submissions(
        _read_parquet(store, path, "review_submissions"),
        store.table(tables.BOOKS).read(),
        batch,
    )
    return added.withColumn("status", F.lit(appending.ADDED))


def seed_collections(
    store: Store, logs_path: str, details_path: str, batch: str
) -> DataFrame:
    """Load request logs and book details from their dumps, each a JSON array of any size.

    Returns the loaded records of both, with their ``collection_name`` and array position (``element_no``).
    """
    logs, details = (
        load(store, path, batch)
        .filter(F.col("status") == loading.LOADED)
        .select(
            F.lit(spec.name).alias("collection_name"),
            "element_no",
            *spec.schema.fieldNames(),
        )
        for spec, load, path in (
            (tables.REQUEST_LOGS, load_request_logs, logs_path),
            (tables.BOOK_DETAILS, load_book_details, details_path),
        )
    )
    return logs.unionByName(details, allowMissingColumns=True)


JOBS = (
    load_reviews,
    load_review_export,
    load_books,
    load_request_logs,
    load_book_details,
    add_books,
    add_reviews,
    add_request_logs,
    add_page_details,
    merge_page_details,
    refresh_catalog,
    index_reviews,
)
