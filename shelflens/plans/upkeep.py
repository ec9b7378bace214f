"""Queries that apply new submissions, pages and dumps to a stored copy of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.jobs import appending, catalog_upkeep, tables
from shelflens.sources.store import Store, TableSpec, create_scratch_store
from shelflens.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    read_uploads,
)

_NEW = "new"


def _create_seeded_store(spark: SparkSession, data_dir: str, spec: TableSpec) -> Store:
    store = create_scratch_store(spark)
    store.table(spec).append(
        read_table(spark, data_dir, spec.name), tables.INITIAL_BATCH
    )
    return store


def add_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append submitted books to the catalog and return each submission's status."""
    store = _create_seeded_store(spark, data_dir, tables.BOOKS)
    append_results = appending.add_books(
        store, read_table(spark, data_dir, "book_submissions"), _NEW
    )
    return append_results.select(
        "submission_id", "asin", "title", "price", "status", "stored_rows"
    )


def add_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append submitted reviews to the review table and return each submission's status."""
    store = _create_seeded_store(spark, data_dir, tables.REVIEWS)
    append_results = appending.add_reviews(
        store, *read_tables(spark, data_dir, "review_submissions", "books"), batch=_NEW
    )
    return append_results.select(
        "submission_id", "id", "asin", "status", "stored_reviews"
    )


def append_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded records to the request log and return the updated table."""
    store = _create_seeded_store(spark, data_dir, tables.REQUEST_LOGS)
    return appending.append_request_logs(
        store, read_uploads(spark, data_dir, "request_logs"), _NEW
    )


def backfill_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with missing titles backfilled and authors added."""
    books, details = read_tables(spark, data_dir, "books", "book_details")
    enriched_books = catalog_upkeep.publish_catalog(
        create_scratch_store(spark), books, details
    )
    return enriched_books.select(
        "oid", "asin", "title", "title_source", "author_names", "price"
    )


def extract_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store titles and authors parsed from scraped product pages and return each page's status and fields."""
    pages = read_repartitioned(spark, data_dir, "book_pages")
    return catalog_upkeep.store_page_details(
        create_scratch_store(spark), pages, _NEW
    ).drop("fetched_at")


def merge_scraped_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped titles and authors into the book details and return the table with each row's outcome."""
    store = create_scratch_store(spark)
    catalog_upkeep.init_current_details(
        store, read_table(spark, data_dir, "book_details")
    )
    return catalog_upkeep.merge_scraped_details(
        store, read_repartitioned(spark, data_dir, "book_pages"), _NEW
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer dump into the catalog and return the table with each row's outcome."""
    store = create_scratch_store(spark)
    catalog_upkeep.init_current_books(store, read_table(spark, data_dir, "books"))
    refreshed = catalog_upkeep.refresh_catalog(
        store, read_repartitioned(spark, data_dir, "book_json"), _NEW
    )
    return refreshed.select("asin", "title", "price", "old_price", "outcome")
