"""Backfill and upsert jobs that maintain the catalogue and book details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics import catalog, pages
from shelflens.functions.books import object_id
from shelflens.jobs import tables
from shelflens.jobs.loading import CORRUPT
from shelflens.operators.ranking import first_per_key
from shelflens.sources.book_json import parse_book_lines
from shelflens.sources.store import Store, StoredTable
from shelflens.workspace import materialize


def _pack_old_rows(df: DataFrame) -> DataFrame:
    return df.select("asin", F.struct("*").alias("old"))


def _upsert_fields(table: StoredTable, updates: DataFrame, batch: str) -> None:
    """Upsert the non-null fields of ``updates``, which must have one row per ASIN. Only those books are written."""
    fields = [name for name in table.schema.fieldNames() if name != "asin"]
    merged = updates.join(_pack_old_rows(table.read()), "asin", "left")
    table.append(
        merged.withColumns(
            {name: F.coalesce(name, F.col("old")[name]) for name in fields}
        ),
        batch,
    )


def _with_upsert_outcome(
    table: StoredTable,
    batch: str,
    tracked_cols: Sequence[str],
    changed_label: str,
    unchanged_label: str,
) -> DataFrame:
    """Return the table with each book's pre-batch row as ``old`` and an ``outcome`` based on ``tracked_cols``."""
    old = F.col("old")
    is_unchanged = F.struct(*tracked_cols) == F.struct(
        *[old[name].alias(name) for name in tracked_cols]
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, unchanged_label)
        .otherwise(changed_label)
    )
    return (
        table.read()
        .join(_pack_old_rows(table.read(before=batch)), "asin", "left")
        .withColumn("outcome", outcome)
    )


def publish_catalog(store: Store, books: DataFrame, details: DataFrame) -> DataFrame:
    """Backfill book titles and authors, overwrite the served catalogue with the result and return it."""
    table = store.table(tables.SERVED_CATALOG)
    table.replace(catalog.backfill_book_details(books, details))
    return table.read()


def store_page_details(store: Store, fetched_pages: DataFrame, batch: str) -> DataFrame:
    """Append successfully parsed product pages to the details table and return all pages with their status."""
    extracted = materialize(pages.extract_details(fetched_pages))
    parsed = extracted.filter(F.col("status") == pages.PARSED)
    oid = object_id(F.col("fetched_at"), F.col("page_id"))
    store.table(tables.BOOK_DETAILS).append(parsed.withColumn("oid", oid), batch)
    return extracted


def init_current_details(store: Store, details: DataFrame) -> None:
    """Initialize the current details table with one row per book."""
    store.table(tables.CURRENT_DETAILS).append(
        catalog.newest_details(details), tables.INITIAL_BATCH
    )


def merge_scraped_details(
    store: Store, fetched_pages: DataFrame, batch: str
) -> DataFrame:
    """Upsert the latest parsed title and authors of each book; the outcome is inserted, updated or unchanged."""
    table = store.table(tables.CURRENT_DETAILS)
    _upsert_fields(
        table, pages.get_latest_details(pages.extract_details(fetched_pages)), batch
    )
    return _with_upsert_outcome(
        table, batch, catalog.DETAIL_FIELDS, "updated", "unchanged"
    ).drop("old")


def init_current_books(store: Store, books: DataFrame) -> None:
    """Initialize the current books table with one row per book."""
    store.table(tables.CURRENT_BOOKS).append(
        catalog.get_latest_per_asin(books), tables.INITIAL_BATCH
    )


def refresh_catalog(store: Store, lines: DataFrame, batch: str) -> DataFrame:
    """Upsert the last record for each book from a newer dump.

    Returns the table with ``old_price`` and an ``outcome`` of inserted, changed (in title or price) or same.
    """
    table = store.table(tables.CURRENT_BOOKS)
    parsed = materialize(parse_book_lines(lines))
    corrupt = parsed.filter("is_corrupt").withColumn("status", F.lit(CORRUPT))
    tables.quarantine(store, table.spec.name, corrupt, "line_id", batch)
    _upsert_fields(
        table,
        first_per_key(parsed.dropna(subset="asin"), "asin", [F.desc("line_id")]),
        batch,
    )
    outcomes = _with_upsert_outcome(table, batch, ["title", "price"], "changed", "same")
    return outcomes.withColumn("old_price", F.col("old.price")).drop("old")
