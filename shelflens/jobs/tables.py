"""Table specs for the batch jobs and quarantine handling for rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflens import schemas
from shelflens.sources.store import Store, TableSpec

# Batch name for a table's initial load.
INITIAL_BATCH = "initial"

REVIEWS = TableSpec("reviews", schemas.REVIEWS)
BOOKS = TableSpec("books", schemas.BOOKS)
BOOK_DETAILS = TableSpec("book_details", schemas.BOOK_DETAILS)
REQUEST_LOGS = TableSpec("request_logs", schemas.REQUEST_LOGS)

# One row per book, kept up to date by upserts.
CURRENT_BOOKS = TableSpec("current_books", schemas.BOOKS, key=("asin",))
CURRENT_DETAILS = TableSpec(
    "current_details",
    "asin string, book_title string, author_names string",
    key=("asin",),
)

SERVED_CATALOG = TableSpec(
    "served_catalog",
    StructType(
        [
            *schemas.BOOKS,
            StructField("title_source", StringType()),
            StructField("author_names", StringType()),
        ]
    ),
)


def get_quarantine_spec(source: str) -> TableSpec:
    """Return the quarantine spec for a table or stream. Rows hold a record's origin, rejection reason and raw text."""
    return TableSpec(
        f"quarantine/{source}",
        "source_id bigint, element_no bigint, reason string, raw_text string",
    )


def quarantine(
    store: Store, source: str, rejected: DataFrame, source_id_col: str, batch: str
) -> None:
    """Quarantine rows with their ``status`` as the reason. Rows without ``raw_text`` are serialized as JSON."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in rejected.columns else F.lit(None)

    payload_cols = [
        name
        for name in rejected.columns
        if name not in (source_id_col, "element_no", "status", "raw_text")
    ]
    records = rejected.select(
        F.col(source_id_col).alias("source_id"),
        col_or_null("element_no").alias("element_no"),
        F.col("status").alias("reason"),
        F.coalesce(col_or_null("raw_text"), F.to_json(F.struct(*payload_cols))).alias(
            "raw_text"
        ),
    )
    store.table(get_quarantine_spec(source)).append(records, batch)
