"""Append user submissions and web server logs to the stored tables.

Existing keys are skipped, so replaying a batch adds no rows, even under a different ``batch`` name.
Rejected rows are written to the table's quarantine with the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.books import object_id
from shelflens.functions.text import null_if_blank
from shelflens.jobs import tables
from shelflens.jobs.loading import CORRUPT
from shelflens.operators.admission import assign_dedup_status
from shelflens.operators.joins import lookup_join, flag_matches
from shelflens.sources.json_arrays import parse_log_files
from shelflens.sources.store import Store

ADDED = "added"
INCOMPLETE = "incomplete"


def _with_stored_row_count(
    validated: DataFrame, stored: DataFrame, count_col: str
) -> DataFrame:
    return lookup_join(
        validated,
        stored.groupBy("asin").agg(F.count("*").alias(count_col)),
        "asin",
        "left",
    ).fillna(0, count_col)


def add_books(store: Store, submissions: DataFrame, batch: str) -> DataFrame:
    """Append submitted books with newly generated object ids.

    Returns one row per submission, with its ``status`` (``no_asin``, ``known``, ``duplicate`` or ``added``) and
    ``stored_rows``, the table's row count for its ASIN after the append.
    """
    books = store.table(tables.BOOKS)
    reject_reason = F.when(null_if_blank(F.col("asin")).isNull(), "no_asin")
    candidates = submissions.dropDuplicates(["submission_id"]).withColumn(
        "status", reject_reason
    )
    validated = assign_dedup_status(
        candidates,
        "asin",
        ["submission_id"],
        books.read(before=batch),
        ADDED,
        known="known",
    )

    tables.quarantine(
        store,
        tables.BOOKS.name,
        validated.filter(F.col("status") != ADDED),
        "submission_id",
        batch,
    )
    oid = object_id(F.col("received_at"), F.col("submission_id"))
    added = validated.filter(F.col("status") == ADDED)
    books.append(
        added.withColumns(
            {"oid": oid, "sales_rank": F.lit(None), "related": F.lit(None)}
        ),
        batch,
    )
    return _with_stored_row_count(validated, books.read(), "stored_rows")


def validate_review_submissions(
    submissions: DataFrame, reviews: DataFrame, books: DataFrame
) -> DataFrame:
    """Return one row per submission, with a ``status`` of no_id, unknown_book, known_id, duplicate or added."""
    reject_reason = F.when(F.col("id").isNull(), "no_id").when(
        ~F.col("book_known"), "unknown_book"
    )
    candidates = flag_matches(
        submissions.dropDuplicates(["submission_id"]), books, "asin", "book_known"
    )
    candidates = candidates.withColumn("status", reject_reason).drop("book_known")
    return assign_dedup_status(
        candidates, "id", ["submission_id"], reviews, ADDED, known="known_id"
    )


def add_reviews(
    store: Store, submissions: DataFrame, books: DataFrame, batch: str
) -> DataFrame:
    """Append submitted reviews of known books.

    Returns the output of :func:`validate_review_submissions` with ``stored_reviews``, the table's review count
    for the submission's book after the append.
    """
    reviews = store.table(tables.REVIEWS)
    validated = validate_review_submissions(
        submissions, reviews.read(before=batch), books
    )
    tables.quarantine(
        store,
        tables.REVIEWS.name,
        validated.filter(F.col("status") != ADDED),
        "submission_id",
        batch,
    )
    reviews.append(validated.filter(F.col("status") == ADDED), batch)
    return _with_stored_row_count(validated, reviews.read(), "stored_reviews")


def append_request_logs(store: Store, files: DataFrame, batch: str) -> DataFrame:
    """Append the first complete record for each new id in the uploaded log files.

    A record is complete if it has an id, a timestamp, a request and a response. Returns the table as of this
    batch, with ``is_new`` set to true on the appended rows.
    """
    logs = store.table(tables.REQUEST_LOGS)
    existing = logs.read(before=batch)
    required_fields = F.array("logged_at", "request", "response")
    is_complete = F.col("id").isNotNull() & F.forall(
        required_fields, lambda value: value.isNotNull() & (value != "")
    )
    reject_reason = F.when(F.col("is_corrupt"), CORRUPT).when(~is_complete, INCOMPLETE)
    candidates = (
        parse_log_files(files).withColumn("status", reject_reason).drop("is_corrupt")
    )
    validated = assign_dedup_status(
        candidates, "id", ["file_id", "element_no"], existing, ADDED
    )

    rejected = validated.filter(F.col("status").isin(CORRUPT, INCOMPLETE))
    tables.quarantine(store, tables.REQUEST_LOGS.name, rejected, "file_id", batch)
    logs.append(validated.filter(F.col("status") == ADDED), batch)
    return existing.withColumn("is_new", F.lit(False)).union(
        logs.read_batch(batch).withColumn("is_new", F.lit(True))
    )
