"""Declared schemas of the site's tables. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINK_TYPES = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")

REVIEWS = _struct(
    id=_LONG,
    asin=_TEXT,
    helpful=_TEXT,
    overall=_INT,
    review_text=_TEXT,
    review_time=_TEXT,
    reviewer_id=_TEXT,
    reviewer_name=_TEXT,
    summary=_TEXT,
    unix_review_time=_INT,
)

# Book fields that a user can provide in a submission.
BOOK_LISTING = _struct(
    asin=_TEXT,
    title=_TEXT,
    description=_TEXT,
    price=_DOUBLE,
    im_url=_TEXT,
    brand=_TEXT,
    categories=ArrayType(ArrayType(_TEXT)),
)

BOOKS = StructType(
    [
        StructField("oid", _TEXT),
        *BOOK_LISTING,
        StructField("sales_rank", MapType(_TEXT, _LONG)),
        StructField("related", _struct(**dict.fromkeys(LINK_TYPES, ArrayType(_TEXT)))),
    ]
)

BOOK_DETAILS = _struct(oid=_TEXT, asin=_TEXT, book_title=_TEXT, author_names=_TEXT)
REQUEST_LOGS = _struct(id=_LONG, logged_at=_TEXT, request=_TEXT, response=_TEXT)
BOOK_PAGES = _struct(
    page_id=_LONG, asin=_TEXT, fetched_at=_TIME, http_status=_INT, html=_TEXT
)

_ENVELOPE = _struct(submission_id=_LONG, received_at=_TIME)
REVIEW_SUBMISSIONS = StructType([*_ENVELOPE, *REVIEWS])
BOOK_SUBMISSIONS = StructType([*_ENVELOPE, *BOOK_LISTING])

SCORES = _struct(
    asin=_TEXT,
    word=_TEXT,
    document_count=_LONG,
    term_frequency=_DOUBLE,
    idf=_DOUBLE,
    tfidf=_DOUBLE,
)

TABLES = {
    "reviews": REVIEWS,
    "books": BOOKS,
    "book_details": BOOK_DETAILS,
    "request_logs": REQUEST_LOGS,
    "book_pages": BOOK_PAGES,
    "review_submissions": REVIEW_SUBMISSIONS,
    "book_submissions": BOOK_SUBMISSIONS,
    "review_csv": _struct(record_id=_LONG, raw_text=_TEXT),
    "review_tsv": _struct(line_id=_LONG, file_name=_TEXT, raw_text=_TEXT),
    "book_json": _struct(line_id=_LONG, raw_text=_TEXT),
    "json_files": _struct(file_id=_LONG, file_kind=_TEXT, raw_text=_TEXT),
}
