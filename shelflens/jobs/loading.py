"""Bulk-load raw dumps into the store.

Each loader writes valid records to the target table, quarantines the rest and returns every record
with its ``status``. ``batch`` identifies the dump: rerunning a loader with the same batch name is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens import schemas
from shelflens.functions.delimited import cast_fields
from shelflens.jobs import tables
from shelflens.operators.admission import assign_dedup_status
from shelflens.sources.book_json import parse_book_lines
from shelflens.sources.json_arrays import parse_detail_files, parse_log_files
from shelflens.sources.store import Store, TableSpec
from shelflens.workspace import materialize

LOADED = "loaded"
CORRUPT = "corrupt"


def _write_validated_batch(
    store: Store, spec: TableSpec, validated: DataFrame, source_id_col: str, batch: str
) -> DataFrame:
    # Write the quarantine first, so any batch committed to the table already has its rejected rows stored.
    tables.quarantine(
        store,
        spec.name,
        validated.filter(F.col("status") != LOADED),
        source_id_col,
        batch,
    )
    store.table(spec).append(validated.filter(F.col("status") == LOADED), batch)
    return validated


def _with_load_status(parsed: DataFrame, default_status: str | None) -> DataFrame:
    return parsed.withColumn(
        "status", F.when(F.col("is_corrupt"), CORRUPT).otherwise(default_status)
    ).drop("is_corrupt")


def clean_reviews(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Cast the split records of a review dump to the review schema and assign each a validation status.

    The status is the first match among ``malformed``, ``header``, ``no_key`` (missing id or ASIN), ``duplicate``
    (the id appears in ``existing`` or in an earlier valid record) and ``loaded``.
    """
    fields = F.col("fields")
    reject_reason = (
        F.when(fields.isNull(), "malformed")
        .when(F.get(fields, 0) == "id", "header")
        .when(F.col("id").isNull() | F.col("asin").isNull(), "no_key")
    )
    typed = records.select("*", *cast_fields(fields, schemas.REVIEWS, [""])).withColumn(
        "status", reject_reason
    )
    return assign_dedup_status(
        typed.drop("fields"), "id", ["record_id"], existing, LOADED
    )


def load_reviews(store: Store, records: DataFrame, batch: str) -> DataFrame:
    """Load CSV review records in the format produced by :mod:`shelflens.sources.review_csv`."""
    validated = clean_reviews(records, store.table(tables.REVIEWS).read(before=batch))
    return _write_validated_batch(store, tables.REVIEWS, validated, "record_id", batch)


def load_books(store: Store, lines: DataFrame, batch: str) -> DataFrame:
    """Load ``(line_id, raw_text)`` lines of relaxed JSON, including records with missing or duplicate ASINs."""
    return _write_validated_batch(
        store,
        tables.BOOKS,
        materialize(_with_load_status(parse_book_lines(lines), LOADED)),
        "line_id",
        batch,
    )


def load_request_logs(store: Store, files: DataFrame, batch: str) -> DataFrame:
    """Load ``(file_id, raw_text)`` JSON arrays of log records as is, without deduplication."""
    validated = materialize(_with_load_status(parse_log_files(files), LOADED))
    return _write_validated_batch(
        store, tables.REQUEST_LOGS, validated, "file_id", batch
    )


def load_book_details(store: Store, files: DataFrame, batch: str) -> DataFrame:
    """Load ``(file_id, raw_text)`` JSON arrays of book details, keeping only the first record per ``oid``."""
    records = _with_load_status(parse_detail_files(files), None)
    existing = store.table(tables.BOOK_DETAILS).read(before=batch)
    validated = assign_dedup_status(
        records, "oid", ["file_id", "element_no"], existing, LOADED
    )
    return _write_validated_batch(
        store, tables.BOOK_DETAILS, validated, "file_id", batch
    )
