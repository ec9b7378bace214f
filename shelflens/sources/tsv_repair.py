"""Repair reviews in a plain TSV export that were corrupted by a tab or line break in their text or summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.delimited import cast_fields
from shelflens.operators.ranking import running_totals
from shelflens.schemas import REVIEWS
from shelflens.sources.tsv import PLAIN_NULL

LOST = "lost"

_FIELD = r"([^\t\n]*)"
_NUMBER = rf"(-?\d+|{PLAIN_NULL})"
# The two formats of review_time: MM d, yyyy and yyyy-MM-dd.
_DATE = r"(\d\d \d\d?, \d{4}|\d{4}-\d\d-\d\d)"
_RECORD_START_PATTERN = rf"\A{_NUMBER}\t{_FIELD}\t{_FIELD}\t{_NUMBER}\t"
# When a record has extra tabs, the date field marks the end of the review text.
_DATE_ANCHORED_PATTERN = (
    rf"(?s){_RECORD_START_PATTERN}(.*)\t{_DATE}\t{_FIELD}\t{_FIELD}\t(.*)\t{_NUMBER}\z"
)


def _is_intact(text: Column) -> Column:
    return (
        text.rlike(_RECORD_START_PATTERN)
        & (F.size(F.split(text, "\t")) == len(REVIEWS))
        & text.rlike(rf"\t{_NUMBER}\z")
    )


def _merge_broken_lines(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each malformed record into one ``raw_text``. Intact lines only serve as boundaries."""
    text = F.col("raw_text")
    is_intact = F.col("intact")
    flagged_lines = lines.withColumn("intact", _is_intact(text)).select(
        "file_name",
        "line_id",
        text.rlike(_RECORD_START_PATTERN).cast("int").alias("opens"),
        F.when(~is_intact, text).alias("raw_text"),
    )
    # Leading and trailing empty lines aren't part of the record.
    first_line_id = F.min(F.when(text != "", F.col("line_id")))
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "raw_text")))["raw_text"], "\n"
    )
    return (
        running_totals(flagged_lines, "file_name", "line_id", {"record": "opens"})
        .dropna(subset="raw_text")
        .groupBy("file_name", "record")
        .agg(
            first_line_id.alias("line_id"),
            F.btrim(merged_text, F.lit("\n")).alias("raw_text"),
        )
        .dropna(subset="line_id")
        .drop("record")
    )


def repair_records(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, line_id, raw_text, fields, status)`` per record, where ``line_id`` is its first line.

    A line that doesn't match the record start pattern continues the preceding malformed line. The status is
    ``intact``, ``repaired``, or ``lost`` (with null fields). Line breaks are normalized to line feeds.
    """
    lines = lines.select("file_name", "line_id", "raw_text")
    text = F.col("raw_text")
    date_anchored_fields = F.array(
        *[
            F.regexp_extract(text, _DATE_ANCHORED_PATTERN, group + 1)
            for group in range(len(REVIEWS))
        ]
    )
    fields = F.when(_is_intact(text), F.split(text, "\t")).when(
        text.rlike(_DATE_ANCHORED_PATTERN), date_anchored_fields
    )
    merged_records = _merge_broken_lines(lines).withColumn("fields", fields)
    merged_records = merged_records.withColumn(
        "status", F.when(F.col("fields").isNull(), LOST).otherwise("repaired")
    )
    intact_records = lines.filter(_is_intact(text)).withColumns(
        {"fields": F.split(text, "\t"), "status": F.lit("intact")}
    )
    fields_with_nulls = F.transform(
        "fields", lambda field: F.when(field != PLAIN_NULL, field)
    )
    return intact_records.unionByName(merged_records).withColumn(
        "fields", fields_with_nulls
    )


def repair_reviews(lines: DataFrame) -> DataFrame:
    """Cast the output of :func:`repair_records` to the review schema, keeping ``raw_text`` only for ``lost`` records."""
    lost_text = F.when(F.col("status") == LOST, F.col("raw_text")).alias("raw_text")
    typed_columns = cast_fields(F.col("fields"), REVIEWS, [""])
    return repair_records(lines).select(
        "file_name", "line_id", "status", *typed_columns, lost_text
    )
