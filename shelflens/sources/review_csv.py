"""Parse CSV review dumps into ``(record_id, raw_text, fields)``. ``fields`` is null for malformed records."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.delimited import csv_fields
from shelflens.schemas import REVIEWS
from shelflens.sources.splitting import ScanResult, RecordSyntax, split_files

# A field is quoted only if it starts with a quote. Characters after the closing quote corrupt only that record.
_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\n]*+'
_RECORD = re.compile(rb"%b(?:,%b)*+(\n|\Z)" % (_FIELD, _FIELD))


def _scan_record_ends(text: bytes) -> ScanResult:
    end_offsets = [0]
    while (record := _RECORD.match(text, end_offsets[-1])) and record[1]:
        end_offsets.append(record.end())
    return [(offset, 0) for offset in end_offsets[1:]], b"" if record else b'"', 0


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the CSV fields of a ``(record_id, raw_text)`` DataFrame with one complete record per row."""
    fields = F.col("fields")
    parsed = records.select(
        "record_id", "raw_text", csv_fields(F.col("raw_text")).alias("fields")
    )
    return parsed.withColumn("fields", F.when(F.size(fields) == len(REVIEWS), fields))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV dumps of any size in parallel, using each record's starting line number as its ID.

    Spark's CSV reader uses one task per file for multiline fields. This reader returns the same records as a
    sequential read, so an unterminated quote turns everything up to the next quote into one malformed record.
    """
    records = split_files(
        spark, path, RecordSyntax("\n", '"', _scan_record_ends)
    ).filter(F.col("raw_text") != "")
    without_line_ending = F.regexp_replace("raw_text", r"\r?\n?\z", "").alias(
        "raw_text"
    )
    return parse_records(
        records.select(F.col("line_id").alias("record_id"), without_line_ending)
    )
