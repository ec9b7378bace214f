"""Parse files that each contain one array of objects in relaxed JSON.

The parsers accept whole uploads as ``(file_id, raw_text)``, or files of any size from :func:`read_array_files`. They
return one row per element, with a 1-based ``element_no``. A file that isn't a complete array of objects yields no
elements. It is returned instead as rows flagged ``is_corrupt`` and numbered from 0, whose ``raw_text`` values
concatenate to the file content (a single row for an upload). ``raw_text`` is null on all other rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelflens.functions.relaxed_json import (
    RELAXED_JSON_OPTIONS,
    parse_complete_json,
    build_string_schema,
)
from shelflens.functions.text import matches
from shelflens.operators.joins import lookup_join
from shelflens.sources.book_json import object_id_text
from shelflens.sources.splitting import ScanResult, RecordSyntax, split_files
from shelflens.workspace import materialize

# Matches up to the next unquoted brace or unterminated quote.
_NEXT_DELIMITER = re.compile(
    rb"""(?:[^"'{}]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+(.?)""", re.DOTALL
)
_SPACE = r"[ \t\n\r]*+"


def _find_object_ends(text: bytes) -> ScanResult:
    object_ends, offset, depth = [], 0, 0
    while (delimiter := _NEXT_DELIMITER.match(text, offset))[1] in (b"{", b"}"):
        offset = delimiter.end()
        depth = depth + (1 if delimiter[1] == b"{" else -1)
        if delimiter[1] == b"}":
            object_ends.append((offset, depth))
    return object_ends, delimiter[1], depth


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files in parallel and split them after each top-level object, regardless of formatting.

    Each fragment has its ``raw_text``, ``n_before`` (the number of preceding fragments in the file) and
    ``array_text``: its object, if any, wrapped in an array, or null if the syntax between objects is invalid.
    """
    fragments = split_files(spark, path, RecordSyntax("}", "\"'", _find_object_ends))
    text = F.col("raw_text")
    prefix = F.regexp_extract(text, rf"\A{_SPACE}[\[,]", 0)
    is_first = F.col("n_before") == 0
    body = F.substr(text, F.length(prefix) + 1)
    is_array_end = F.when(is_first, prefix.endswith("[")).otherwise(
        prefix == ""
    ) & matches(body, rf"{_SPACE}\]{_SPACE}")
    is_element = prefix.endswith(F.when(is_first, "[").otherwise(",")) & body.rlike(
        rf"\A{_SPACE}\{{"
    )
    array_text = F.when(F.col("is_last"), F.when(is_array_end, "[]")).when(
        is_element, F.concat(F.lit("["), body, F.lit("]"))
    )
    return fragments.select(
        "file_id", "n_before", "raw_text", array_text.alias("array_text")
    )


def _parse_objects(*field_names: str) -> Column:
    elements = parse_complete_json(
        F.col("array_text"), ArrayType(build_string_schema(*field_names))
    )
    return F.get(
        F.filter(
            F.array(elements), lambda array: F.forall(array, lambda x: x.isNotNull())
        ),
        0,
    )


def _parse_json_fragments(files: DataFrame, elements: Column) -> DataFrame:
    """Add ``elements`` to each fragment, setting it to null for the whole file if any fragment is corrupt."""
    if "array_text" not in files.columns:
        whole_files = files.withColumns(
            {"n_before": F.lit(0), "array_text": F.col("raw_text")}
        )
        return whole_files.withColumn("elements", elements)
    parsed = materialize(files.withColumn("elements", elements).drop("array_text"))
    corrupt_files = (
        parsed.filter(F.col("elements").isNull())
        .select("file_id", F.lit(True).alias("is_broken"))
        .distinct()
    )
    flagged = lookup_join(parsed, materialize(corrupt_files), "file_id", "left")
    return flagged.withColumn(
        "elements", F.when(F.col("is_broken").isNull(), F.col("elements"))
    )


def _explode_elements(
    files: DataFrame, elements: Column, *columns: Column | str
) -> DataFrame:
    is_corrupt = F.col("elements").isNull()
    placeholder = F.array(F.get("elements", 0))
    return (
        _parse_json_fragments(files, elements)
        .withColumns(
            {
                "is_corrupt": is_corrupt,
                "raw_text": F.when(is_corrupt, F.col("raw_text")),
            }
        )
        .select(
            "*",
            F.posexplode(F.coalesce("elements", placeholder)).alias(
                "position", "element"
            ),
        )
        .select(
            "file_id",
            (
                F.col("n_before")
                + F.when(F.col("is_corrupt"), 0).otherwise(F.col("position") + 1)
            ).alias("element_no"),
            "is_corrupt",
            "raw_text",
            *columns,
        )
    )


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse elements into request log rows. The ID must be a JSON integer; a numeric response becomes a string."""
    records = _parse_objects("timestamp", "request", "response")
    ids = F.coalesce(
        F.from_json("array_text", "array<struct<id: bigint>>", RELAXED_JSON_OPTIONS)[
            "id"
        ],
        F.array(),
    )
    return _explode_elements(
        files,
        F.zip_with(
            records, ids, lambda record, record_id: record.withField("id", record_id)
        ),
        "element.id",
        F.col("element.timestamp").alias("logged_at"),
        "element.request",
        "element.response",
    )


def parse_detail_files(files: DataFrame) -> DataFrame:
    """Parse elements into book detail rows."""
    return _explode_elements(
        files,
        _parse_objects("_id", "asin", "book_title", "author_names"),
        object_id_text(F.col("element._id")).alias("oid"),
        "element.asin",
        "element.book_title",
        "element.author_names",
    )
