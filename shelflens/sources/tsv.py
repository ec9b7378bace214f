r"""Read and write headerless TSV files in two dialects.

The *escaped* dialect is what this library writes. Backslash, tab, line feed, carriage return and the byte order
mark become ``\\``, ``\t``, ``\n``, ``\r`` and ``\z``, and null is ``\N``. The encoding is lossless and keeps each
record on one line, so files remain splittable, which quoting would prevent. A marker file identifies folders
in this dialect, so that backslashes in other exports are never misread as escape sequences.

The *plain* dialect is what bulk export tools write by default: no quoting, no escaping and the literal ``null``.
A tab or line break inside a value corrupts its record, so the reader flags such lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shelflens.functions.delimited import cast_fields
from shelflens.functions.text import replace_each
from shelflens.sources import folders
from shelflens.sources.raw_files import read_lines

DIALECT_MARKER = "_ESCAPED_TSV"
ESCAPED_NULL = r"\N"
PLAIN_NULL = "null"

_ESCAPE = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": r"\z"}
# Replace an escaped backslash with the placeholder \s (never written) so it can't form an escape with the next letter.
_UNESCAPE = {
    r"\\": r"\s",
    r"\t": "\t",
    r"\n": "\n",
    r"\r": "\r",
    r"\z": "\ufeff",
    r"\s": "\\",
}


def _encode(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        value = replace_each(value, _ESCAPE)
    elif isinstance(field.dataType, BinaryType):
        value = F.hex(value)
    return F.coalesce(value.cast("string"), F.lit(ESCAPED_NULL))


def _decode(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        value = F.when(text.contains("\\"), replace_each(text, _UNESCAPE)).otherwise(
            text
        )
    elif isinstance(field.dataType, BinaryType):
        value = F.unhex(text)
    else:
        value = text.cast(field.dataType)
    return F.when(text != ESCAPED_NULL, value).alias(field.name)


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write a flat DataFrame to a new folder in the escaped dialect."""
    line = F.concat_ws(
        "\t",
        *[_encode(df[position], field) for position, field in enumerate(df.schema)],
    )
    folders.create_folder_with_marker(df.sparkSession, folder, DIALECT_MARKER)
    folders.new_folder_writer(df.select(line)).mode("append").text(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a fully written folder in the escaped dialect. A line with the wrong field count raises an error."""
    if folders.exists(spark, folder) and not folders.exists(
        spark, f"{folder}/{DIALECT_MARKER}"
    ):
        raise ValueError(
            f"{folder} has no {DIALECT_MARKER} marker; read another tool's export as plain-tsv"
        )
    folders.require_complete(spark, folder)
    raw_fields = F.col("pieces")
    field_count_error = F.raise_error(
        f"{folder} has a line that doesn't hold {len(schema)} tab-separated fields"
    )
    return (
        spark.read.text(folder)
        .select(F.split("value", "\t").alias("pieces"))
        .select(
            F.when(F.size(raw_fields) == len(schema), raw_fields)
            .otherwise(field_count_error)
            .alias("fields")
        )
        .select(
            *[
                _decode(F.get("fields", position), field)
                for position, field in enumerate(schema)
            ]
        )
    )


def parse_plain_lines(
    lines: DataFrame, schema: StructType, null_marker: str = PLAIN_NULL
) -> DataFrame:
    """Parse the non-empty ``raw_text`` lines of a plain export, adding ``is_corrupt`` and the ``schema`` columns.

    Corrupt lines keep their raw text and have null in every parsed column.
    """
    raw_fields = F.col("pieces")
    return (
        lines.filter(F.col("raw_text") != "")
        .withColumn("pieces", F.split("raw_text", "\t"))
        .withColumn("fields", F.when(F.size(raw_fields) == len(schema), raw_fields))
        .select(
            *lines.columns,
            F.col("fields").isNull().alias("is_corrupt"),
            *cast_fields(F.col("fields"), schema, ("", null_marker)),
        )
    )


def read_plain_tsv(
    spark: SparkSession, path: str, schema: StructType, null_marker: str = PLAIN_NULL
) -> DataFrame:
    """Read every file of a plain export and parse it with :func:`parse_plain_lines`."""
    return parse_plain_lines(read_lines(spark, path), schema, null_marker)
