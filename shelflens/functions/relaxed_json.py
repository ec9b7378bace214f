"""Parse relaxed JSON, which allows single quotes and unquoted field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

RELAXED_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def build_string_schema(*names: str) -> StructType:
    """Build a schema of string fields. When parsing, strings are kept as is and other values become JSON text."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_complete_json(text: Column, data_type: StructType | ArrayType) -> Column:
    """Parse exactly one complete object, or array of objects, of ``data_type``. Return null for any other input.

    ``from_json`` ignores trailing content and returns partial results for malformed input. To detect both, the text
    is wrapped in an array between two sentinels, which must both parse with exactly one value between them. The
    sentinel is a hash of the text, so the input cannot close the array early and forge one.
    """
    is_array = isinstance(data_type, ArrayType)
    record_schema = StructType(
        [
            *(data_type.elementType if is_array else data_type),
            StructField("_seal", StringType()),
        ]
    )
    values_field = StructField(
        "values", ArrayType(ArrayType(record_schema) if is_array else record_schema)
    )
    envelope_schema = StructType([values_field, StructField("_corrupt", StringType())])
    prefix, suffix = ('[{"_seal":"', '"}]') if is_array else ('{"_seal":"', '"}')

    def parse_with_sentinels(sentinel: Column) -> Column:
        def is_valid(parsed: Column) -> Column:
            parsed_sentinels = [
                F.get(parsed["values"], position)["_seal"] for position in (0, 2)
            ]
            first_ok, last_ok = (
                value == (F.array(sentinel) if is_array else sentinel)
                for value in parsed_sentinels
            )
            return (
                parsed["_corrupt"].isNull()
                & (F.size(parsed["values"]) == 3)
                & first_ok
                & last_ok
            )

        parts = [
            f'{{"values":[{prefix}',
            sentinel,
            f"{suffix},",
            text,
            f",{prefix}",
            sentinel,
            f"{suffix}]}}",
        ]
        parsed = F.from_json(
            F.concat(*map(F.lit, parts)), envelope_schema, RELAXED_JSON_OPTIONS
        )
        return F.get(F.get(F.filter(F.array(parsed), is_valid), 0)["values"], 1)

    return F.get(F.transform(F.array(F.md5(text)), parse_with_sentinels), 0)
