"""Field parsing for CSV and TSV records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shelflens.functions.text import matches

# Matches one field: either quoted, with inner quotes doubled, or not starting with a quote.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if a quote is unclosed or misplaced.

    ``from_csv`` can't be used to validate a record, because it silently accepts unclosed quotes.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({CSV_FIELD}),"), 1
    )
    full_matches = F.filter(
        F.array(raw_fields), lambda fields: F.array_join(fields, ",") == record
    )
    return F.transform(F.get(full_matches, 0), _unquote)


def cast_fields(
    fields: Column, schema: StructType, null_values: Collection[str]
) -> list[Column]:
    """Cast an array of strings to the columns of ``schema``. Integers must be plain digits that fit their type."""
    columns = []
    for position, schema_field in enumerate(schema):
        raw_value = F.get(fields, position)
        is_valid = (
            matches(raw_value, r"-?\d+")
            if isinstance(schema_field.dataType, IntegralType)
            else F.lit(True)
        )
        columns.append(
            F.when(
                is_valid & ~raw_value.isin(*null_values),
                raw_value.try_cast(schema_field.dataType),
            ).alias(schema_field.name)
        )
    return columns
