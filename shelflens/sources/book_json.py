"""Read and write book documents as JSON Lines, using the document store's field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelflens.functions.names import quote_identifier
from shelflens.functions.relaxed_json import (
    RELAXED_JSON_OPTIONS,
    parse_complete_json,
    build_string_schema,
)
from shelflens.functions.text import matches
from shelflens.schemas import BOOKS
from shelflens.sources import folders

# Maps column names to document field names where they differ.
FIELD_NAMES = {"oid": "_id", "im_url": "imUrl", "sales_rank": "salesRank"}
_OBJECT_ID = build_string_schema("$oid")
# Read prices and ranks as strings so that a quoted or malformed value doesn't affect other fields.
_FIELD_TYPES = {
    "oid": _OBJECT_ID,
    "price": StringType(),
    "sales_rank": MapType(StringType(), StringType()),
}
_DOCUMENT = StructType(
    [
        StructField(
            FIELD_NAMES.get(f.name, f.name), _FIELD_TYPES.get(f.name, f.dataType)
        )
        for f in BOOKS
    ]
)

_DECIMAL = r"-?\d+(\.\d+)?"


def object_id_text(document_id: Column) -> Column:
    """Extract the ObjectId value from a JSON string of the form ``{"$oid": ...}``."""
    return F.from_json(document_id, _OBJECT_ID)["$oid"]


def _from_text(text: Column, data_type: DataType) -> Column:
    return text if isinstance(data_type, StringType) else F.from_json(text, data_type)


def _book_columns(fields: dict[str, Column]) -> list[Column]:
    ranks = F.transform_values(
        fields["salesRank"], lambda _, rank: rank.try_cast("bigint")
    )
    values = {
        **fields,
        "_id": fields["_id"]["$oid"],
        "price": fields["price"].try_cast("double"),
        "salesRank": ranks,
    }
    return [
        values[field.name].alias(column.name) for field, column in zip(_DOCUMENT, BOOKS)
    ]


def write_books(books: DataFrame, folder: str) -> None:
    """Write one strict JSON object per book to a new directory."""
    documents = books.select(*BOOKS.fieldNames()).withColumn(
        "oid", F.struct(F.col("oid").alias("$oid"))
    )
    folders.new_folder_writer(documents.withColumnsRenamed(FIELD_NAMES)).json(folder)


def read_books(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read books from JSON Lines. Unparseable prices become null.

    A directory must contain a success marker; to read other files, pass a file path or glob pattern. A non-blank
    line that isn't a JSON object raises ``ValueError``. With ``infer_schema``, an extra scan infers the schema, and
    fields outside the declared schema are kept as additional columns.
    """
    if folders.is_folder(spark, path):
        folders.require_complete(spark, path)
    lines = spark.read.text(path)
    if malformed_row := lines.filter(
        F.col("value").rlike(r"\S") & F.json_object_keys("value").isNull()
    ).first():
        raise ValueError(
            f"{path} has a line that isn't a complete JSON object: {malformed_row['value'][:200]}"
        )
    if not infer_schema:
        documents = spark.read.schema(_DOCUMENT).json(path)
        return documents.select(
            *_book_columns({name: documents[name] for name in _DOCUMENT.fieldNames()})
        )

    documents = spark.read.json(path)
    string_columns = dict.fromkeys(_DOCUMENT.fieldNames(), F.lit(None).cast("string"))
    extra_columns = []
    for inferred in documents.schema:
        value = F.col(quote_identifier(inferred.name))
        if inferred.name in string_columns:
            string_columns[inferred.name] = (
                value.cast("string")
                if isinstance(inferred.dataType, AtomicType)
                else F.to_json(value)
            )
        elif inferred.name not in BOOKS.fieldNames():
            extra_columns.append(value)
    fields = {
        field.name: _from_text(string_columns[field.name], field.dataType)
        for field in _DOCUMENT
    }
    return documents.select(*_book_columns(fields), *extra_columns)


def parse_book_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_text`` as relaxed JSON, adding ``is_corrupt`` and the book columns.

    Blank lines are skipped. A line is corrupt unless it contains exactly one complete object. A field with the
    wrong type becomes null without affecting other fields.
    """
    raw_text = F.col("raw_text")
    document = F.col("document")
    fields = {
        field.name: _from_text(document[field.name], field.dataType)
        for field in _DOCUMENT
    }
    # A quoted price must be a plain decimal, whereas a JSON number may also have an exponent.
    numeric_price = F.from_json(raw_text, "price double", RELAXED_JSON_OPTIONS)["price"]
    price = fields["price"]
    fields["price"] = F.when(matches(price, _DECIMAL), price.cast("double")).when(
        price.isNotNull(), numeric_price
    )
    return (
        lines.filter(raw_text.rlike(r"\S"))
        .withColumn(
            "document",
            parse_complete_json(raw_text, build_string_schema(*_DOCUMENT.fieldNames())),
        )
        .select(
            *lines.columns,
            document.isNull().alias("is_corrupt"),
            *_book_columns(fields),
        )
    )
