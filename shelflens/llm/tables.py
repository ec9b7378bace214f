"""Corpus table schemas, readers and row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.ranking import first_per_key
from shelflens.sources.tables import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Non-null composite key that identifies a row and sorts by id, with null ids last.
KEY_COLUMNS = ["_id", "_variant"]
_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    return spread(spark.read.schema(SCHEMAS[name]).parquet(path), path)


def to_utf8_bytes(text_column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias(text_column)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def deduplicate_and_add_keys(
    df: DataFrame, id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Deduplicate rows by id and content, and add the :data:`KEY_COLUMNS`.

    Rows with the same id (including null) but different content remain separate. Ids are checked for duplicates
    first, to avoid shuffling the full rows when all ids are unique.
    """
    row_id = F.col(id_column)
    df = df.withColumn("_id", F.coalesce(row_id, F.lit(_MAX_ID)))
    if (
        df.groupBy("_id")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .isEmpty()
    ):
        return df.withColumn("_variant", F.lit(0).cast("bigint"))
    keyed_df = df.withColumn(
        "_variant", F.xxhash64(F.to_json(F.struct(row_id, *content_columns)))
    )
    return first_per_key(
        keyed_df, KEY_COLUMNS, [F.xxhash64(F.to_json(F.struct(*df.columns)))]
    )
