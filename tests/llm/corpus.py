"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import zlib
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.llm.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "_id _variant _route anchor at block draw fingerprint held_out host kept label lang_pred length n_words offset "
    "place rule score sequence_id shard spans start tokens toxic trains verdict"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mo ke su la ne vi"
) -> str:
    rng = Random(seed)
    syllable_choices = syllables.split()
    words = (
        "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(12 * [""] + [",", ".", ".\n"]) for word in words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall("[^ \t-\r]+", text)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` pairs covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    duplicate_text = generate_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "12 345 !?"),
        (5, "ÉTÉ\u00a0One\0two \U0001f4da e\u0301 \x1c\x85 ~ a~ <|endoftext|> It's"),
        (6, generate_text(2, 30_000)),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, duplicate_text),
        (9, generate_text(3, 60)),
        (9, generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (None, duplicate_text),
        (-10, "a" * 40_000),
        (2**63 - 1, "la la " * 400),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, texts: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with the extra ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", texts).repartition(n_partitions)
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_columns_match_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB reference query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    assert_same_rows(result.select(*expected.column_names), expected.to_pylist())
