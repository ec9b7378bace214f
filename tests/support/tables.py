"""Helpers for reading and writing small tables as lists of dictionaries."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.schemas import TABLES


def _to_arrow(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a Parquet file atomically, so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow(TABLES[table_name], rows), temp_path)
    temp_path.replace(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table in ``TABLES``. Tables that are not provided are written empty."""
    for table_name in TABLES:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_table_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow(TABLES[table_name], list(rows)), TABLES[table_name]
    )


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow(schema, [dict(zip(schema.fieldNames(), row)) for row in rows]), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=repr,
    )
