"""Read the site's Parquet tables, each stored as a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.schemas import TABLES
from shelflens.sources import folders

_MIN_REPARTITION_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from ``path``, if needed, for expensive per-row work such as tokenization.

    Parquet splits only at row group boundaries, so a single file too small to have one row group per core would
    leave cores idle. Only such files are shuffled; larger tables keep their input partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = folders.file_size(df.sparkSession, path)
    if (
        size_bytes is not None
        and _MIN_REPARTITION_BYTES < size_bytes < parallelism * _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed using :func:`spread`."""
    return spread(read_table(spark, data_dir, name), _table_path(data_dir, name))


def read_uploads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the uploaded JSON files of the given kind: ``request_logs`` or ``book_details``."""
    files = read_repartitioned(spark, data_dir, "json_files")
    return files.filter(files["file_kind"] == kind)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    path = _table_path(data_dir, name)
    if folders.file_size(spark, path) is not None:
        # The file stream source accepts a directory or glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
