"""Read and write relational database tables in parallel over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelflens.functions.names import quote_identifier
from shelflens.operators.joins import anti_join
from shelflens.workspace import materialize

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class Database:
    """A database schema accessed through at most ``connections`` concurrent JDBC connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self.connections = connections
        catalog = f"jdbc_{uuid.uuid4().hex}"
        self._namespace = quote_identifier(catalog, namespace)
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for key, value in {"url": url, "fetchsize": "10000", **(options or {})}.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", value)

    def table_names(self) -> list[str]:
        """Return the names of all tables in the schema."""
        return [
            row["tableName"]
            for row in self.spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        ]

    def read(self, name: str, partition_column: str | None) -> DataFrame:
        """Read a table range-partitioned by a numeric, date or timestamp column, or over one connection if ``None``."""
        table = self.spark.table(self._identifier(name))
        if partition_column is None:
            return table
        lower_bound, upper_bound = table.agg(
            F.min(quote_identifier(partition_column)),
            F.max(quote_identifier(partition_column)),
        ).first()
        if lower_bound is None:
            return table
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return self.spark.read.options(
            **partition_options, numPartitions=self.connections
        ).table(self._identifier(name))

    def read_all(
        self, split_columns: Mapping[str, str | None] | None = None
    ) -> dict[str, DataFrame]:
        """Return all tables by name, each partitioned by its first integer column unless set in ``split_columns``."""
        overrides = split_columns or {}
        return {
            name: self.read(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else self._first_integer_column(name)
                ),
            )
            for name in self.table_names()
        }

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Insert rows whose integer ``key`` isn't in the table yet, so that an interrupted load is safe to retry."""
        if name not in self.table_names():
            df.limit(0).writeTo(self._identifier(name)).create()
        new_rows = materialize(anti_join(df, self.read(name, key), key))
        new_rows.coalesce(self.connections).writeTo(self._identifier(name)).append()

    def _identifier(self, name: str) -> str:
        return f"{self._namespace}.{quote_identifier(name)}"

    def _first_integer_column(self, name: str) -> str:
        for field in self.spark.table(self._identifier(name)).schema:
            if isinstance(field.dataType, IntegralType):
                return field.name
        raise ValueError(
            f"Table {name} has no integer column to split by: name one, or None, in split_columns"
        )
