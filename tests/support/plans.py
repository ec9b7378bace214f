"""Helpers for inspecting physical plans."""

from __future__ import annotations

import io
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


@contextmanager
def written_frames():
    """Capture every DataFrame that is written, so that a query's intermediate stages can be inspected."""
    written_dfs = []
    original_write = ClassicDataFrame.write.fget

    def capture_write(rows: DataFrame):
        written_dfs.append(rows)
        return original_write(rows)

    with mock.patch.object(ClassicDataFrame, "write", property(capture_write)):
        yield written_dfs


def shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def executed_nodes(rows: DataFrame) -> list[str]:
    """Execute ``rows`` and list the type of each operator that ran. Operators under a reused exchange appear once."""

    def list_node_types(node) -> list[str]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return list_node_types(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return list_node_types(node.plan())
        return [
            node_type,
            *(
                name
                for index in range(children.size())
                for name in list_node_types(children.apply(index))
            ),
        ]

    rows.collect()
    return list_node_types(rows._jdf.queryExecution().executedPlan())
