"""Queries on the web-server log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import traffic
from shelflens.jobs import daily_report
from shelflens.sources.store import create_scratch_store
from shelflens.sources.tables import read_table, read_tables


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts by HTTP method, route and status class."""
    return traffic.summarize_route_traffic(read_table(spark, data_dir, "request_logs"))


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages as periods with a high server error rate."""
    return traffic.detect_error_episodes(read_table(spark, data_dir, "request_logs"))


def rating_at_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book's rating as of each page view."""
    return traffic.get_ratings_as_of_views(
        *read_tables(spark, data_dir, "request_logs", "reviews")
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report of traffic and submissions and read it back."""
    store = create_scratch_store(spark)
    inputs = read_tables(
        spark, data_dir, "request_logs", "review_submissions", "book_submissions"
    )
    daily_report.publish_daily_report(store, *inputs, batch="all-days")
    return daily_report.current(store)
