"""Approximate queries that accept a bounded error in exchange for a single inexpensive pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import estimates
from shelflens.sources.tables import read_repartitioned, read_table


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer and word counts, per genre and overall."""
    return estimates.estimate_genre_cardinality(
        read_table(spark, data_dir, "books"),
        read_repartitioned(spark, data_dir, "reviews"),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of review length for each star rating."""
    return estimates.compute_length_quantiles(read_table(spark, data_dir, "reviews"))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Find the most frequent words without counting the whole vocabulary."""
    return estimates.find_frequent_words(
        read_repartitioned(spark, data_dir, "reviews"), min_support
    )
