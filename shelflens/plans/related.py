"""Queries on the graph of related books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import related
from shelflens.sources.tables import read_table, read_tables


def related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the related-book lists into a link table, flagging dangling and mutual links."""
    return related.build_link_table(read_table(spark, data_dir, "books"))


def related_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each book's PageRank in the also-bought graph."""
    return related.pagerank(read_table(spark, data_dir, "books"), iterations)


def bought_together_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series and bundles as connected components of the bought-together graph."""
    return related.find_bought_together_groups(read_table(spark, data_dir, "books"))


def related_hops(
    spark: SparkSession, data_dir: str, goal: str | None = None
) -> DataFrame:
    """Find the shortest path from each book to ``goal``, which defaults to the most reviewed book."""
    books, reviews = read_tables(spark, data_dir, "books", "reviews")
    return related.find_shortest_paths_to(
        books, related.get_most_reviewed_asin(books, reviews) if goal is None else goal
    )


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing genres by propagating them from related books."""
    return related.propagate_genres(read_table(spark, data_dir, "books"))


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased books."""
    return related.detect_communities(read_table(spark, data_dir, "books"))
