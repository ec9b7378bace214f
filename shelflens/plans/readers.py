"""Queries on ratings, reviewers and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.analytics import ratings, readers
from shelflens.sources.tables import read_table, read_tables


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating summary shown on each book page."""
    return ratings.summarize_ratings(read_table(spark, data_dir, "reviews"))


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most helpful reviews per book, to show first on its page."""
    return ratings.get_most_helpful_reviews(read_table(spark, data_dir, "reviews"), k)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's ratings by month, with the running mean."""
    return ratings.compute_rating_history(read_table(spark, data_dir, "reviews"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each book's review volume."""
    return ratings.detect_review_bursts(read_table(spark, data_dir, "reviews"))


def debiased_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book ratings adjusted for reviewer bias and small sample sizes."""
    return ratings.compute_debiased_ratings(read_table(spark, data_dir, "reviews"))


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each reviewer."""
    return readers.summarize_reviewers(read_table(spark, data_dir, "reviews"))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's books, reviews, mean rating and returning readers."""
    return readers.summarize_authors(
        *read_tables(spark, data_dir, "book_details", "reviews")
    )


def co_reviewed_books(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of books with at least ``min_shared`` reviewers in common."""
    return readers.find_co_reviewed_books(
        read_table(spark, data_dir, "reviews"), min_shared
    )


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of reviewers who review mostly the same books, as with review swaps or duplicate accounts."""
    return readers.detect_review_rings(read_table(spark, data_dir, "reviews"))


def review_five_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the reviewer-book graph: at least five reviewers per book and five books per reviewer."""
    return readers.compute_k_core(read_table(spark, data_dir, "reviews"), 5)
