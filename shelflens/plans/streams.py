"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.store import create_scratch_store
from shelflens.streaming.reviews import BookRatings, PriceLengthCorrelation
from shelflens.streaming.runner import run_stream_job
from shelflens.streaming.submissions import (
    EarlyReviews,
    LiveScores,
    NewReviews,
    ReviewerSessions,
)
from shelflens.streaming.traffic import RequestHealth, TrendingBooks


def stream_add_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store new reviews from the submission stream."""
    return run_stream_job(NewReviews, create_scratch_store(spark), data_dir).current()


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each book's review count and mean rating from the review stream."""
    return run_stream_job(BookRatings, create_scratch_store(spark), data_dir).current()


def stream_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF from word counts updated incrementally as submissions arrive."""
    return run_stream_job(LiveScores, create_scratch_store(spark), data_dir).current()


def stream_price_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the correlation between price and review length from the review stream."""
    return run_stream_job(
        PriceLengthCorrelation, create_scratch_store(spark), data_dir
    ).current()


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request volume and error rate over five-minute tumbling windows of the log stream."""
    return run_stream_job(
        RequestHealth, create_scratch_store(spark), data_dir
    ).current()


def stream_trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed books per one-hour window, sliding every 15 minutes."""
    return run_stream_job(
        TrendingBooks, create_scratch_store(spark), data_dir
    ).current()


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each reviewer's submissions into sessions."""
    return run_stream_job(
        ReviewerSessions, create_scratch_store(spark), data_dir
    ).current()


def stream_new_book_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews each book receives within 24 hours of its submission."""
    return run_stream_job(EarlyReviews, create_scratch_store(spark), data_dir).current()
