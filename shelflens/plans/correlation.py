"""Queries on price and review length, including each stage of the correlation pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.analytics import correlation
from shelflens.functions import text
from shelflens.functions.books import to_single_precision
from shelflens.sources.tables import read_table, read_tables


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.build_price_length_points(
        *read_tables(spark, data_dir, "books", "reviews")
    )


def listed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalogue columns needed for the correlation."""
    return read_table(spark, data_dir, "books").select("oid", "asin", "price")


def drop_incomplete_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop books with a missing ASIN or price; NaN counts as missing."""
    return listed_prices(spark, data_dir).dropna(subset=["asin", "price"])


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``rounded_price``, the listed price rounded to single precision."""
    return listed_prices(spark, data_dir).withColumn(
        "rounded_price", to_single_precision(F.col("price"))
    )


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with a valid positive price, the input to the correlation."""
    return correlation.filter_priced_books(listed_prices(spark, data_dir))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review text used to measure length, with nulls replaced by a single space."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "id", "asin", text.fill_null_text("review_text").alias("review_text")
    )


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each review."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "id", "asin", text.review_length("review_text").alias("review_length")
    )


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review length per book."""
    return correlation.compute_avg_review_lengths(
        read_table(spark, data_dir, "reviews")
    )


def join_price_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each priced, reviewed book to its mean review length."""
    return _points(spark, data_dir).select("oid", "asin", "price", "avg_length")


def price_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of price and mean review length, along with the underlying sums."""
    return correlation.summarize_correlation(_points(spark, data_dir))


def pearson_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the point count and the five moment sums, which are additive across catalogues."""
    return price_length_correlation(spark, data_dir).drop("r")


def pearson_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the point count and the Pearson coefficient."""
    return price_length_correlation(spark, data_dir).select("n_points", "r")


def price_length_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation's data points with their least-squares fitted values."""
    return correlation.with_fitted_line(_points(spark, data_dir))


def correlation_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation for each genre."""
    return correlation.correlate_by_genre(_points(spark, data_dir))


def correlation_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative correlation as of the end of each year."""
    return correlation.correlate_over_time(
        *read_tables(spark, data_dir, "books", "reviews")
    )


def price_length_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation, which is robust to price outliers."""
    return correlation.compute_spearman(_points(spark, data_dir))


def book_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, review length, rating, review count and sales rank."""
    return correlation.compute_metric_correlations(
        *read_tables(spark, data_dir, "books", "reviews")
    )


def price_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review length by price decile."""
    return correlation.summarize_by_price_decile(_points(spark, data_dir))


def correlation_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 1000
) -> DataFrame:
    """Compute the correlation with a 95% bootstrap confidence interval."""
    return correlation.bootstrap_correlation(_points(spark, data_dir), resamples)
