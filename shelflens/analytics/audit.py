"""Data quality checks to run on the source tables before a long job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.ratings import MAX_STARS, MIN_STARS
from shelflens.functions.aggregates import total
from shelflens.functions.books import known_price
from shelflens.operators.joins import lookup_join, anti_join
from shelflens.operators.ranking import top_k
from shelflens.workspace import materialize

log = logging.getLogger(__name__)


def preview_table(df: DataFrame, sort_key: str, k: int = 20) -> DataFrame:
    """Log the schema and return the ``k`` rows with the smallest ``sort_key``."""
    log.info(
        "Columns: %s", ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    )
    return top_k(df, [sort_key], k)


def _count_issues_per_asin(
    reviews: DataFrame, books: DataFrame, details: DataFrame
) -> DataFrame:
    counts = reviews.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("overall").between(MIN_STARS, MAX_STARS)).alias("well_rated"),
        F.count_if(F.col("review_text") != "").alias("with_text"),
        (F.count("reviewer_id") - F.count_distinct("reviewer_id")).alias(
            "second_reviews"
        ),
    )
    for table_counts in (
        books.groupBy("asin").agg(
            F.count("*").alias("books"),
            F.count(known_price(F.col("price"))).alias("priced"),
        ),
        details.groupBy("asin").agg(F.count("*").alias("details")),
    ):
        counts = counts.unionByName(table_counts, allowMissingColumns=True)
    return counts.groupBy("asin").agg(
        *[total(name).alias(name) for name in counts.columns[1:]]
    )


def run_data_quality_checks(
    reviews: DataFrame, books: DataFrame, details: DataFrame
) -> DataFrame:
    """Run ten referential integrity, uniqueness and validity checks, with one scan per table and no joins."""
    n_reviews = F.col("reviews")
    n_books = F.col("books")
    n_details = F.col("details")
    asin_is_null = F.col("asin").isNull()
    # Check name -> (rows checked, rows failed), both counted per asin.
    checks = {
        "review_no_asin": (n_reviews, F.when(asin_is_null, n_reviews)),
        "review_unknown_book": (
            n_reviews,
            F.when(~asin_is_null & (n_books == 0), n_reviews),
        ),
        "review_bad_rating": (n_reviews, n_reviews - F.col("well_rated")),
        "review_no_text": (n_reviews, n_reviews - F.col("with_text")),
        "review_repeated": (n_reviews, F.when(~asin_is_null, F.col("second_reviews"))),
        "book_no_asin": (n_books, F.when(asin_is_null, n_books)),
        "book_repeated": (n_books, F.when(~asin_is_null & (n_books > 1), n_books - 1)),
        "book_no_price": (n_books, n_books - F.col("priced")),
        "book_unreviewed": (n_books, F.when(asin_is_null | (n_reviews == 0), n_books)),
        "detail_unknown_book": (
            n_details,
            F.when(asin_is_null | (n_books == 0), n_details),
        ),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            total(checked).alias("n_rows"),
            total(failed).alias("n_failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return (
        _count_issues_per_asin(reviews, books, details)
        .agg(F.array(*results).alias("all"))
        .select(F.inline("all"))
    )


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that duplicate an earlier review's reviewer, book and text, with its id as ``original_id``.

    Texts are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    dedup_keys = ["reviewer_id", "asin", "digest"]
    hashed = materialize(
        reviews.withColumn("digest", F.sha2("review_text", 256))
        .select("id", *dedup_keys)
        .dropna()
    )
    groups = hashed.groupBy(*dedup_keys).agg(
        F.min("id").alias("original_id"), F.count("*").alias("n_posts")
    )
    duplicates = lookup_join(hashed, groups.filter(F.col("n_posts") > 1), dedup_keys)
    return duplicates.filter(F.col("id") > F.col("original_id")).select(
        "id", "reviewer_id", "asin", "original_id"
    )


def find_mismatched_asins(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return unmatched review asins that match exactly one catalogue asin after trimming and uppercasing.

    These reviews are excluded from their book's ratings, scores and review length until the asin is corrected.
    """
    join_key = F.upper(F.trim("asin")).alias("tidied")
    catalog = books.groupBy(join_key).agg(
        F.min("asin").alias("catalog_asin"), F.max("asin").alias("rival")
    )
    unmatched = anti_join(
        reviews.groupBy("asin").agg(F.count("*").alias("n_reviews")), books, "asin"
    )
    matched = lookup_join(
        unmatched.select("*", join_key),
        catalog.filter(F.col("catalog_asin") == F.col("rival")),
        "tidied",
    )
    return matched.select("asin", "catalog_asin", "n_reviews")
