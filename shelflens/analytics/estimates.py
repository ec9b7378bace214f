"""Statistics computed from compact per-partition sketches and histograms to minimize shuffled data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.analytics.catalog import get_genres_by_asin
from shelflens.functions.aggregates import total
from shelflens.functions.text import review_length, words
from shelflens.operators.joins import lookup_join
from shelflens.operators.tfidf import tokens
from shelflens.workspace import materialize_and_observe

ALL_GENRES = "all"

_MERGE_BUCKETS = 512


def _merge_bucket() -> Column:
    """Return the bucket id for partial sketch merges, so no single task receives a sketch from every other task."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _estimate_cardinality(
    reviews: DataFrame, keys: list[str], precision_bits: int
) -> DataFrame:
    is_first_position = F.zeroifnull("position") == 0
    sketch_inputs = {
        "approx_reviewers": F.when(is_first_position, F.col("reviewer_id")),
        "approx_words": F.col("word"),
    }
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision_bits
        ).alias(name)
        for name, value in sketch_inputs.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return (
        reviews.select(
            *keys,
            "reviewer_id",
            F.posexplode_outer(words("review_text")).alias("position", "word"),
        )
        .groupBy(*keys, _merge_bucket())
        .agg(F.count_if(is_first_position).alias("n_reviews"), *sketches)
        .groupBy(*keys)
        .agg(total("n_reviews").alias("n_reviews"), *estimates)
    )


def estimate_genre_cardinality(
    books: DataFrame, reviews: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct reviewers and words per genre and overall with HyperLogLog (0.8% standard error at 14 bits)."""
    per_genre = _estimate_cardinality(
        lookup_join(reviews, get_genres_by_asin(books), "asin"),
        ["genre"],
        precision_bits,
    )
    overall = _estimate_cardinality(reviews, [], precision_bits).select(
        F.lit(True), F.lit(ALL_GENRES), "*"
    )
    return per_genre.select(F.lit(False).alias("is_total"), "*").union(overall)


def compute_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute review length quantiles per star rating.

    Lengths are small integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    lengths = reviews.dropna(subset="overall").select(
        "overall", review_length("review_text").alias("length")
    )
    rating_window = Window.partitionBy("overall")
    cumulative_pct = (
        100
        * F.sum("count").over(rating_window.orderBy("length"))
        / F.sum("count").over(rating_window)
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= p, F.col("length"))).alias(f"p{p}")
        for p in percentiles
    ]
    histogram = (
        lengths.groupBy("overall", "length")
        .count()
        .withColumn("reached", cumulative_pct)
    )
    return histogram.groupBy("overall").agg(
        F.sum("count").alias("n_reviews"), *quantiles
    )


def find_frequent_words(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find, in one pass, every word with at least ``min_share`` of all occurrences and none with under half that.

    Each merge bucket tracks ``16 / min_share`` words in a frequent-items sketch and reports the top half. The error
    from miscounted or omitted words is below ``min_share / 4`` of the bucket's word count, and the same bound holds
    for the sum across buckets. Filtering the sums at ``0.75 * min_share`` therefore satisfies both guarantees.
    """
    k = math.ceil(8 / min_share)
    top_words = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(2 * k))
    buckets, n_words = materialize_and_observe(
        tokens(reviews)
        .groupBy(_merge_bucket())
        .agg(top_words.alias("top"), F.count("*").alias("n_words")),
        total("n_words"),
    )
    return (
        buckets.select(F.inline("top").alias("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("approx_count"))
        .filter(F.col("approx_count") >= 0.75 * min_share * n_words)
        .withColumn("total_words", F.lit(n_words).cast("bigint"))
    )
