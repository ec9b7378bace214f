"""Tests that estimates match the exact values within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.analytics.estimates import find_frequent_words
from shelflens.plans import correlation, estimates
from tests.support import site
from tests.support.tables import load_rows, collect_dicts, collect_tuples


def test_genre_reach(spark, data_dir):
    genres = defaultdict(set)
    for book in load_rows(data_dir, "books"):
        if book["asin"] is not None:
            genres[book["asin"]] |= {
                path[-1] for path in book["categories"] or [] if path
            } - {None}
    reviews = load_rows(data_dir, "reviews")
    groups = defaultdict(list, {(True, "all"): reviews})
    for review in reviews:
        for genre in genres[review["asin"]]:
            groups[False, genre].append(review)

    rows = collect_dicts(estimates.approx_genre_reach(spark, data_dir))
    assert sorted((row["is_total"], row["genre"]) for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row["is_total"], row["genre"]]
        reviewers = {review["reviewer_id"] for review in group} - {None}
        words = {word for review in group for word in site.words(review["review_text"])}
        assert row["n_reviews"] == len(group)
        assert row["approx_reviewers"] == pytest.approx(len(reviewers), rel=0.05)
        assert row["approx_words"] == pytest.approx(len(words), rel=0.05)


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for review in load_rows(data_dir, "reviews"):
        if review["overall"] is not None:
            lengths[review["overall"]].append(site.length(review["review_text"]))
    rows = collect_dicts(estimates.approx_length_quantiles(spark, data_dir))
    assert {row["overall"]: row["n_reviews"] for row in rows} == {
        rating: len(group) for rating, group in lengths.items()
    }
    for row in rows:
        group = np.array(lengths[row["overall"]])
        for percentile in (25, 50, 75, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in group
            assert (
                (group < estimate).mean() - 0.005
                <= percentile / 100
                <= (group <= estimate).mean() + 0.005
            )


def _assert_frequent_word_counts(rows, exact_counts):
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= {
        row["word"] for row in rows
    }
    for row in rows:
        assert row["total_words"] == total
        assert (
            abs(row["approx_count"] - exact_counts[row["word"]])
            <= total / 2000
            <= exact_counts[row["word"]]
        )


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        word
        for review in load_rows(data_dir, "reviews")
        for word in site.words(review["review_text"])
    )
    _assert_frequent_word_counts(
        collect_dicts(estimates.approx_frequent_words(spark, data_dir)), exact_counts
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word = F.when(
        F.col("id") % 4 == 0, F.format_string("common%d", F.col("id") % 1000)
    ).otherwise(F.hex("id"))
    reviews_df = spark.range(400_000, numPartitions=3).select(
        F.lit("B1").alias("asin"), word.alias("review_text")
    )
    exact_counts = Counter(
        f"common{n % 1000}" if n % 4 == 0 else f"{n:X}" for n in range(400_000)
    )
    _assert_frequent_word_counts(
        collect_dicts(find_frequent_words(reviews_df)), exact_counts
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_bootstrap_interval_is_close_to_reference_percentile_bootstrap(spark, data_dir):
    points = site.price_length_points(data_dir)
    rng = np.random.default_rng(0)
    with np.errstate(invalid="ignore", divide="ignore"):
        resampled = [
            np.corrcoef(rng.choice(points, len(points)).T)[0, 1] for _ in range(20_000)
        ]
    low, high = np.nanpercentile(resampled, [2.5, 97.5])

    (row,) = collect_dicts(correlation.correlation_bootstrap(spark, data_dir))
    assert row["n_points"] == len(points)
    assert math.isclose(row["r"], np.corrcoef(points.T)[0, 1])
    assert (row["r_low"], row["r_high"]) == pytest.approx(
        (low, high), abs=0.2 * (high - low)
    )


def test_bootstrap_on_empty_input(spark, empty_dir):
    assert collect_tuples(correlation.correlation_bootstrap(spark, empty_dir)) == [
        (0, None, None, None)
    ]
