"""Tests for review ring detection against a brute-force pairwise comparison of reviewers. The rings are synthetic."""

from collections import defaultdict
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from shelflens.analytics.readers import detect_review_rings
from shelflens.plans import readers
from tests.support.tables import load_rows, create_table_df, collect_tuples


def _expected_rings(reviews):
    books = defaultdict(set)
    degrees = defaultdict(int)
    for review in reviews:
        if None not in (review["reviewer_id"], review["asin"]):
            books[review["reviewer_id"]].add(review["asin"])
    components = {reviewer: {reviewer} for reviewer in books}
    for a, b in combinations(books, 2):
        if len(books[a] & books[b]) >= max(5, len(books[a]) / 2, len(books[b]) / 2):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    rows = []
    for reviewer, component in components.items():
        shared = books[reviewer] & set().union(
            *(books[other] for other in component - {reviewer})
        )
        rows.append(
            (
                reviewer,
                min(component),
                len(component),
                degrees[reviewer],
                len(books[reviewer]),
                len(shared),
            )
        )
    return sorted((row for row in rows if row[2] >= 3), key=repr)


def test_review_rings_match_brute_force(spark, data_dir):
    assert collect_tuples(readers.review_rings(spark, data_dir)) == _expected_rings(
        load_rows(data_dir, "reviews")
    )


def test_review_rings_at_overlap_threshold_boundaries(spark):
    rng, reviews = Random(0), []
    for n in range(150):
        books = [
            "hit",
            *(
                f"B{10 * (n % 15) + offset}"
                for offset in rng.sample(range(16), rng.randint(3, 10))
            ),
        ]
        for copy_index in range(1 + n % 7 // 5):
            reviews += [
                {"reviewer_id": f"R{n}-{copy_index}", "asin": asin}
                for asin in 2 * books
            ]
    expected = _expected_rings(reviews)
    assert 50 < len(expected) < 180
    assert (
        collect_tuples(detect_review_rings(create_table_df(spark, "reviews", *reviews)))
        == expected
    )


def test_accounts_with_identical_books_avoid_pair_explosion(spark):
    accounts = spark.range(50_000).select(
        F.col("id").cast("string").alias("reviewer_id")
    )
    rings = detect_review_rings(
        accounts.withColumn("asin", F.explode(F.lit(list("ABCDE"))))
    )
    assert collect_tuples(rings.drop("reviewer_id").distinct()) == [
        ("0", 50_000, 49_999, 5, 5)
    ]
