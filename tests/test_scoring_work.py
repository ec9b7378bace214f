"""Tests that TF-IDF scoring avoids redundant computation and matches the reference SQL on edge-case reviews."""

import re

import pytest

from shelflens.operators import tfidf
from shelflens.plans import ingest, words
from shelflens.plans.ingest_sql import RUN_ANALYTICS_SQL
from shelflens.plans.words_sql import TFIDF_SCORES_SQL
from tests.support.compare import assert_matches_sql
from tests.support.plans import executed_nodes, plan_of, shuffled_rows, written_frames
from tests.support.tables import create_table_df, collect_tuples, write_tables

# Synthetic edge cases: a large document, an overlong word, null and empty ASINs and texts, and a duplicate row.
REVIEWS = [
    (1, "large", "common shared " * 30 + "x" * 80),
    (2, "large", None),
    (3, "small", "common  rare"),
    (3, "small", "common  rare"),
    (4, "small", None),
    (5, None, "common shared nameless"),
    (6, None, None),
    (7, "silent", None),
    (8, "", ""),
    (9, "edges", " common\t\\N\n" + "x" * 80),
]


@pytest.fixture
def site(tmp_path, monkeypatch):
    """Write test tables and lower the thresholds to cover pooled and large documents, and common and rare words."""
    monkeypatch.setattr(tfidf, "POOLED_BYTES", 400)
    monkeypatch.setattr(tfidf, "BROADCAST_WORDS", 5)
    reviews = [dict(zip(("id", "asin", "review_text"), row)) for row in REVIEWS]
    books = [
        {"asin": asin, "price": n + 1.5}
        for n, asin in enumerate(["large", "small", "small", "silent", None, ""])
    ]
    return write_tables(tmp_path, reviews=reviews, books=books)


def test_edge_case_review_scores_match_sql(spark, site):
    assert_matches_sql(words.tfidf_scores(spark, site), TFIDF_SCORES_SQL, site)


def test_common_words_are_read_and_broadcast_once(spark, site, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    nodes = executed_nodes(words.book_scores(spark, site))
    assert nodes.count("BroadcastHashJoinExec") == 2
    assert nodes.count("BroadcastExchangeExec") == 1


def test_run_analytics_scans_document_sizes_once(spark, site):
    with written_frames() as stages:
        report = ingest.run_analytics(spark, site)
    assert_matches_sql(report, RUN_ANALYTICS_SQL, site)
    assert (
        sum(
            len(re.findall(r"ReadSchema: .*\bbytes:", plan_of(stage)))
            for stage in stages
        )
        == 1
    )


def test_run_analytics_splits_review_lines_once_per_scan(spark, site):
    with written_frames() as stages:
        ingest.run_analytics(spark, site)
    plans = "".join(map(plan_of, stages))
    assert plans.count("split(value#") == plans.count(") Scan text") == 3


def test_reviews_with_null_text_are_not_shuffled_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "POOLED_BYTES", 400)
    reviews = create_table_df(
        spark,
        "reviews",
        {"asin": "B1", "review_text": "a"},
        *100 * [{"asin": "B2"}, {"asin": None}]
    )
    counts = tfidf.term_counts_with_lengths(reviews)
    assert shuffled_rows(counts) == 1
    assert collect_tuples(counts) == [("B1", "a", 1, 1)]
