"""Tests comparing the generic operators with brute-force results, including code paths for large or skewed data."""

import math
from collections import defaultdict
from itertools import accumulate, combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelflens.analytics import search
from shelflens.operators import candidates, ranking, resident, tfidf
from shelflens.operators.cosine_join import similar_pairs
from shelflens.operators.overlap_join import overlapping_pairs
from shelflens.operators.substring_join import find_contained_terms
from shelflens.plans import (
    catalog,
    catalog_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    words,
    words_sql,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import losing_shuffle_output
from tests.support.tables import create_df, collect_tuples


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark_settings):
    """Force multiple shuffle partitions and disable auto-broadcast so small inputs run as they would on a cluster."""
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def random():
    return Random(7)


def test_rows_are_numbered_across_partitions(spark, random):
    rows = [(random.choice([None, 0, 0, 0, 1, 2]), n) for n in range(500)]
    numbered = ranking.number_rows(
        create_df(spark, "a int, b int", rows), [F.desc("a"), "b"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert set(collect_tuples(numbered)) == {
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    }


def test_running_totals_accumulate_across_partitions_for_hot_key(spark, random):
    amounts = {
        key: [random.randint(-3, 9) for _ in range(n)]
        for key, n in [("a", 3), ("hot", 400), ("z", 60)]
    }
    rows = [
        (key, i, amount)
        for key, values in amounts.items()
        for i, amount in enumerate(values)
    ]
    df = create_df(spark, "key string, at int, amount int", rows)
    totals = ranking.running_totals(df, "key", "at", {"sum": "amount"})
    expected = {
        (key, i, total)
        for key, values in amounts.items()
        for i, total in enumerate(accumulate(values))
    }
    assert set(collect_tuples(totals, "key", "at", "sum")) == expected


def test_medians_of_odd_even_and_tied_groups(spark, random):
    groups = {
        size: [float(random.randint(0, size)) for _ in range(size)]
        for size in [*range(1, 12), 300]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = ranking.exact_medians(
        create_df(spark, "key int, value double", rows), "key", "value", "median"
    )
    assert dict(collect_tuples(medians)) == {
        key: median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("segment_positions", [5, 256])
def test_substring_join_matches_terms_of_any_length(
    spark, random, monkeypatch, segment_positions
):
    monkeypatch.setattr(
        "shelflens.operators.substring_join.SEGMENT_POSITIONS", segment_positions
    )
    texts = [
        (n % 2, n, "".join(random.choices("aaab\U0001f4da", k=n))) for n in range(70)
    ]
    terms = {
        (random.randint(0, 1), text[random.randint(0, 3) :][:n])
        for _, _, text in texts
        for n in range(0, 70, 3)
    }
    terms |= {(scope, text) for scope, _, text in texts}
    matches = find_contained_terms(
        create_df(spark, "scope int, id int, text string", [*texts, (0, 99, None)]),
        create_df(spark, "scope int, term string", list(terms)),
        "scope",
    )
    expected = [
        (a, n, term)
        for a, n, text in texts
        for b, term in terms
        if a == b and term and term in text
    ]
    assert collect_tuples(matches) == sorted(expected, key=repr)


def test_tiling_generates_each_candidate_pair_once(spark):
    signatures = create_df(
        spark,
        "signature int, item int, n_items int",
        [(n % 2, n, 20) for n in range(40)],
    )
    expected = [(a, b) for a, b in combinations(range(40), 2) if a % 2 == b % 2]
    assert collect_tuples(
        candidates.generate_candidate_pairs(signatures, tile_items=3)
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlap_join_matches_brute_force(spark, random, min_shared):
    sets = {
        item: {int(random.paretovariate(0.6)) for _ in range(random.randint(1, 25))}
        for item in range(70)
    }
    memberships = create_df(
        spark,
        "item int, member bigint",
        [(item, member) for item in sets for member in sets[item]],
    )
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    expected = [overlap for overlap in overlaps if overlap[2] >= min_shared]
    assert collect_tuples(overlapping_pairs(memberships, min_shared)) == sorted(
        expected, key=repr
    )


def test_overlap_join_avoids_pair_explosion_on_universal_members(spark):
    # A self-join on the two members shared by every item would produce ten billion rows.
    members = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))).alias(
        "member"
    )
    pairs = overlapping_pairs(
        spark.range(100_000).select(F.col("id").alias("item"), members), 3
    )
    assert collect_tuples(
        pairs.groupBy(F.col("item_b") - F.col("item_a"), "n_shared").count()
    ) == [(1, 3, 50_000)]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_cosine_join_matches_brute_force(spark, random, threshold):
    vectors = {
        item: {
            int(random.paretovariate(0.7)): random.expovariate(1)
            for _ in range(random.randint(1, 20))
        }
        for item in range(80)
    }
    doc_freq = defaultdict(int)
    for vector in vectors.values():
        for feature in vector:
            doc_freq[feature] += 1
    rows = [
        (item, f, weight, doc_freq[f])
        for item, vector in vectors.items()
        for f, weight in vector.items()
    ]

    def cosine(a, b):
        return (
            sum(a[f] * b.get(f, 0) for f in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    pairs = [
        {"item_a": a, "item_b": b, "cosine": cosine(vectors[a], vectors[b])}
        for a, b in combinations(vectors, 2)
    ]
    entries = create_df(
        spark,
        "item int, feature bigint, weight double, doc_freq int",
        [*rows, (99, 1, 0.0, doc_freq[1])],
    )
    assert_same_rows(
        similar_pairs(entries, threshold),
        [pair for pair in pairs if pair["cosine"] >= threshold],
    )


def test_cosine_join_finds_all_pairs_with_asymmetric_weights(spark):
    item, side = F.col("id"), F.col("side")
    entries = spark.range(1200).withColumn("side", F.explode(F.lit([0, 1])))
    entries = entries.select(
        item,
        item - item % 2 + side,
        F.when(item % 2 == side, 7.0).otherwise(2.0),
        F.lit(2),
    )
    pairs = similar_pairs(entries.toDF("item", "feature", "weight", "doc_freq"), 0.5)
    assert set(collect_tuples(pairs, "item_a", "item_b")) == {
        (n, n + 1) for n in range(0, 1200, 2)
    }


def test_nearby_pairs_and_ranks_are_independent_of_hot_key_partitioning(spark, random):
    groups = {
        key: sorted(random.sample(range(10_000), n))
        for key, n in [("a", 1), ("hot", 400), ("z", 4)]
    }
    df = create_df(
        spark,
        "key string, value int",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected_pairs = [
        (a, b)
        for values in groups.values()
        for i, a in enumerate(values)
        for b in values[i + 1 : i + 4]
    ]
    assert collect_tuples(
        ranking.nearby_pairs(df, "key", ["value"], "value", 3)
    ) == sorted(expected_pairs, key=repr)
    expected_ranks = {
        (key, value, rank)
        for key in groups
        for rank, value in enumerate(groups[key], 1)
    }
    assert (
        set(collect_tuples(ranking.rank_within(df, "key", ["value"]))) == expected_ranks
    )


def test_resident_join_distributes_hot_key_and_shuffles_one_side(spark, monkeypatch):
    monkeypatch.setattr(resident, "MIN_RESIDENT_ROWS", 0)
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 999).alias("key"), "id"
    )
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with resident.resident_join(skewed_df, "key") as join:
        joined = join(lookup_df)
        assert collect_tuples(joined) == collect_tuples(
            skewed_df.join(lookup_df, "key")
        )
        partition_sizes = joined.groupBy(F.spark_partition_id()).count()
        assert max(collect_tuples(partition_sizes, "count")) < (7_500,)


@pytest.mark.parametrize("pooled_bytes", [0, 400])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            words.term_frequency, words_sql.TERM_FREQUENCY_SQL, id="frequencies"
        ),
        pytest.param(words.book_scores, words_sql.BOOK_SCORES_SQL, id="scores"),
        pytest.param(words.review_phrases, words_sql.REVIEW_PHRASES_SQL, id="phrases"),
    ],
)
def test_large_document_and_rare_word_scores_match_sql(
    spark, awkward_dir, monkeypatch, pooled_bytes, query, sql
):
    monkeypatch.setattr(tfidf, "POOLED_BYTES", pooled_bytes)
    monkeypatch.setattr(tfidf, "BROADCAST_WORDS", 40)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            catalog.ranked_review_search,
            catalog_sql.RANKED_REVIEW_SEARCH_SQL,
            id="ranked_search",
        ),
        pytest.param(
            traffic.rating_at_view, traffic_sql.RATING_AT_VIEW_SQL, id="as_of"
        ),
        pytest.param(
            streams.stream_new_book_reviews,
            streams_sql.STREAM_NEW_BOOK_REVIEWS_SQL,
            id="between",
        ),
    ],
)
def test_results_match_sql_when_hot_key_is_sharded(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(search, "POSTINGS_PER_SHARD", 3)
    monkeypatch.setattr(search, "DEEPENING", 2)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(words.tfidf_scores, words_sql.TFIDF_SCORES_SQL, id="scores"),
        pytest.param(
            catalog.sort_by_reviews, catalog_sql.SORT_BY_REVIEWS_SQL, id="row_numbers"
        ),
        pytest.param(
            traffic.rating_at_view, traffic_sql.RATING_AT_VIEW_SQL, id="running_totals"
        ),
    ],
)
def test_results_match_sql_after_executor_loss(spark, awkward_dir, query, sql):
    with losing_shuffle_output(spark):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
