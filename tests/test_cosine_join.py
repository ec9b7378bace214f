"""Tests that the cosine join shuffles each vector once per group of similar items rather than once per pair."""

from itertools import combinations

import numpy as np
import pytest

from shelflens.operators import cosine_join, joins
from tests.support.plans import shuffled_rows, written_frames
from tests.support.tables import create_df, collect_tuples


def _grouped_vectors():
    """Build four groups of 30 vectors, with one high-weight feature per group and 300 shared low-weight features."""
    return np.hstack(
        [
            np.random.default_rng(0).random((120, 300)),
            30 * np.repeat(np.eye(4), 30, axis=0),
        ]
    )


def _compute_and_check_pairs(spark, matrix):
    doc_freqs = np.count_nonzero(matrix, axis=0)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (item, feature, float(matrix[item, feature]), int(doc_freqs[feature]))
        for item, feature in np.argwhere(matrix).tolist()
    ]
    pairs_df = cosine_join.similar_pairs(
        create_df(spark, "item int, feature int, weight double, doc_freq int", rows),
        0.5,
    )
    cosines = {
        (a, b): unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(range(len(matrix)), 2)
    }
    expected = {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.5}
    assert {row[:2]: row[2] for row in collect_tuples(pairs_df)} == pytest.approx(
        expected
    )
    return pairs_df


def test_vectors_are_not_shuffled_once_per_pair(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_frames() as stages:
        stages.append(_compute_and_check_pairs(spark, matrix := _grouped_vectors()))
    assert sum(map(shuffled_rows, stages)) < 4 * np.count_nonzero(matrix)


def test_pairs_do_not_depend_on_grouping_or_broadcast_thresholds(spark, monkeypatch):
    monkeypatch.setattr(cosine_join, "_HOME_PAIRS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 30_000)
    rng = np.random.default_rng(1)
    _compute_and_check_pairs(
        spark, rng.random((150, 60)) * (rng.random((150, 60)) < 1 / np.arange(1, 61))
    )
