"""Tests that recommendations count every co-occurrence, regardless of history length or neighbours per book."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from shelflens.models import recommendations
from shelflens.models.recommendations import recommend
from tests.support.plans import shuffled_rows, written_frames
from tests.support.tables import create_table_df, collect_tuples


def _reviews_df(spark, histories):
    rows = [
        {"reviewer_id": reader, "asin": asin, "unix_review_time": timestamp}
        for reader, books in histories.items()
        for timestamp, asin in enumerate(books)
    ]
    return create_table_df(spark, "reviews", *rows)


def _assert_exact_top_k(actual, histories, k):
    n_readers = Counter(asin for books in histories.values() for asin in books)
    cooccurrences = defaultdict(Counter)
    for books in histories.values():
        for asin, neighbour in permutations(books, 2):
            cooccurrences[asin][neighbour] += 1
    smoothed_totals = {asin: cooccurrences[asin].total() + 50 for asin in n_readers}
    expected = {}
    for reader, books in histories.items():
        scores = {
            asin: sum(
                cooccurrences[seen][asin] / smoothed_totals[seen] for seen in books
            )
            + 0.5 * count / n_readers.total()
            for asin, count in n_readers.items()
            if asin not in books
        }
        top_k = sorted(scores, key=lambda asin: (-round(scores[asin], 12), asin))[:k]
        expected |= {
            (reader, rank, asin): scores[asin] for rank, asin in enumerate(top_k, 1)
        }
    assert {row[:3]: row[3] for row in collect_tuples(actual)} == pytest.approx(
        expected, abs=1e-11
    )


def test_cooccurrence_includes_books_far_apart_in_history(spark):
    histories = {
        "long": [f"B{n:02}" for n in range(30)],
        "short": ["B00"],
        "apart": ["C"],
        "also_apart": ["C"],
    }
    _assert_exact_top_k(recommend(_reviews_df(spark, histories), k=29), histories, 29)


@pytest.mark.parametrize("settings", [{}, {"n_seeds": 1}])
def test_top_k_is_exact_regardless_of_seed_count(spark, settings):
    rng = Random(0)
    books = [f"B{n:03}" for n in range(120)]
    weights = [1 / rank for rank in range(1, 121)]
    histories = {
        f"R{n}": sorted(set(rng.choices(books, weights, k=1 + n % 25)))
        for n in range(150)
    }
    histories |= {"all": books, "nearly_all": books[3:]}
    _assert_exact_top_k(
        recommend(_reviews_df(spark, histories), **settings), histories, 10
    )


def test_top_k_is_independent_of_packing_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PACKED_COMPANIONS", 7)
    monkeypatch.setattr(recommendations, "TILE_BOOKS", 4)
    monkeypatch.setattr(recommendations, "PASS_READINGS", 500)
    rng = Random(1)
    books = [f"B{n:02}" for n in range(80)]
    weights = [1 / rank for rank in range(1, 81)]
    histories = {
        f"R{n}": sorted(set(rng.choices(books, weights, k=1 + n % 12)))
        for n in range(200)
    }
    histories |= {"even": books[::2], "late": books[30:]}
    _assert_exact_top_k(recommend(_reviews_df(spark, histories)), histories, 10)


def test_long_history_is_not_expanded_into_pairs(spark):
    books = [f"B{n:03}" for n in range(600)]
    histories = {"long": books} | {f"R{n}": [books[n], f"C{n % 3}"] for n in range(12)}
    with written_frames() as stages:
        actual = recommend(_reviews_df(spark, histories))
    _assert_exact_top_k(actual, histories, 10)
    assert sum(map(shuffled_rows, [*stages, actual])) < len(books) ** 2 / 10
