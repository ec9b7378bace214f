"""TF-IDF and price/review-length correlation on a corpus small enough to verify by hand."""

from math import log

import pytest

from shelflens.analytics import correlation, words
from shelflens.functions import text
from tests.support.tables import (
    create_df,
    collect_dicts,
    create_table_df,
    collect_tuples,
)

PRICES = {"A": 2.0, "B": 4.0, "C": 1.0, "D": 0.0, "E": None, "F": 8.0}
TEXTS = {
    "A": ["good book", "good  read"],
    "B": ["Good book ", None],
    "C": ["book"],
    "D": [None],
    "E": ["book bad"],
}


def _reviews_df(spark, texts_by_asin):
    return create_table_df(
        spark,
        "reviews",
        *[
            {"asin": asin, "review_text": review}
            for asin in texts_by_asin
            for review in texts_by_asin[asin]
        ]
    )


def _compute_summary(spark, prices, texts_by_asin):
    books_df = create_table_df(
        spark, "books", *[{"asin": asin, "price": price} for asin, price in prices]
    )
    (summary,) = collect_dicts(
        correlation.summarize_correlation(
            correlation.build_price_length_points(
                books_df, _reviews_df(spark, texts_by_asin)
            )
        )
    )
    return summary


@pytest.mark.parametrize(
    ("review", "pieces", "length"),
    [
        (" a  b ", ["", "a", "b", ""], 5),
        ("", [""], 1),
        (" ", ["", ""], 2),
        (None, None, 2),
        ("a\tb\nc", ["a", "b", "c"], 1),
        ("a\x0bb", ["a", "b"], 1),
        ("a\xa0b", ["a\xa0b"], 1),
    ],
)
def test_words_and_review_length_use_different_tokenization(
    spark, review, pieces, length
):
    result_df = create_df(spark, "text string", [(review,)]).select(
        text.words("text"), text.review_length("text")
    )
    assert collect_tuples(result_df) == [(pieces, length)]


def test_tfidf_scores(spark):
    scores = {
        (row["asin"], row["word"]): row["tfidf"]
        for row in collect_dicts(words.compute_book_tfidf(_reviews_df(spark, TEXTS)))
    }
    rare_word_idf = log(4)
    assert scores == pytest.approx(
        {(asin, "book"): 0 for asin in "ABCE"}
        | {
            ("A", "good"): rare_word_idf / 2,
            ("A", "read"): rare_word_idf / 4,
            ("E", "bad"): rare_word_idf / 2,
        }
        | {("B", ""): rare_word_idf / 3, ("B", "Good"): rare_word_idf / 3}
    )


def test_null_asin_reviews_affect_idf_but_are_not_scored(spark):
    scores_df = words.compute_book_tfidf(
        _reviews_df(spark, {"A": ["shared own"], None: ["shared"]})
    )
    assert collect_tuples(scores_df, "asin", "word", "idf") == [
        ("A", "own", pytest.approx(log(2))),
        ("A", "shared", 0),
    ]


def test_correlation(spark):
    summary = _compute_summary(spark, PRICES.items(), TEXTS)
    expected_sums = {
        "n_points": 3,
        "sum_x": 7,
        "sum_y": 6,
        "sum_xy": 16,
        "sum_xx": 21,
        "sum_yy": 13.5,
    }
    assert summary == pytest.approx(expected_sums | {"r": 0.755929})


def test_prices_are_rounded_to_single_precision(spark):
    assert _compute_summary(spark, [("A", 9.99)], TEXTS)["sum_x"] == 9.989999771118164


@pytest.mark.parametrize(
    "prices",
    [
        [],
        [("A", 2.0)],
        [("A", 2.0), ("B", 4.0)],
        21 * [("A", 0.1), ("C", 0.1)],
        [("A", 1e300), ("C", 1.0)],
    ],
    ids=[
        "no point",
        "one point",
        "constant length",
        "constant price",
        "price beyond single precision",
    ],
)
def test_undefined_correlation_is_null(spark, prices):
    summary = _compute_summary(spark, prices, TEXTS)
    assert (summary["n_points"], summary["r"]) == (len(prices), None)
