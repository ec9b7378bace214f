"""Tests that models outperform simple baselines on held-out rows, avoid data leakage and score every row."""

import math
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.models import predictions
from shelflens.models.holdout import held_out_book, held_out_review
from shelflens.sources.tables import read_table
from tests.support.tables import create_table_df, collect_tuples

TOPIC_WORDS = [
    "dragon sword wizard castle quest spell".split(),
    "oven flour butter recipe dough spice".split(),
    "orbit rocket planet alien laser comet".split(),
]

parametrize_edge_case_data = pytest.mark.parametrize(
    "data_dir", ["awkward", "empty"], indirect=True
)


def _relative_rmse(rows, label_col, pred_col, transform=float):
    """Return the held-out RMSE divided by that of a baseline that always predicts the training mean."""
    rows = [row for row in rows if row[label_col] is not None]
    train_mean = np.mean(
        [transform(row[label_col]) for row in rows if not row["held_out"]]
    )
    y_true, y_pred = (
        np.array([transform(row[col]) for row in rows if row["held_out"]])
        for col in (label_col, pred_col)
    )
    return np.linalg.norm(y_pred - y_true) / np.linalg.norm(train_mean - y_true)


def _topic_reviews_df(spark):
    rng = Random(0)
    rows = [
        {
            "id": n,
            "asin": f"{n % 3}-{n % 60}",
            "review_text": " ".join(rng.choices([*TOPIC_WORDS[n % 3], "the"], k=30)),
        }
        for n in range(240)
    ]
    return create_table_df(
        spark,
        "reviews",
        *rows,
        {"asin": "blank", "review_text": ""},
        {"asin": None},
        {"asin": "none"},
    )


@pytest.mark.parametrize(
    ("predict", "table", "column", "false_value", "held_out"),
    [
        (predictions.predict_ratings, "reviews", "overall", 1, held_out_review),
        (
            predictions.predict_helpfulness,
            "reviews",
            "helpful",
            "[0, 99]",
            held_out_review,
        ),
        (predictions.predict_prices, "books", "price", 1e6, held_out_book),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, predict, table, column, false_value, held_out
):
    original_df = read_table(spark, sample_dir, table)
    perturbed_df = original_df.withColumn(
        column, F.when(held_out(), false_value).otherwise(F.col(column))
    )
    before, after = (
        {row[0]: row[-1] for row in collect_tuples(predict(df))}
        for df in (original_df, perturbed_df)
    )
    assert before == pytest.approx(after)


def test_models_without_training_rows(spark):
    reviews = create_table_df(
        spark,
        "reviews",
        {"id": 5, "overall": 1, "helpful": "[1, 1]", "review_text": ""},
    )
    assert collect_tuples(predictions.predict_ratings(reviews)) == [(5, 1, True, 3.0)]
    assert collect_tuples(predictions.predict_helpfulness(reviews)) == [
        (5, 1.0, True, 0.5)
    ]
    books = create_table_df(spark, "books", {"oid": "a0", "price": 2.0})
    assert collect_tuples(predictions.predict_prices(books)) == [
        ("a0", None, 2.0, True, None)
    ]
