"""Predict ratings, helpfulness and prices.

Each job outputs a prediction for every row. A fixed holdout set, flagged ``held_out``, is excluded from training,
so a run's accuracy can be evaluated from its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.analytics.ratings import MAX_STARS, MIN_STARS
from shelflens.functions.aggregates import clip
from shelflens.functions.books import best_rank, known_price
from shelflens.functions.reviews import review_day, votes
from shelflens.functions.text import tokenize_words, review_length
from shelflens.models.holdout import held_out_book, held_out_review
from shelflens.models.regression import TermRegression, log2_bucket, prefix_terms
from shelflens.workspace import materialize

# Bound on the magnitude of log-scale predictions, so that exp() returns a positive, finite double.
_MAX_LOG = 700.0


def _encode_features(**features: Column) -> Column:
    return F.concat(
        *[prefix_terms(name, F.array(value)) for name, value in features.items()]
    )


def _fit_predict(
    df: DataFrame, passthrough_columns: list[Column | str], terms: Column, label: Column
) -> DataFrame:
    examples = materialize(
        df.select(
            *passthrough_columns,
            terms.alias("terms"),
            label.cast("double").alias("label"),
        )
    )
    train_df = examples.filter(~F.col("held_out") & F.col("label").isNotNull())
    return TermRegression.fit(train_df).predict(examples).drop("terms", "label")


def _clip_prediction(low: float, high: float) -> Column:
    return clip(
        F.coalesce("prediction", F.lit((low + high) / 2)), float(low), float(high)
    )


def predict_ratings(reviews: DataFrame) -> DataFrame:
    """Predict each review's star rating from its text and summary."""
    overall = F.col("overall")
    predictions = _fit_predict(
        reviews.dropna(subset="review_text"),
        ["id", "overall", held_out_review()],
        F.concat(
            F.array_distinct(tokenize_words("review_text")),
            prefix_terms("summary", tokenize_words("summary")),
        ),
        F.when(overall.between(MIN_STARS, MAX_STARS), overall),
    )
    return predictions.withColumn(
        "predicted_rating", _clip_prediction(MIN_STARS, MAX_STARS)
    ).drop("prediction")


def predict_helpfulness(reviews: DataFrame) -> DataFrame:
    """Predict each review's share of helpful votes from its length, rating, year, book and reviewer."""
    helpful_share = F.try_divide("votes.helpful_votes", "votes.total_votes")
    terms = _encode_features(
        length=log2_bucket(review_length("review_text")),
        summary_length=log2_bucket(F.length("summary")),
        stars=F.col("overall"),
        year=F.year(review_day(F.col("unix_review_time"))),
        book=F.col("asin"),
        reviewer=F.col("reviewer_id"),
    )
    predictions = _fit_predict(
        reviews.withColumn("votes", votes("helpful")),
        ["id", helpful_share.alias("helpful_share"), held_out_review()],
        terms,
        helpful_share,
    )
    return predictions.withColumn("predicted_share", _clip_prediction(0, 1)).drop(
        "prediction"
    )


def predict_prices(books: DataFrame) -> DataFrame:
    """Predict each book's price by regressing log price on brand, categories, sales rank, title and description."""
    price = known_price(F.col("price"))
    terms = F.concat(
        _encode_features(
            brand=F.lower(F.trim("brand")),
            rank=log2_bucket(best_rank("sales_rank")),
            description_length=log2_bucket(F.length("description")),
        ),
        prefix_terms("category", F.flatten(F.array_compact("categories"))),
        prefix_terms("store", F.map_keys("sales_rank")),
        prefix_terms("title", tokenize_words("title")),
        tokenize_words("description"),
    )
    predictions = _fit_predict(
        books,
        ["oid", "asin", price.alias("known_price"), held_out_book()],
        terms,
        F.ln(price),
    )
    log_price = F.col("prediction")
    predicted_price = F.when(
        log_price.isNotNull(), F.exp(clip(log_price, -_MAX_LOG, _MAX_LOG))
    )
    return predictions.withColumn("predicted_price", predicted_price).drop("prediction")
