"""Star ratings per book: summaries, history, burst detection and bias correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.reviews import review_day, votes
from shelflens.operators.ranking import top_k_per_group
from shelflens.operators.resident import resident_join
from shelflens.workspace import materialize, materialize_and_observe

MIN_STARS = 1
MAX_STARS = 5


def rating_sum_exprs() -> list[Column]:
    """Return the additive review aggregates ``n_reviews``, ``n_ratings`` and ``rating_sum``."""
    return [
        F.count("*").alias("n_reviews"),
        F.count("overall").alias("n_ratings"),
        F.sum("overall").alias("rating_sum"),
    ]


def mean_rating() -> Column:
    """Return the mean rating over rows aggregated with :func:`rating_sum_exprs`, weighting each review equally."""
    return F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("mean_rating")


def compute_rating_totals(reviews: DataFrame) -> DataFrame:
    """Compute :func:`rating_sum_exprs` and ``mean_rating`` per asin."""
    totals = reviews.groupBy("asin").agg(*rating_sum_exprs())
    return totals.withColumn("mean_rating", F.try_divide("rating_sum", "n_ratings"))


def summarize_ratings(reviews: DataFrame) -> DataFrame:
    """Summarize each book's ratings: counts, star histogram, mean, and first and last review dates."""
    day = review_day(F.col("unix_review_time"))
    histogram = [
        F.count_if(F.col("overall") == n).alias(f"stars_{n}")
        for n in range(MIN_STARS, MAX_STARS + 1)
    ]
    return (
        reviews.dropna(subset="asin")
        .groupBy("asin")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("reviewer_id").alias("n_reviewers"),
            *histogram,
            F.avg("overall").alias("mean_rating"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def get_most_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return each book's top ``k`` reviews by helpful-vote ratio, Laplace-smoothed to discount low vote counts."""
    scored = (
        reviews.select(
            "asin", "id", "overall", "summary", votes("helpful").alias("votes")
        )
        .select("asin", "id", "overall", "summary", "votes.*")
        .filter(F.col("asin").isNotNull() & (F.col("total_votes") > 0))
        .withColumn("score", (F.col("helpful_votes") + 1) / (F.col("total_votes") + 2))
    )
    top_reviews = top_k_per_group(
        scored, "asin", [F.desc("score"), F.desc("total_votes"), "id"], k
    )
    return top_reviews.select(
        "asin",
        "place",
        "id",
        "helpful_votes",
        "total_votes",
        "score",
        "overall",
        "summary",
    )


def _aggregate_by_period(reviews: DataFrame, period: Column, alias: str) -> DataFrame:
    """Pre-aggregate ratings by book and period, so windows process one row per period regardless of review volume."""
    return (
        reviews.withColumn(alias, period)
        .dropna(subset=["asin", alias])
        .groupBy("asin", alias)
        .agg(*rating_sum_exprs())
    )


def compute_rating_history(reviews: DataFrame) -> DataFrame:
    """Aggregate each book's ratings by month, with the running count and mean as of month end."""
    month = F.trunc(review_day(F.col("unix_review_time")), "month")
    running_window = (
        Window.partitionBy("asin")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_ratings = F.sum("n_ratings").over(running_window)
    return _aggregate_by_period(
        reviews.dropna(subset="overall"), month, "month_start"
    ).select(
        "asin",
        "month_start",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"),
        total_ratings.alias("total_ratings"),
        (F.sum("rating_sum").over(running_window) / total_ratings).alias(
            "running_mean"
        ),
    )


def detect_review_bursts(
    reviews: DataFrame,
    recent_days: int = 7,
    baseline_days: int = 90,
    min_reviews: int = 5,
) -> DataFrame:
    """Return the days on which a book's recent review count exceeds that of the longer, preceding baseline window."""
    day_window = Window.partitionBy("asin").orderBy("day_number")
    recent_window = day_window.rangeBetween(1 - recent_days, 0)
    baseline_window = day_window.rangeBetween(
        1 - recent_days - baseline_days, -recent_days
    )
    return (
        _aggregate_by_period(
            reviews, review_day(F.col("unix_review_time")), "review_day"
        )
        .withColumn("day_number", F.unix_date("review_day"))
        .select(
            "asin",
            "review_day",
            F.sum("n_reviews").over(recent_window).alias("n_recent"),
            F.coalesce(F.sum("n_reviews").over(baseline_window), F.lit(0)).alias(
                "n_earlier"
            ),
            F.try_divide(
                F.sum("rating_sum").over(recent_window),
                F.sum("n_ratings").over(recent_window),
            ).alias("recent_rating"),
        )
        .filter(
            (F.col("n_recent") >= min_reviews)
            & (F.col("n_recent") > F.col("n_earlier"))
        )
    )


def compute_debiased_ratings(
    reviews: DataFrame, n_iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Compute book ratings corrected for reviewer bias, using alternating regularized means.

    A rating is modelled as the global mean plus a book bias plus a reviewer bias. ``shrinkage`` acts as that
    many neutral reviews, shrinking the biases of books and reviewers with few ratings towards zero.
    """
    valid_reviews = reviews.dropna(subset=["asin", "reviewer_id"]).filter(
        F.col("overall").between(MIN_STARS, MAX_STARS)
    )
    ratings, mean = materialize_and_observe(
        valid_reviews.groupBy("asin", "reviewer_id").agg(*rating_sum_exprs()),
        mean_rating(),
    )
    global_mean = F.lit(mean).cast("double")

    def fit_bias(key: str, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        residual = F.col("rating_sum") - F.col("n_ratings") * (
            global_mean + F.col("offset")
        )
        return df.groupBy(key).agg(
            *extra_aggs,
            (F.sum(residual) / (F.sum("n_ratings") + shrinkage)).alias("offset"),
        )

    with resident_join(ratings, "asin") as join_on_book, resident_join(
        ratings, "reviewer_id"
    ) as join_on_reviewer:
        with_reviewer_bias = ratings.withColumn("offset", F.lit(0.0))
        for _ in range(n_iterations - 1):
            with_book_bias = join_on_book(fit_bias("asin", with_reviewer_bias))
            with_reviewer_bias = join_on_reviewer(
                materialize(fit_bias("reviewer_id", with_book_bias))
            )
        books = materialize(
            fit_bias(
                "asin",
                with_reviewer_bias,
                F.sum("n_ratings").alias("n_ratings"),
                mean_rating(),
            )
        )
    return books.withColumn("fair_rating", global_mean + F.col("offset")).drop("offset")
