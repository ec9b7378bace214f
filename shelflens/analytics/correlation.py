"""Correlation between book price and review length.

A *point* is a catalogue row with a price and at least one review. It pairs ``price`` with ``avg_length``, the
mean length of its reviews. Points are unweighted, and an asin that appears twice produces two points.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.aggregates import pearson, is_non_constant
from shelflens.functions.books import (
    best_rank,
    genres,
    known_price,
    to_single_precision,
)
from shelflens.functions.hashing import hash_to_uniform
from shelflens.functions.reviews import review_day
from shelflens.functions.text import review_length
from shelflens.operators.joins import lookup_join
from shelflens.operators.ranking import exact_medians, value_ranks
from shelflens.workspace import materialize, materialize_and_observe

# CDF of Poisson(1), truncated where it reaches 1 to within double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def _normalized_price() -> Column:
    return to_single_precision(known_price(F.col("price")))


def _coefficient() -> list[Column]:
    return [
        F.count("price").alias("n_points"),
        pearson(F.col("price"), F.col("avg_length")).alias("r"),
    ]


def filter_priced_books(books: DataFrame) -> DataFrame:
    """Return books with an asin and a finite, positive price, rounding the price to single precision."""
    return books.withColumn("price", _normalized_price()).dropna(
        subset=["asin", "price"]
    )


def compute_avg_review_lengths(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate reviews per book into ``(asin, n_reviews, avg_length)``, plus any ``extra_aggs``."""
    return reviews.groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.avg(review_length("review_text")).alias("avg_length"),
        *extra_aggs,
    )


def join_review_lengths(books: DataFrame, lengths: DataFrame) -> DataFrame:
    """Build points by joining priced books to precomputed average review lengths."""
    return lookup_join(filter_priced_books(books), lengths, "asin")


def build_price_length_points(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return priced books that have reviews, adding ``n_reviews`` and ``avg_length``."""
    return join_review_lengths(books, compute_avg_review_lengths(reviews))


def summarize_correlation(points: DataFrame) -> DataFrame:
    """Return one row with the point count, the five correlation sums and Pearson's ``r``, computed in a single pass.

    ``r`` uses central moments because deriving it from the raw sums loses precision on large inputs.
    """
    x, y = F.col("price"), F.col("avg_length")
    terms = {"sum_x": x, "sum_y": y, "sum_xy": x * y, "sum_xx": x * x, "sum_yy": y * y}
    n_points, r = _coefficient()
    return points.agg(
        n_points, *[F.sum(term).alias(name) for name, term in terms.items()], r
    )


def with_fitted_line(points: DataFrame) -> DataFrame:
    """Fit a least-squares line to all points and return each point with its predicted ``fitted_length``."""
    materialized = materialize(
        points.select("oid", "asin", "n_reviews", "price", "avg_length")
    )
    x, y = F.col("price"), F.col("avg_length")
    slope = F.when(is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    line = materialized.agg(
        F.struct(slope.alias("slope"), F.avg(x).alias("x"), F.avg(y).alias("y"))
    ).scalar()
    fitted = F.col("line.y") + F.col("line.slope") * (x - F.col("line.x"))
    return materialized.withColumn("line", line).select(
        *materialized.columns, fitted.alias("fitted_length")
    )


def correlate_by_genre(points: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` per genre, counting a point once in each of its genres."""
    n_points, r = _coefficient()
    return (
        points.select(
            F.explode(genres("categories")).alias("genre"), "price", "avg_length"
        )
        .groupBy("genre")
        .agg(
            n_points,
            F.avg("price").alias("mean_price"),
            F.avg("avg_length").alias("mean_length"),
            r,
        )
    )


def correlate_over_time(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` as of the end of each year that has reviews, using current prices."""
    dated_reviews = reviews.withColumn(
        "year", F.year(review_day(F.col("unix_review_time")))
    ).dropna(subset="year")
    # Review timestamps are 32-bit epoch seconds, so fewer than 70 years are collected.
    yearly_totals, years = materialize_and_observe(
        dated_reviews.groupBy("asin", "year").agg(
            F.count("*").alias("n_reviews"),
            F.sum(review_length("review_text")).alias("length"),
        ),
        F.collect_set("year"),
    )
    review_year = F.explode(F.lit(sorted(years)).cast("array<int>")).alias(
        "review_year"
    )
    lengths = (
        yearly_totals.select("*", review_year)
        .filter(F.col("year") <= F.col("review_year"))
        .groupBy("asin", "review_year")
        .agg((F.sum("length") / F.sum("n_reviews")).alias("avg_length"))
    )
    year_spine = reviews.sparkSession.range(1).select(review_year)
    return (
        join_review_lengths(books.select("asin", "price"), lengths)
        .unionByName(year_spine, allowMissingColumns=True)
        .groupBy("review_year")
        .agg(*_coefficient())
    )


def _rank_axis_values(points: DataFrame, *axes: str) -> DataFrame:
    return value_ranks(points.unpivot([], list(axes), "axis", "value"), "axis", "value")


def compute_spearman(points: DataFrame) -> DataFrame:
    """Compute Spearman's rank correlation ``rho``, using average ranks for ties."""
    axes = ("price", "avg_length")
    ranked = materialize(points.select(*axes))
    ranks = _rank_axis_values(ranked, *axes).withColumn(
        "rank", F.col("n_below") + (F.col("n_equal") + 1) / 2
    )
    for axis in axes:
        axis_ranks = ranks.filter(F.col("axis") == axis).select("value", "rank")
        ranked = lookup_join(ranked, axis_ranks.toDF(axis, f"{axis}_rank"), axis)
    rho = pearson(F.col("price_rank"), F.col("avg_length_rank"))
    return ranked.agg(F.count("*").alias("n_points"), rho.alias("rho"))


def summarize_by_price_decile(points: DataFrame) -> DataFrame:
    """Summarize review length by price decile. Tied prices share a decile, so deciles may be uneven or missing."""
    materialized, n_points = materialize_and_observe(
        points.select("price", "avg_length"), F.count("*")
    )
    decile = (F.floor(10 * F.col("n_below") / max(n_points, 1)) + 1).cast("int")
    deciles = _rank_axis_values(materialized, "price").select(
        F.col("value").alias("price"), decile.alias("decile")
    )
    binned = materialize(lookup_join(materialized, deciles, "price"))
    decile_stats = binned.groupBy("decile").agg(
        F.count("*").alias("n_points"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("avg_length").alias("mean_length"),
    )
    return decile_stats.join(
        exact_medians(binned, "decile", "avg_length", "median_length"), "decile"
    )


def compute_metric_correlations(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of five book metrics, each over the books where both are non-null."""
    review_stats = reviews.groupBy("asin").agg(
        F.count("*").alias("n_reviews"),
        F.avg("overall").alias("mean_rating"),
        F.avg(review_length("review_text")).alias("avg_length"),
    )
    catalog = books.select(
        "asin",
        _normalized_price().alias("price"),
        best_rank("sales_rank").alias("sales_rank"),
    )
    metrics = (
        lookup_join(catalog, review_stats, "asin", "left")
        .fillna(0, "n_reviews")
        .drop("asin")
    )
    correlations = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.regr_count(a, b).alias("n_points"),
            pearson(F.col(a), F.col(b)).alias("r"),
        )
        for a, b in combinations(sorted(metrics.columns), 2)
    ]
    return metrics.agg(F.array(*correlations).alias("cells")).select(F.inline("cells"))


def bootstrap_correlation(
    points: DataFrame, n_resamples: int = 1000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute Pearson's ``r`` with a percentile confidence interval from a Poisson bootstrap.

    Each point's draw count in each resample is derived independently from a hash of its ``oid``. This allows all
    resamples to be aggregated in one pass and keeps task retries deterministic.
    """
    n_partitions = points.sparkSession.sparkContext.defaultParallelism
    materialized = materialize(
        points.select("oid", "price", "avg_length").repartition(n_partitions, "oid")
    )
    uniform = F.col("chance")
    n_draws = F.coalesce(
        *[F.when(uniform < cum_prob, k) for k, cum_prob in enumerate(_POISSON_CDF)],
        F.lit(0),
    )
    coefficients = (
        materialized.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples)))
        )
        .withColumn("chance", hash_to_uniform(F.lit(seed), "resample", "oid"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), n_draws)))
        .groupBy("resample")
        .agg(*_coefficient())
    )
    tail_prob = (1 - confidence) / 2
    interval = coefficients.agg(F.percentile("r", [tail_prob, 1 - tail_prob])).scalar()
    return (
        materialized.agg(*_coefficient())
        .withColumn("ends", F.when(F.col("r").isNotNull(), interval))
        .select(
            "n_points",
            "r",
            F.get("ends", 0).alias("r_low"),
            F.get("ends", 1).alias("r_high"),
        )
    )
