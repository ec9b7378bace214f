"""Streaming jobs that incrementally update review metrics. Spark's state store holds one small row per book."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.analytics import correlation
from shelflens.functions.aggregates import latest, total
from shelflens.operators.joins import semi_join
from shelflens.sources.store import Store, TableSpec
from shelflens.streaming import runner

BOOK_RATINGS = TableSpec(
    "book_ratings",
    "asin string, n_reviews bigint, mean_rating double, latest_id bigint",
    key=("asin",),
)
REVIEW_LENGTHS = TableSpec(
    "review_lengths", "asin string, n_reviews bigint, avg_length double", key=("asin",)
)
PRICE_LENGTH_CORRELATION = TableSpec(
    "price_length_correlation", "n_reviews bigint, n_points bigint, r double"
)
# Running sums over all data points. ``turnover`` accumulates every squared length ever added or retracted.
_SUMS = ("n_reviews", "n_points", "x", "y", "xy", "xx", "yy", "turnover")
MOMENTS = TableSpec(
    "price_length_moments", ", ".join(f"{name} double" for name in _SUMS)
)

# Below this fraction of the sum of squares, a variance term computed from the running sums loses too much precision.
_MIN_SPREAD = 1e-5


class BookRatings(runner.StreamJob):
    """Maintain the review count, mean rating and latest review ID for each book."""

    streams = ("reviews",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.ratings = store.table(BOOK_RATINGS)

    def start(
        self, reviews: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start a query that upserts the aggregates of the books updated in each micro-batch."""
        ratings_by_book = (
            reviews.dropna(subset="asin")
            .groupBy("asin")
            .agg(
                F.count("*").alias("n_reviews"),
                F.avg("overall").alias("mean_rating"),
                latest(F.col("id"), "unix_review_time").alias("latest_id"),
            )
        )
        return [
            runner.upsert_streaming_aggregate(
                ratings_by_book, self.store, self.ratings, interval
            )
        ]

    def current(self) -> DataFrame:
        """Return the current rating aggregates, one row per reviewed book."""
        return self.ratings.read()


class PriceLengthCorrelation(runner.StreamJob):
    """Maintain the correlation between price and average review length, using a static book catalogue.

    Each micro-batch updates the running sums by retracting the previous data points of changed books and adding their
    new ones. The full catalogue is joined only when price or length variance is near zero, where computing from the
    sums is numerically unstable.
    """

    streams = ("reviews",)
    static = ("books",)

    def __init__(self, store: Store, books: DataFrame) -> None:
        super().__init__(store)
        self.books = books
        self.lengths = store.table(REVIEW_LENGTHS)
        self.moments = store.table(MOMENTS)
        self.published = store.table(PRICE_LENGTH_CORRELATION)

    def start(
        self, reviews: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Publish the coefficient after each micro-batch, using stored per-book lengths instead of review text."""
        return [
            runner.start(
                correlation.compute_avg_review_lengths(reviews),
                self.store,
                PRICE_LENGTH_CORRELATION.name,
                self._take,
                interval,
            )
        ]

    def current(self) -> DataFrame:
        """Return the latest published result, or the result for zero reviews before the first micro-batch."""
        published = self.published.read()
        return self._coefficient() if published.isEmpty() else published

    def _take(self, batch_df: DataFrame, batch_id: str) -> None:
        runner.upsert(self.lengths, batch_df, batch_id)
        new_lengths = self.lengths.read_batch(batch_id).withColumn(
            "key", F.struct("asin")
        )
        old_lengths = semi_join(
            self.lengths.read(before=batch_id).withColumn("key", F.struct("asin")),
            new_lengths,
            "key",
        )
        signed_lengths = new_lengths.withColumn("sign", F.lit(1)).union(
            old_lengths.withColumn("sign", F.lit(-1))
        )
        self.moments.append(self._change_in_sums(signed_lengths), batch_id)
        self.moments.compact(runner.MAX_COMMITS)
        self.published.replace(self._from_sums() or self._coefficient())

    def _change_in_sums(self, lengths: DataFrame) -> DataFrame:
        sign = F.col("sign")
        x = F.col("price")
        y = F.col("avg_length")
        points = correlation.join_review_lengths(
            semi_join(self.books, lengths, "asin"), lengths
        )
        signed_sums = [total(sign * term) for term in (1, x, y, x * y, x * x, y * y)]
        deltas = points.agg(*signed_sums, total(y * y)).toDF(*_SUMS[1:])
        return deltas.withColumn(
            "n_reviews", lengths.agg(total(sign * F.col("n_reviews"))).scalar()
        )

    def _from_sums(self) -> DataFrame | None:
        n_reviews, n, sum_x, sum_y, sum_xy, sum_xx, sum_yy, unsigned_sum_yy = (
            self.moments.read().agg(*map(total, _SUMS)).first()
        )
        scaled_var_x = n * sum_xx - sum_x * sum_x
        scaled_var_y = n * sum_yy - sum_y * sum_y
        if not (
            scaled_var_x > _MIN_SPREAD * n * sum_xx
            and scaled_var_y > _MIN_SPREAD * n * unsigned_sum_yy
        ):
            return None
        r = max(
            -1.0,
            min(
                1.0,
                (n * sum_xy - sum_x * sum_y) / math.sqrt(scaled_var_x * scaled_var_y),
            ),
        )
        return (
            self.store.spark.range(1)
            .select(*map(F.lit, (n_reviews, n, r)))
            .toDF("n_reviews", "n_points", "r")
        )

    def _coefficient(self) -> DataFrame:
        lengths = self.lengths.read()
        summary = correlation.summarize_correlation(
            correlation.join_review_lengths(self.books, lengths)
        )
        return summary.select(
            lengths.agg(total("n_reviews")).scalar().alias("n_reviews"), "n_points", "r"
        )
