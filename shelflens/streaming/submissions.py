"""Streaming jobs for review and book submissions.

Submissions can be redelivered at any time. These jobs deduplicate against their stored tables instead of using
a streaming ``dropDuplicates``, which would shuffle every duplicate of a hot key to the same task. Duplicates share
the same ``received_at``, so each batch reads only the day partitions it touches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelflens import schemas
from shelflens.functions.times import SECONDS_PER_MINUTE
from shelflens.jobs.appending import ADDED, validate_review_submissions
from shelflens.jobs.tables import quarantine
from shelflens.jobs.term_index import TermIndex
from shelflens.operators.admission import DUPLICATE
from shelflens.operators.as_of import events_between
from shelflens.operators.joins import lookup_join, semi_join
from shelflens.operators.ranking import first_per_key
from shelflens.operators.sessions import merge_spans
from shelflens.sources.store import Store, TableSpec
from shelflens.streaming import runner
from shelflens.streaming.daily_tables import (
    IngestedSubmissions,
    build_day_partition_filter,
)
from shelflens.workspace import materialize

NEW_REVIEWS = TableSpec(
    "new_reviews",
    StructType([schemas.REVIEW_SUBMISSIONS["submission_id"], *schemas.REVIEWS]),
    key=("id",),
    merge=lambda df: first_per_key(df, "id", ["submission_id"]),
)
EARLY_REVIEWS = TableSpec(
    "early_reviews/matches",
    "submission_id bigint, asin string, n_reviews bigint, first_review_at timestamp",
    key=("submission_id",),
)


def _deduplicate_submissions(
    submissions: DataFrame, seen: IngestedSubmissions, batch: str
) -> DataFrame:
    """Return one row per submission not seen in earlier batches, and record those submissions in ``seen``."""
    incoming = materialize(submissions)
    return semi_join(
        incoming, seen.admit(incoming, batch), "submission_id"
    ).dropDuplicates(["submission_id"])


class NewReviews(runner.StreamJob):
    """Ingest submitted reviews that aren't in a static review table.

    For each review id, the row with the lowest ``submission_id`` is kept, even if it arrives late.
    """

    streams = ("review_submissions",)
    static = ("reviews", "books")

    def __init__(self, store: Store, reviews: DataFrame, books: DataFrame) -> None:
        super().__init__(store)
        self.reviews = reviews
        self.books = books
        self.seen = IngestedSubmissions(store, "new_reviews_seen")
        self.accepted = store.table(NEW_REVIEWS)

    def start(
        self, submissions: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Store valid submissions and quarantine invalid ones with their rejection reason."""
        return [
            runner.start(
                submissions, self.store, NEW_REVIEWS.name, self._take, interval
            )
        ]

    def current(self) -> DataFrame:
        """Return one row per new review id."""
        return self.accepted.read()

    def _take(self, submissions: DataFrame, batch: str) -> None:
        new_submissions = _deduplicate_submissions(submissions, self.seen, batch)
        validated = validate_review_submissions(
            new_submissions, self.reviews, self.books
        )
        status = F.col("status")
        quarantine(
            self.store,
            NEW_REVIEWS.name,
            validated.filter(~status.isin(ADDED, DUPLICATE)),
            "submission_id",
            batch,
        )
        self.accepted.append(validated.filter(status == ADDED), batch)
        self.accepted.compact(runner.MAX_COMMITS)


class LiveScores(runner.StreamJob):
    """Maintain TF-IDF scores over all submitted reviews from incrementally updated word counts."""

    streams = ("review_submissions",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.seen = IngestedSubmissions(store, "live_scores_seen")
        self.index = TermIndex(store, "live_scores")

    def start(
        self, submissions: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Deduplicate submissions and add their word counts to the term index."""
        texts = submissions.select(
            "submission_id", "received_at", "asin", "review_text"
        )
        return [runner.start(texts, self.store, "live_scores", self._take, interval)]

    def current(self) -> DataFrame:
        """Return the current scores as ``(asin, word, word_count, tfidf)``."""
        return self.index.scores()

    def _take(self, texts: DataFrame, batch: str) -> None:
        new_submissions = materialize(_deduplicate_submissions(texts, self.seen, batch))
        self.index.add_unseen(
            new_submissions.withColumnRenamed("submission_id", "id"), batch
        )
        self.index.table.compact(runner.MAX_COMMITS)


class ReviewerSessions(runner.StreamJob):
    """Sessionize each reviewer's submissions. A late submission can merge two existing sessions."""

    streams = ("review_submissions",)
    _SUMS = ("n_submissions", "n_ratings", "rating_sum")

    def __init__(
        self, store: Store, gap_seconds: int = 30 * SECONDS_PER_MINUTE
    ) -> None:
        super().__init__(store)
        self.gap_seconds = gap_seconds
        sum_columns_ddl = ", ".join(f"{name} bigint" for name in self._SUMS)
        schema = f"reviewer_id string, started_at timestamp, ended_at timestamp, {sum_columns_ddl}"
        self.seen = IngestedSubmissions(
            store, "reviewer_sessions/seen", "reviewer_id string", "overall int"
        )
        self.sessions = store.table(
            TableSpec(
                "reviewer_sessions/sessions", schema, ("reviewer_id",), self._merge
            )
        )

    def start(
        self, submissions: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Store each batch's new submissions as sessions, which are merged across batches."""
        with_reviewer = submissions.select(*self.seen.columns).dropna(
            subset="reviewer_id"
        )
        return [
            runner.start(
                with_reviewer, self.store, "reviewer_sessions", self._take, interval
            )
        ]

    def current(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        sessions = self.sessions.read().withColumn(
            "mean_rating", F.try_divide("rating_sum", "n_ratings")
        )
        return sessions.drop("rating_sum", "n_ratings")

    def _take(self, submissions: DataFrame, batch: str) -> None:
        event_spans = self.seen.admit(submissions, batch).select(
            "reviewer_id",
            F.col("received_at").alias("started_at"),
            F.col("received_at").alias("ended_at"),
            F.lit(1).alias("n_submissions"),
            F.col("overall").isNotNull().cast("int").alias("n_ratings"),
            F.col("overall").alias("rating_sum"),
        )
        self.sessions.append(self._merge(event_spans), batch)
        self.sessions.compact(runner.MAX_COMMITS)

    def _merge(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, "reviewer_id", self.gap_seconds, self._SUMS)


class EarlyReviews(runner.StreamJob):
    """Count the reviews received within ``period`` after each book submission, whichever stream is ahead.

    A stream-stream join would pair every submission of a popular book with all its reviews. Instead, this job stores
    the arrival times of both streams and recounts only the books whose period a batch may have affected.
    """

    streams = ("book_submissions", "review_submissions")

    def __init__(self, store: Store, period: timedelta = timedelta(hours=24)) -> None:
        super().__init__(store)
        self.period = period
        self.books = IngestedSubmissions(store, "early_reviews/books", "asin string")
        self.reviews = IngestedSubmissions(
            store, "early_reviews/reviews", "asin string"
        )
        self.matches = store.table(EARLY_REVIEWS)

    def start(
        self, books: DataFrame, reviews: DataFrame, *, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one query over the union of the book and review submission streams."""
        columns = self.books.columns
        submissions = books.select(*columns, F.lit(True).alias("is_book")).union(
            reviews.select(*columns, F.lit(False))
        )
        return [
            runner.start(submissions, self.store, "early_reviews", self._take, interval)
        ]

    def current(self) -> DataFrame:
        """Return one row per book submission."""
        return self.matches.read()

    def _take(self, submissions: DataFrame, batch: str) -> None:
        new_books = self.books.admit(submissions.filter("is_book"), batch)
        new_submissions = new_books.union(
            self.reviews.admit(submissions.filter("NOT is_book"), batch)
        )

        received_micros = F.unix_micros("received_at")
        period_micros = self.period // timedelta(microseconds=1)
        time_ranges = new_submissions.groupBy("asin").agg(
            F.min(received_micros).alias("first"), F.max(received_micros).alias("last")
        )
        partition_filter = build_day_partition_filter(
            new_submissions, "received_at", self.period
        )
        within_lookback = received_micros >= F.col("first") - period_micros
        books = lookup_join(
            self.books.read(partition_filter), time_ranges, "asin"
        ).filter(within_lookback & (received_micros <= F.col("last")))
        reviews = lookup_join(
            self.reviews.read(partition_filter), time_ranges, "asin"
        ).filter(within_lookback & (received_micros <= F.col("last") + period_micros))

        books = books.select(*new_submissions.columns).union(
            new_books.filter("asin IS NULL")
        )
        received_at = F.col("received_at")
        event_counts = events_between(
            books,
            received_at,
            F.timestamp_micros(received_micros + period_micros),
            reviews,
            received_at,
            "asin",
        )
        review_counts = event_counts.withColumnsRenamed(
            {"n_events": "n_reviews", "first_event_at": "first_review_at"}
        )
        self.matches.append(review_counts, batch)
        self.matches.compact(runner.MAX_COMMITS)
