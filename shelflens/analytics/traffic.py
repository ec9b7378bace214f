"""Site traffic analytics from the web server logs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelflens.functions import requests
from shelflens.functions.aggregates import total
from shelflens.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    parse_log_time,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from shelflens.operators.as_of import totals_as_of
from shelflens.operators.ranking import number_rows

ACTIVITY_COUNTS = (
    "n_requests",
    "n_views",
    "books_viewed",
    "n_searches",
    "reviews_sent",
    "books_sent",
)


def with_request_timestamp(logs: DataFrame) -> DataFrame:
    """Add a ``requested_at`` timestamp, which is null where ``logged_at`` can't be parsed."""
    return logs.withColumn("requested_at", parse_log_time(F.col("logged_at")))


def extract_book_views(logs: DataFrame) -> DataFrame:
    """Return ``(id, asin, viewed_at)`` for each book page request with a valid timestamp."""
    page_requests = with_request_timestamp(
        logs.filter(F.col("request").startswith(requests.BOOK_PAGE_PREFIX))
    )
    return page_requests.select(
        "id",
        requests.viewed_asin(F.col("request")).alias("asin"),
        F.col("requested_at").alias("viewed_at"),
    ).dropna(subset=["asin", "viewed_at"])


def summarize_route_traffic(logs: DataFrame) -> DataFrame:
    """Count requests and their outcomes by hour, method and route. Invalid timestamps are grouped under a null hour."""
    request = F.col("request")
    response = F.col("response")
    return (
        with_request_timestamp(logs)
        .groupBy(
            time_bucket_start("requested_at", SECONDS_PER_HOUR).alias("hour_start"),
            requests.http_method(request).alias("http_method"),
            requests.route(request).alias("route"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(requests.is_ok(response)).alias("n_ok"),
            F.count_if(requests.is_client_error(response)).alias("n_client_errors"),
            F.count_if(requests.is_server_error(response)).alias("n_server_errors"),
        )
    )


def detect_error_episodes(
    logs: DataFrame,
    bucket_seconds: int = 10 * SECONDS_PER_MINUTE,
    min_error_rate: float = 0.25,
) -> DataFrame:
    """Find runs of consecutive time buckets with a server error rate of at least ``min_error_rate``."""
    error_buckets = (
        with_request_timestamp(logs)
        .groupBy(time_bucket_index("requested_at", bucket_seconds).alias("slot"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(requests.is_server_error(F.col("response"))).alias(
                "n_server_errors"
            ),
        )
        .filter(
            F.col("slot").isNotNull()
            & (F.col("n_server_errors") >= min_error_rate * F.col("n_requests"))
        )
    )
    # Gaps and islands: the bucket index minus its row number is constant within a run.
    return (
        number_rows(error_buckets, ["slot"])
        .groupBy((F.col("slot") - F.col("place")).alias("run"))
        .agg(
            F.timestamp_seconds(F.min("slot") * bucket_seconds).alias("started_at"),
            F.timestamp_seconds((F.max("slot") + 1) * bucket_seconds).alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_server_errors").alias("n_server_errors"),
        )
        .drop("run")
    )


def get_ratings_as_of_views(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each book page view with the book's rating count and mean rating as of the view time."""
    rated_reviews = reviews.filter(
        F.col("overall").isNotNull() & (F.col("unix_review_time") > 0)
    )
    sum_exprs = {"n_ratings": F.lit(1), "rating_sum": F.col("overall")}
    views = totals_as_of(
        extract_book_views(logs),
        F.col("viewed_at"),
        rated_reviews,
        F.timestamp_seconds("unix_review_time"),
        "asin",
        sum_exprs,
    )
    return views.withColumn(
        "mean_rating", F.try_divide("rating_sum", "n_ratings")
    ).drop("rating_sum")


def daily_activity(
    logs: DataFrame,
    review_submissions: DataFrame,
    book_submissions: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Aggregate traffic and submissions per UTC day, optionally restricted to ``days``."""
    if days:
        # Range filters on the stored columns allow predicate pushdown; a filter on the derived date doesn't.
        logs = logs.filter(
            reduce(
                or_,
                [F.col("logged_at").between(f"{day} 00", f"{day} 24") for day in days],
            )
        )
        day_starts = [
            datetime(day.year, day.month, day.day, tzinfo=timezone.utc) for day in days
        ]
        date_filter = reduce(
            or_,
            [
                F.col("received_at").between(start, start + timedelta(days=1))
                for start in day_starts
            ],
        )
        review_submissions = review_submissions.filter(date_filter)
        book_submissions = book_submissions.filter(date_filter)

    def group_by_day(df: DataFrame, timestamp_col: str) -> GroupedData:
        day = utc_date(timestamp_col)
        return df.filter(day.isNotNull() if days is None else day.isin(*days)).groupBy(
            day.alias("activity_day")
        )

    viewed_asin = requests.viewed_asin(F.col("request"))
    activity = group_by_day(with_request_timestamp(logs), "requested_at").agg(
        F.count("*").alias("n_requests"),
        F.count(viewed_asin).alias("n_views"),
        F.count_distinct(viewed_asin).alias("books_viewed"),
        F.count_if(F.col("request").startswith(requests.SEARCH_PREFIX)).alias(
            "n_searches"
        ),
    )
    for name, submissions in (
        ("reviews_sent", review_submissions),
        ("books_sent", book_submissions),
    ):
        submission_counts = group_by_day(submissions, "received_at").agg(
            F.count_distinct("submission_id").alias(name)
        )
        activity = activity.unionByName(submission_counts, allowMissingColumns=True)
    return activity.groupBy("activity_day").agg(
        *[total(name).alias(name) for name in ACTIVITY_COUNTS]
    )
