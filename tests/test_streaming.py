"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shelflens.jobs.tables import get_quarantine_spec
from shelflens.plans import streams_sql
from shelflens.plans.shared_sql import TIMED_LOGS
from shelflens.sources.tables import stream_table
from shelflens.streaming import runner
from shelflens.streaming.reviews import BookRatings, PriceLengthCorrelation
from shelflens.streaming.submissions import (
    EarlyReviews,
    LiveScores,
    NewReviews,
    ReviewerSessions,
)
from shelflens.streaming.traffic import RequestHealth, TrendingBooks
from tests.support.compare import assert_matches_sql
from tests.support.failures import stop_at_write
from tests.support.tables import load_rows, collect_tuples, write_rows

N_PARTS = 3


@pytest.fixture
def deliver(tmp_path, awkward_dir):
    """Return a function that writes a job's static tables and one part of each randomly ordered stream as input."""

    def write_part(kind, part):
        input_dir = tmp_path / "arrivals"
        for table_name in kind.static:
            write_rows(
                input_dir / f"{table_name}.parquet",
                table_name,
                load_rows(awkward_dir, table_name),
            )
        for table_name in kind.streams:
            rows = load_rows(awkward_dir, table_name)
            Random(1).shuffle(rows)
            write_rows(
                input_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::N_PARTS],
            )
        return str(input_dir)

    return write_part


@pytest.mark.parametrize(
    ("kind", "stopped_write", "sql"),
    [
        pytest.param(
            NewReviews, 2, streams_sql.STREAM_ADD_REVIEWS_SQL, id="new_reviews"
        ),
        pytest.param(
            BookRatings, 1, streams_sql.STREAM_BOOK_RATINGS_SQL, id="book_ratings"
        ),
        pytest.param(LiveScores, 1, streams_sql.STREAM_TFIDF_SQL, id="scores"),
        pytest.param(
            PriceLengthCorrelation,
            2,
            streams_sql.STREAM_PRICE_LENGTH_CORRELATION_SQL,
            id="correlation",
        ),
        pytest.param(
            RequestHealth, 2, streams_sql.STREAM_REQUEST_HEALTH_SQL, id="request_health"
        ),
        pytest.param(
            TrendingBooks, 1, streams_sql.STREAM_TRENDING_BOOKS_SQL, id="trending_books"
        ),
        pytest.param(
            ReviewerSessions, 2, streams_sql.STREAM_REVIEWER_SESSIONS_SQL, id="sessions"
        ),
        pytest.param(
            EarlyReviews, 3, streams_sql.STREAM_NEW_BOOK_REVIEWS_SQL, id="early_reviews"
        ),
    ],
)
def test_resumed_stream_matches_batch_result(
    store, deliver, awkward_dir, monkeypatch, kind, stopped_write, sql
):
    runner.run_stream_job(kind, store, deliver(kind, 0))
    with stop_at_write(stopped_write), pytest.raises(StreamingQueryException):
        runner.run_stream_job(kind, store, deliver(kind, 1))
    with monkeypatch.context() as compaction_patch:
        compaction_patch.setattr(runner, "MAX_COMMITS", 1)
        runner.run_stream_job(kind, store, deliver(kind, 1))
    job = runner.run_stream_job(kind, store, deliver(kind, 2), files_per_batch=1)
    assert_matches_sql(job.current(), sql, awkward_dir)
    monkeypatch.setattr("shelflens.sources.store.SMALL_COMMIT_BYTES", 0)
    assert_matches_sql(job.current(), sql, awkward_dir)


def test_correlation_is_published_after_each_batch(store, deliver):
    for part, n_reviews in enumerate([101, 201]):
        job = runner.run_stream_job(
            PriceLengthCorrelation, store, deliver(PriceLengthCorrelation, part)
        )
        assert collect_tuples(job.published.read(), "n_reviews") == [(n_reviews,)]


def test_unparseable_timestamps_are_quarantined(store, awkward_dir):
    runner.run_stream_job(RequestHealth, store, awkward_dir)
    quarantined_df = (
        store.table(get_quarantine_spec("request_health")).read().select("source_id")
    )
    sql = (
        f"WITH {TIMED_LOGS} SELECT id AS source_id FROM logs WHERE requested_at IS NULL"
    )
    assert_matches_sql(quarantined_df, sql, awkward_dir)


def test_invalid_submissions_are_quarantined(store, awkward_dir):
    runner.run_stream_job(NewReviews, store, awkward_dir)
    reasons = collect_tuples(
        store.table(get_quarantine_spec("new_reviews")).read(), "reason"
    )
    assert set(reasons) == {("no_id",), ("unknown_book",), ("known_id",)}


def test_redelivered_submission_is_quarantined_once(store, tmp_path):
    submission = {"submission_id": 1, "received_at": datetime(2024, 3, 1, 23, 59, 59)}
    for table_name in NewReviews.static:
        write_rows(tmp_path / f"{table_name}.parquet", table_name, [])
    for part in range(2):
        write_rows(
            tmp_path / "review_submissions.parquet" / f"{part}.parquet",
            "review_submissions",
            [submission],
        )
    runner.run_stream_job(NewReviews, store, str(tmp_path), files_per_batch=1)
    assert collect_tuples(
        store.table(get_quarantine_spec("new_reviews")).read_unmerged(), "source_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    "kind", [LiveScores, ReviewerSessions, EarlyReviews, TrendingBooks]
)
def test_batch_prunes_unaffected_day_partitions(store, tmp_path, kind):
    for day in (1, 20):
        event_time = datetime(2024, 3, day, 12)
        row = {
            "submission_id": day,
            "received_at": event_time,
            "logged_at": str(event_time),
            "request": "GET /book/B1",
        }
        row |= {"asin": "B1", "reviewer_id": "R1", "review_text": f"day{day}"}
        for table_name in kind.streams:
            write_rows(
                tmp_path / "arrivals" / f"{table_name}.parquet" / f"{day}.parquet",
                table_name,
                [row],
            )
        # Corrupt the earlier day partitions so the job fails if it reads any of them.
        earlier_files = list(Path(store.root).rglob("epoch_day=*/*.parquet"))
        for file in earlier_files:
            file.write_text("not Parquet")
        job = runner.run_stream_job(kind, store, str(tmp_path / "arrivals"))
    assert earlier_files and job.current().count() == (
        8 if kind is TrendingBooks else 2
    )
    assert not list(Path(store.root).glob("checkpoints/*/state"))


def test_correlation_becomes_null_when_mean_lengths_are_equal(store, tmp_path):
    write_rows(
        tmp_path / "books.parquet",
        "books",
        [{"asin": "A", "price": 1.1}, {"asin": "B", "price": 2.3}],
    )
    batches = [
        [("A", "x"), ("B", "x"), ("B", "x x"), ("B", "x")],
        [("A", "x"), ("A", "x x")],
    ]
    for part, (texts, expected_r) in enumerate(zip(batches, [pytest.approx(1), None])):
        rows = [{"asin": asin, "review_text": text} for asin, text in texts]
        write_rows(tmp_path / "reviews.parquet" / f"{part}.parquet", "reviews", rows)
        assert collect_tuples(
            runner.run_stream_job(
                PriceLengthCorrelation, store, str(tmp_path)
            ).current(),
            "r",
        ) == [(expected_r,)]


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, store, deliver, awkward_dir
):
    job = BookRatings(store)
    (query,) = job.start(
        stream_table(spark, deliver(BookRatings, 0), "reviews"),
        interval="100 milliseconds",
    )
    try:
        for part in range(1, N_PARTS):
            query.processAllAvailable()
            deliver(BookRatings, part)
        # Avoid a race: a file listing started before the last write could make processAllAvailable() return early.
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.current(), streams_sql.STREAM_BOOK_RATINGS_SQL, awkward_dir)
