"""Appends and upserts are idempotent, and a crash leaves the previous table version readable."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from shelflens.analytics.catalog import backfill_book_details
from shelflens.jobs import appending, catalog_upkeep, daily_report, tables
from shelflens.jobs.term_index import TermIndex
from shelflens.plans.words_sql import TFIDF_REFRESH_SQL
from shelflens.sources.store import TableSpec
from shelflens.sources.tables import read_table, read_tables, read_uploads
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import SimulatedCrash, stop_at_write
from tests.support.tables import (
    create_df,
    collect_dicts,
    create_table_df,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def site(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


def _assert_atomic_and_idempotent(table, apply_batch, stop_at):
    """Assert that a crashed batch changes nothing, and that retrying or redelivering a committed batch is a no-op."""
    rows_before = collect_dicts(table.read())
    with stop_at_write(stop_at), pytest.raises(SimulatedCrash):
        apply_batch("first")
    assert_same_rows(table.read(), rows_before)

    batch_results = collect_dicts(apply_batch("first"))
    rows_after = collect_dicts(table.read())
    assert len(rows_after) > len(rows_before)
    assert_same_rows(apply_batch("first"), batch_results)
    apply_batch("second")
    assert_same_rows(table.read(), rows_after)


def test_table_is_empty_until_written(store):
    assert store.table(TableSpec("pairs", KEY_VALUE_SCHEMA)).read().dtypes == [
        ("key", "int"),
        ("value", "string"),
    ]
    assert store.table(TableSpec("pairs", KEY_VALUE_SCHEMA)).read().isEmpty()


def test_upserts_history_and_compaction(spark, store):
    table = store.table(TableSpec("pairs", KEY_VALUE_SCHEMA, key=("key",)))
    table.append(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (None, "c")]), "one"
    )
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(2, "B"), (None, "C")]), "two")
    table.compact()
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "ignored")]), "one")
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(3, "d")]), "three")

    assert collect_tuples(table.read()) == [(1, "a"), (2, "B"), (3, "d"), (None, "C")]
    assert collect_tuples(table.read(before="two")) == [(1, "a"), (2, "b"), (None, "c")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_does_not_rewrite_large_base_commit(spark, store):
    table = store.table(TableSpec("pairs", KEY_VALUE_SCHEMA, key=("key",)))
    table.append(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value"), "base"
    )
    base_files = set(table.read().inputFiles())
    for n in range(7):
        table.append(
            create_df(spark, KEY_VALUE_SCHEMA, [(0, f"v{n}"), (-1 - n, "new")]),
            f"small{n}",
        )
        table.compact(max_commits=3)
    files = set(table.read().inputFiles())
    assert base_files < files and len({Path(file).parent for file in files}) <= 3
    assert collect_tuples(table.read().filter("key <= 0"), "value") == 7 * [
        ("new",)
    ] + [("v6",)]
    assert collect_tuples(table.read(before="small4").filter("key = 0"), "value") == [
        ("v3",)
    ]


@pytest.mark.parametrize("batch", ["", "../up", "a b", "a=b"])
def test_batch_name_must_be_path_safe(spark, store, batch):
    with pytest.raises(ValueError, match="batch name"):
        store.table(TableSpec("pairs", KEY_VALUE_SCHEMA)).append(
            create_df(spark, KEY_VALUE_SCHEMA, []), batch
        )


def test_add_books_is_idempotent_and_assigns_unique_oids(store, site):
    books_table = store.table(tables.BOOKS)
    books_table.append(site("books"), tables.INITIAL_BATCH)
    _assert_atomic_and_idempotent(
        books_table,
        lambda batch: appending.add_books(store, site("book_submissions"), batch),
        stop_at=2,
    )
    oids = [oid for (oid,) in collect_tuples(books_table.read(), "oid")]
    assert len(set(oids)) == len(oids)
    assert all(re.fullmatch("[0-9a-f]{24}", oid) for oid in oids)


def test_add_reviews_is_idempotent_and_quarantines_rejected_rows(store, site):
    def add_batch(batch):
        return appending.add_reviews(
            store, site("review_submissions"), site("books"), batch
        )

    reviews_table = store.table(tables.REVIEWS)
    reviews_table.append(site("reviews"), tables.INITIAL_BATCH)
    _assert_atomic_and_idempotent(reviews_table, add_batch, stop_at=2)

    quarantined_rows = collect_dicts(
        store.table(tables.get_quarantine_spec("reviews")).read_batch("first")
    )
    rejections = {
        (
            row["source_id"],
            row["reason"],
            json.loads(row["raw_text"]).get("review_text"),
        )
        for row in quarantined_rows
    }
    assert rejections == set(
        collect_tuples(
            add_batch("first").filter("status != 'added'"),
            "submission_id",
            "status",
            "review_text",
        )
    )
    assert {row["reason"] for row in quarantined_rows} == {
        "no_id",
        "unknown_book",
        "known_id",
        "duplicate",
    }


def test_append_request_logs_is_idempotent_and_quarantines_invalid_rows(
    spark, store, site, awkward_dir
):
    logs_table = store.table(tables.REQUEST_LOGS)
    uploads = read_uploads(spark, awkward_dir, "request_logs")
    logs_table.append(site("request_logs"), tables.INITIAL_BATCH)
    _assert_atomic_and_idempotent(
        logs_table,
        lambda batch: appending.append_request_logs(store, uploads, batch),
        stop_at=2,
    )
    reasons = collect_tuples(
        store.table(tables.get_quarantine_spec("request_logs")).read(), "reason"
    )
    assert set(reasons) == {("corrupt",), ("incomplete",)}


def test_merge_scraped_details_is_idempotent(store, site):
    catalog_upkeep.init_current_details(store, site("book_details"))
    table = store.table(tables.CURRENT_DETAILS)
    _assert_atomic_and_idempotent(
        table,
        lambda batch: catalog_upkeep.merge_scraped_details(
            store, site("book_pages"), batch
        ),
        1,
    )


def test_refresh_catalog_is_idempotent_and_covers_all_fields(store, site):
    catalog_upkeep.init_current_books(store, site("books"))
    table = store.table(tables.CURRENT_BOOKS)
    _assert_atomic_and_idempotent(
        table,
        lambda batch: catalog_upkeep.refresh_catalog(store, site("book_json"), batch),
        2,
    )
    (book,) = collect_dicts(table.read().filter("asin = 'B01'"))
    assert dict(book["sales_rank"]) == {"x": 9, "y": 2, "z": None}
    assert ("download failed",) in collect_tuples(
        store.table(tables.get_quarantine_spec("current_books")).read(), "raw_text"
    )


def test_publish_catalog_overwrites_previous_version(store, site):
    catalog_upkeep.publish_catalog(
        store, site("books").filter("asin = 'B01'"), site("book_details")
    )
    published_df = catalog_upkeep.publish_catalog(
        store, site("books"), site("book_details")
    )
    assert_same_rows(
        published_df,
        collect_dicts(backfill_book_details(site("books"), site("book_details"))),
    )
    assert_same_rows(
        published_df.drop("title", "title_source", "author_names"),
        collect_dicts(site("books")),
    )


def test_parsed_pages_are_stored_as_book_details(store, site):
    extracted_df = catalog_upkeep.store_page_details(store, site("book_pages"), "crawl")
    details_df = store.table(tables.BOOK_DETAILS).read()
    assert_same_rows(
        details_df.drop("oid"), collect_dicts(extracted_df.filter("status = 'parsed'"))
    )
    assert details_df.select("oid").distinct().count() == details_df.count()


def test_term_index_counts_each_review_once(spark, store, awkward_dir):
    reviews_df, submissions_df, books_df = read_tables(
        spark, awkward_dir, "reviews", "review_submissions", "books"
    )
    index = TermIndex(store)
    index.build(reviews_df)
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        index.add_submissions(submissions_df, books_df, "stopped")
    for batch in ("first", "first", "second", "stopped"):
        index.add_submissions(submissions_df, books_df, batch)
        assert_matches_sql(index.scores(), TFIDF_REFRESH_SQL, awkward_dir)


def test_rerunning_a_day_overwrites_only_its_partition(spark, store):
    def publish(batch, requests_per_day, days=None):
        logs = [
            {"logged_at": f"2024-03-0{day} 12:00:00"}
            for day, n in requests_per_day.items()
            for _ in range(n)
        ]
        empty_submission_dfs = create_table_df(
            spark, "review_submissions"
        ), create_table_df(spark, "book_submissions")
        daily_report.publish_daily_report(
            store,
            create_table_df(spark, "request_logs", *logs),
            *empty_submission_dfs,
            batch,
            days,
        )
        return {
            day.day: n
            for day, n in collect_tuples(
                daily_report.current(store), "activity_day", "n_requests"
            )
        }

    assert publish("all", {1: 1, 2: 2, 3: 3}) == {1: 1, 2: 2, 3: 3}
    assert publish("late", {1: 7, 2: 8, 3: 9}, [date(2024, 3, 2)]) == {1: 1, 2: 8, 3: 3}
    assert publish("purged", {1: 7}, [date(2024, 3, 3)]) == {1: 1, 2: 8}
    assert (
        len(list(Path(store.root).glob("daily_activity/*/activity_day=2024-03-01")))
        == 1
    )
