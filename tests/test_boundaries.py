"""Boundary tests for the report rules, with hand-computed expected results."""

from datetime import date, datetime, timezone

from shelflens.analytics import audit, catalog, ratings, readers, traffic
from tests.support.tables import create_table_df, collect_tuples

SECONDS_PER_DAY = 86_400


def _table_from_tuples(spark, table_name, columns, *rows):
    return create_table_df(
        spark, table_name, *[dict(zip(columns.split(), row)) for row in rows]
    )


def test_burst_requires_five_reviews_in_seven_days_and_more_than_in_prior_ninety_days(
    spark,
):
    days = {
        "week": [194, 200, 200, 200, 200],
        "eight days": [193, 200, 200, 200, 200],
        "as many before": 5 * [104] + 5 * [200],
        "long before": 4 * [103] + 4 * [193] + 5 * [200],
    }
    review_rows = [
        (asin, day * SECONDS_PER_DAY + SECONDS_PER_DAY - 1)
        for asin in days
        for day in days[asin]
    ] + 5 * [("no time", 0), (None, SECONDS_PER_DAY)]
    result_df = ratings.detect_review_bursts(
        _table_from_tuples(spark, "reviews", "asin unix_review_time", *review_rows)
    )
    assert collect_tuples(result_df) == [
        ("as many before", date(1970, 4, 15), 5, 0, None),
        ("long before", date(1970, 7, 20), 5, 4, None),
        ("week", date(1970, 7, 20), 5, 0, None),
    ]


def test_error_episode_spans_midnight_but_not_an_empty_window(spark):
    responses = {
        "2024-02-29 23:59:59": ["500", "200", None, "5000"],
        "2024-03-01 00:00:00": ["503"],
        "2024-03-01 00:20:00": ["599"],
        "2024-03-01 00:30:00": ["500", "200", "200", "404", "timeout"],
        "2024-02-30 00:10:00": ["500"],
    }
    logs_df = _table_from_tuples(
        spark,
        "request_logs",
        "logged_at response",
        *[(ts, code) for ts in responses for code in responses[ts]],
    )
    episodes = collect_tuples(traffic.detect_error_episodes(logs_df))
    actual = [
        (f"{start:%d %H:%M}", f"{end:%d %H:%M}", *counts)
        for start, end, *counts in episodes
    ]
    assert actual == [("29 23:50", "01 00:10", 5, 2), ("01 00:20", "01 00:30", 1, 1)]


def test_ratings_as_of_view_include_same_second_but_exclude_later_reviews(spark):
    noon = int(datetime(2024, 3, 1, 12, tzinfo=timezone.utc).timestamp())
    review_rows = [
        ("B", 1, 0),
        ("B", 2, noon - 1),
        ("B", 5, noon),
        ("B", None, noon),
        ("B", 1, noon + 1),
        ("b", 1, 1),
    ]
    views = [
        (1, "11:59:58", "B"),
        (2, "12:00:00", "B"),
        (3, "12:00:00", ""),
        (4, "24:00:00", "B"),
    ]
    requests = [
        (log_id, f"2024-03-01 {view_time}", f"GET /book/{asin}")
        for log_id, view_time, asin in views
    ]
    logs_df = _table_from_tuples(
        spark, "request_logs", "id logged_at request", *requests
    )
    result_df = traffic.get_ratings_as_of_views(
        logs_df,
        _table_from_tuples(
            spark, "reviews", "asin overall unix_review_time", *review_rows
        ),
    )
    assert collect_tuples(result_df, "id", "n_ratings", "mean_rating") == [
        (1, 0, None),
        (2, 2, 3.5),
    ]


def test_rollup_counts_book_once_per_category_of_its_latest_record(spark):
    books_df = _table_from_tuples(
        spark,
        "books",
        "oid asin price categories",
        ("1", "A", 9.0, [["Old"]]),
        (
            "2",
            "A",
            4.0,
            [["Books", "Art"], ["Books", None, "Lost"], ["Books", "Art"], [], None],
        ),
        ("3", "B", 0.0, [["Books"], ["books"]]),
        ("4", None, 1.0, [["Books"]]),
    )
    reviews_df = _table_from_tuples(
        spark, "reviews", "asin overall", ("A", 5), ("A", 4), ("A", None), ("B", 0)
    )
    expected = [
        ("Books > Art", 2, 1, 3, 4.5, 4.0),
        ("Books", 1, 2, 4, 3.0, 4.0),
        ("books", 1, 1, 1, 0.0, None),
    ]
    assert (
        collect_tuples(catalog.build_category_rollup(books_df, reviews_df)) == expected
    )


def test_returning_reader_requires_two_distinct_books(spark):
    details_df = _table_from_tuples(
        spark,
        "book_details",
        "asin author_names",
        ("A", "Ann, ANN,,Bo "),
        ("B", "ann"),
        (None, "Cy"),
    )
    review_rows = [
        ("A", "R1", 5),
        ("A", "R1", 3),
        ("A", "R2", 1),
        ("B", "R2", 3),
        ("A", None, None),
    ]
    review_rows += 3 * [("B", None, None)]
    result_df = readers.summarize_authors(
        details_df,
        _table_from_tuples(spark, "reviews", "asin reviewer_id overall", *review_rows),
    )
    assert collect_tuples(result_df) == [
        ("ann", 2, 8, 3.0, 1, "A"),
        ("bo", 1, 4, 3.0, 0, "A"),
    ]


def test_data_quality_checks_distinguish_null_from_unknown_asins(spark):
    review_rows = [
        ("A", "R", 1, " "),
        ("A", "R", 5, ""),
        ("a", None, 0, None),
        ("a", None, 6, "x"),
    ]
    review_rows += 2 * [(None, "R", None, "x")]
    result_df = audit.run_data_quality_checks(
        _table_from_tuples(
            spark, "reviews", "asin reviewer_id overall review_text", *review_rows
        ),
        _table_from_tuples(
            spark,
            "books",
            "asin price",
            ("A", 0.01),
            ("A", 0.0),
            ("B", float("inf")),
            (None, 1.0),
            (None, None),
        ),
        _table_from_tuples(spark, "book_details", "asin", ("A",), ("C",), (None,)),
    )
    assert dict(collect_tuples(result_df, "check_name", "n_failed")) == {
        "review_no_asin": 2,
        "review_unknown_book": 2,
        "review_bad_rating": 4,
        "review_no_text": 2,
        "review_repeated": 1,
        "book_no_asin": 2,
        "book_repeated": 1,
        "book_no_price": 3,
        "book_unreviewed": 3,
        "detail_unknown_book": 2,
    }


def test_duplicate_review_requires_same_reviewer_book_and_text(spark):
    base_rows = [
        (3, "R", "x"),
        (1, "R", "x"),
        (2, "R", "x"),
        (4, "R", "X"),
        (5, "S", "x"),
        (6, None, "x"),
        (7, None, "x"),
    ]
    review_rows = [("A", *row) for row in base_rows] + [("B", 8, "R", "x")]
    reviews_df = _table_from_tuples(
        spark, "reviews", "asin id reviewer_id review_text", *review_rows
    )
    assert collect_tuples(
        audit.find_duplicate_reviews(reviews_df), "id", "original_id"
    ) == [(2, 1), (3, 1)]


def test_mismatched_asin_must_resolve_to_exactly_one_book(spark):
    books_df = _table_from_tuples(
        spark, "books", "asin", ("AB",), ("AB",), ("CD",), ("cd",)
    )
    reviews_df = _table_from_tuples(
        spark, "reviews", "asin", ("AB",), (" ab",), (" ab",), ("Cd",), ("EF",), (None,)
    )
    assert collect_tuples(audit.find_mismatched_asins(books_df, reviews_df)) == [
        (" ab", "AB", 2)
    ]
