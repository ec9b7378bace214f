"""The term index merges stored word counts efficiently and gives the same TF-IDF scores as a full recompute."""

import re

import pytest
from pyspark.sql import functions as F

from shelflens.jobs.term_index import TermIndex
from shelflens.plans.words_sql import TFIDF_REFRESH_SQL
from shelflens.sources.tables import read_table, read_tables
from tests.support.compare import assert_matches_sql
from tests.support.plans import plan_of, shuffled_rows, written_frames
from tests.support.tables import collect_tuples, write_tables

# Synthetic edge cases: a long review, null and empty ASINs and texts, a duplicate row, and books in only one batch.
REVIEWS = [
    (1, "long", " ".join(f"w{n % 70}" for n in range(200))),
    (2, "short", "a b"),
    (2, "short", "a b"),
    (3, None, "a nameless"),
    (4, "silent", None),
    (5, "", ""),
    (6, "old", " a\tc "),
    (7, "late", None),
]
SUBMISSIONS = [
    (2, "short", "known id"),
    (8, "long", "w1 w1 fresh"),
    (9, "short", "b d"),
    (9, "short", "second try"),
    (10, "late", "a"),
    (11, "silent", None),
    (12, "", " "),
    (13, None, "no book"),
    (None, "short", "no id"),
]


def _write_site_tables(input_dir, reviews, submissions):
    existing_rows, new_rows = (
        [dict(zip(("id", "asin", "review_text"), row)) for row in rows]
        for rows in (reviews, submissions)
    )
    submission_rows = [{"submission_id": n, **row} for n, row in enumerate(new_rows)]
    return write_tables(
        input_dir,
        reviews=existing_rows,
        review_submissions=submission_rows,
        books=[{"asin": row["asin"]} for row in new_rows],
    )


def _refresh_index(store, input_dir):
    index = TermIndex(store)
    index.build(read_table(store.spark, input_dir, "reviews"))
    index.add_submissions(
        *read_tables(store.spark, input_dir, "review_submissions", "books"), "new"
    )
    return index


@pytest.mark.parametrize("small_commit_bytes", [0, 2**30])
@pytest.mark.parametrize("nameless_words", [0, 100])
def test_edge_case_scores_match_before_and_after_compaction(
    spark, store, tmp_path, monkeypatch, small_commit_bytes, nameless_words
):
    monkeypatch.setattr(
        "shelflens.sources.store.SMALL_COMMIT_BYTES", small_commit_bytes
    )
    input_dir = _write_site_tables(
        tmp_path, [*REVIEWS, (20, None, "w2 " * nameless_words)], SUBMISSIONS
    )
    index = _refresh_index(store, input_dir)
    assert_matches_sql(index.scores(), TFIDF_REFRESH_SQL, input_dir)
    index.table.compact()
    assert_matches_sql(index.scores(), TFIDF_REFRESH_SQL, input_dir)
    assert index.add_submissions(
        *read_tables(spark, input_dir, "review_submissions", "books"), "again"
    ).isEmpty()


def test_merge_shuffles_each_count_once_and_avoids_partition_skew(
    store, tmp_path, spark_settings
):
    text = " ".join(f"w{n}" for n in range(4000))
    index = _refresh_index(
        store,
        _write_site_tables(
            tmp_path, [(1, "best", text), (2, "other", "w1")], [(3, "best", text)]
        ),
    )
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with written_frames() as stages:
        index.scores()
    (merged_df,) = [stage for stage in stages if "word_count" in stage.columns]
    assert shuffled_rows(merged_df) == 8001
    assert max(
        collect_tuples(merged_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (1500,)


def test_counting_books_does_not_rescan_word_counts(store, tmp_path, spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "1000"})
    scores_df = _refresh_index(
        store, _write_site_tables(tmp_path, REVIEWS, SUBMISSIONS)
    ).scores()
    scan_locations = re.findall(r"Location: .*", plan_of(scores_df))
    assert len(scan_locations) == len(set(scan_locations)) == 3


def test_stored_ids_are_scanned_once_per_batch_and_not_on_retry(
    spark, store, tmp_path, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "1000"})
    input_dir = _write_site_tables(tmp_path, REVIEWS, SUBMISSIONS)
    with written_frames() as stages:
        index = _refresh_index(store, input_dir)
    scan_locations = [
        location
        for stage in stages
        for location in re.findall(r"Location: .*", plan_of(stage))
    ]
    assert sum(index.table.path in location for location in scan_locations) == 1

    with written_frames() as stages:
        added_df = index.add_submissions(
            *read_tables(spark, input_dir, "review_submissions", "books"), "new"
        )
    assert collect_tuples(added_df) == [(10,), (11,), (12,), (8,), (9,)]
    assert not stages


def test_large_index_limits_merge_to_updated_books_only_when_broadcastable(
    store, tmp_path, monkeypatch, spark_settings
):
    monkeypatch.setattr("shelflens.sources.store.SMALL_COMMIT_BYTES", 0)
    text = " ".join(f"w{n}" for n in range(1000))
    index = _refresh_index(
        store,
        _write_site_tables(
            tmp_path,
            [(1, "untouched", text), (2, "touched", "a")],
            [(3, "touched", "a")],
        ),
    )

    def count_shuffled_rows(broadcast_threshold):
        spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
        with written_frames() as stages:
            index.scores()
        (merged_df,) = [stage for stage in stages if "word_count" in stage.columns]
        return shuffled_rows(merged_df)

    assert count_shuffled_rows("10m") < 10
    assert count_shuffled_rows("1b") == 1002
