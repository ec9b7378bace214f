"""Analytics pipeline: export a file snapshot of the stored tables, then compute TF-IDF and correlation from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import schemas
from shelflens.analytics import correlation, words
from shelflens.jobs import loading, tables
from shelflens.operators import tfidf
from shelflens.sources import book_json, folders, score_files, tsv
from shelflens.sources.inputs import read_books, read_reviews
from shelflens.sources.store import Store
from shelflens.workspace import materialize, materialize_and_observe

log = logging.getLogger(__name__)

OUTPUT_COMPRESSION = "gzip"


def export_tables(tables_by_name: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Export each table as TSV to a new directory under ``root`` and return the paths by table name."""
    paths = {name: f"{root}/{name}" for name in tables_by_name}
    for name, table in tables_by_name.items():
        tsv.write_tsv(table, paths[name])
    return paths


def export_tfidf_scores(
    reviews: DataFrame,
    output_path: str,
    compression: str = "none",
    book_stats: DataFrame | None = None,
) -> DataFrame:
    """Write the TF-IDF scores of all books to a new directory, then read them back and return them."""
    spark = reviews.sparkSession
    folders.require_absent(spark, output_path)
    score_files.write_scores(
        words.compute_book_tfidf(reviews, book_stats), output_path, compression
    )
    return score_files.read_scores(spark, output_path)


def _compute_book_stats(reviews: DataFrame) -> DataFrame:
    """Compute the per-book statistics for both TF-IDF and correlation in a single scan."""
    return materialize(
        correlation.compute_avg_review_lengths(
            reviews, tfidf.text_bytes(), tfidf.has_text()
        )
    )


def _build_report(scores: DataFrame, books: DataFrame, lengths: DataFrame) -> DataFrame:
    score_totals = scores.agg(
        F.struct(F.count("*").alias("score_rows"), F.sum("tfidf").alias("tfidf_sum"))
    )
    summary = correlation.summarize_correlation(
        correlation.join_review_lengths(books, lengths)
    ).withColumn("receipt", score_totals.scalar())
    report, r = materialize_and_observe(
        summary.select("receipt.*", "n_points", "r"), F.max("r")
    )
    log.info("Correlation of price and average review length: %s", r)
    return report


def run_analytics(
    spark: SparkSession,
    reviews_path: str,
    books_path: str,
    output_path: str,
    reviews_format: str = "tsv",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run the TF-IDF and correlation analyses on a snapshot of reviews (TSV by default) and books (JSON Lines).

    Writes compressed scores to ``output_path``, which must not exist. Returns a single row with the count and sum
    of the written scores and the correlation's ``n_points`` and ``r``.
    """
    folders.require_absent(spark, output_path)
    books = read_books(spark, books_path, "json")
    reviews = read_reviews(spark, reviews_path, reviews_format, quarantine_path)
    book_stats = _compute_book_stats(reviews)
    return _build_report(
        export_tfidf_scores(reviews, output_path, OUTPUT_COMPRESSION, book_stats),
        books,
        book_stats,
    )


def load_export_analyze(
    store: Store, review_records: DataFrame, book_lines: DataFrame, run_id: str
) -> DataFrame:
    """Load the review and book dumps, export the tables as a snapshot and analyse it.

    Files are written to ``runs/<run_id>`` in the store. Rerunning with the same ``run_id`` skips completed stages
    and ignores partial output from an interrupted stage. Returns the loaded and rejected record counts
    followed by the columns of :func:`run_analytics`.
    """
    spark = store.spark
    run_dir = f"{store.root}/runs/{run_id}"
    count_columns = []
    for spec, load, dump in (
        (tables.REVIEWS, loading.load_reviews, review_records),
        (tables.BOOKS, loading.load_books, book_lines),
    ):
        if not store.table(spec).has(run_id):
            load(store, dump, run_id)
        for outcome, target_spec in (
            ("loaded", spec),
            ("rejected", tables.get_quarantine_spec(spec.name)),
        ):
            row_count = store.table(target_spec).read_batch(run_id).agg(F.count("*"))
            count_columns.append(row_count.scalar().alias(f"{spec.name}_{outcome}"))

    reviews_path = folders.write_once(
        spark,
        f"{run_dir}/reviews",
        lambda path: tsv.write_tsv(store.table(tables.REVIEWS).read(), path),
    )
    books_path = folders.write_once(
        spark,
        f"{run_dir}/books",
        lambda path: book_json.write_books(store.table(tables.BOOKS).read(), path),
    )
    reviews = tsv.read_tsv(spark, reviews_path, schemas.REVIEWS)
    books = book_json.read_books(spark, books_path)
    book_stats = _compute_book_stats(reviews)
    scores_path = folders.write_once(
        spark,
        f"{run_dir}/scores",
        lambda path: export_tfidf_scores(reviews, path, OUTPUT_COMPRESSION, book_stats),
    )
    log.info("Scores delivered to %s", scores_path)
    return _build_report(
        score_files.read_scores(spark, scores_path), books, book_stats
    ).select(*count_columns, "*")
