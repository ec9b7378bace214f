"""Persisted per-book term counts for updating TF-IDF incrementally, without rereading indexed reviews."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflens.jobs.tables import INITIAL_BATCH
from shelflens.operators import tfidf
from shelflens.operators.joins import (
    semi_join,
    anti_join,
    get_shuffle_partitions,
    find_existing_keys,
)
from shelflens.operators.ranking import first_per_key
from shelflens.sources.store import Store, TableSpec
from shelflens.workspace import materialize, materialize_and_observe

# Books are merged in slices to limit skew, sized so that at least this many fit in one task's share of all words.
_SLICES_PER_TASK = 4


def _filter_word_rows(rows: DataFrame) -> DataFrame:
    # The id is part of the key, so Spark can push its predicate down below the merge.
    return rows.filter(F.col("id").isNull() & F.col("word").isNotNull()).drop("id")


def _compute_document_lengths(rows: DataFrame) -> DataFrame:
    """Return ``(asin, document_count, n_slices)``. The task count bounds the number of multi-slice books."""
    lengths, n_words = materialize_and_observe(
        tfidf.document_lengths(_filter_word_rows(rows)), F.sum("document_count")
    )
    words_per_slice = (n_words or 1) / (_SLICES_PER_TASK * get_shuffle_partitions(rows))
    return lengths.withColumn(
        "n_slices", F.ceil(F.col("document_count") / words_per_slice)
    )


def _aggregate_term_counts(
    rows: DataFrame, lengths: DataFrame | None = None
) -> DataFrame:
    """Sum term counts and book totals in one shuffle. ``lengths`` defaults to :func:`_compute_document_lengths`.

    Large books are spread across tasks by word hash to limit skew, so their totals are joined in beforehand.
    """
    lengths = _compute_document_lengths(rows) if lengths is None else lengths
    large_books = F.broadcast(lengths.filter(F.col("n_slices") > 1))
    partition_cols = ["asin", "slice", "id"]
    book_total = F.sum("word_count").over(Window.partitionBy(*partition_cols))
    word_window = Window.partitionBy(*partition_cols, "word").orderBy("word_count")
    word_total = F.sum("word_count").over(
        word_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        tfidf.with_lengths(rows.drop("document_count"), large_books, how="left")
        .withColumn("slice", F.pmod(F.xxhash64("word"), "n_slices"))
        .repartition(*partition_cols)
        .withColumns(
            {"word_count": word_total, "place": F.row_number().over(word_window)}
        )
        .filter(F.col("place") == 1)
        .select(
            "id",
            "asin",
            "word",
            "word_count",
            F.coalesce("document_count", book_total).alias("document_count"),
        )
    )


class TermIndex:
    """Per-book term counts and the ids of the indexed reviews.

    Both are stored in one table, with ids in rows where ``word`` is null, so that a batch's counts and ids are
    committed atomically.
    """

    def __init__(self, store: Store, name: str = "term_index") -> None:
        schema = "id bigint, asin string, word string, word_count bigint, document_count bigint"
        self.store = store
        self.table = store.table(
            TableSpec(
                name,
                schema,
                key=("id", "asin"),
                merge=_aggregate_term_counts,
                bulk_merge=True,
            )
        )

    def build(self, reviews: DataFrame) -> None:
        """Populate the empty index from the reviews table."""
        self.add_unseen(reviews, INITIAL_BATCH)

    def add(self, reviews: DataFrame, batch: str) -> DataFrame:
        """Add reviews that are not yet indexed and return their ids. Expects one row per review id."""
        if not self.table.has(batch):
            incoming = materialize(reviews.select("id", "asin", "review_text"))
            new_reviews = anti_join(
                incoming,
                find_existing_keys(incoming, self.table.read_unmerged(), "id"),
                "id",
            )
            # Materialize because counting scans the reviews several times, and each scan would repeat the id lookup.
            self.add_unseen(materialize(new_reviews), batch)
        return self.table.read_batch(batch).select("id").dropna()

    def add_submissions(
        self, submissions: DataFrame, books: DataFrame, batch: str
    ) -> DataFrame:
        """Index the first submission per new review id, considering only known books, and return the added ids."""
        valid_submissions = semi_join(submissions.dropna(subset="id"), books, "asin")
        return self.add(
            first_per_key(valid_submissions, "id", ["submission_id"]), batch
        )

    def scores(self) -> DataFrame:
        """Return ``(asin, word, word_count, tfidf)``, equivalent to a full recompute over all indexed reviews."""
        lengths = _compute_document_lengths(self.table.read_unmerged())
        merged = self.store.table(
            replace(
                self.table.spec, merge=partial(_aggregate_term_counts, lengths=lengths)
            )
        ).read()
        scores = tfidf.score_terms(
            _filter_word_rows(merged), size=tfidf.corpus_size(lengths)
        )
        return scores.select("asin", "word", "word_count", "tfidf")

    def add_unseen(self, reviews: DataFrame, batch: str) -> None:
        """Add reviews without reading the index. The caller must ensure they are not already indexed."""
        if not self.table.has(batch):
            counts = tfidf.term_counts_with_lengths(reviews)
            self.table.append(
                counts.unionByName(reviews.select("id"), allowMissingColumns=True),
                batch,
            )
