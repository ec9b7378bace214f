"""Item-based book recommendations from review co-occurrence.

The model is a full item co-occurrence table. Each reviewer's exact top-k is computed in three phases (Cao and Wang,
2004): the highest co-occurrence counts give a lower bound on the k-th score; the co-occurrence lists are then scanned
to the depth that bound requires; and the remaining candidates are scored by lookups in the unscanned bands.
This avoids joining every reader of a bestseller to every book.

Very long histories are not expanded into pairs. Each pair of books in such a history co-occurs once, so the history
is treated as a co-occurrence *source*, like a book, weighted by the total weight of the books a reviewer shares with it.

``book`` is a numeric ID assigned in descending order of popularity, and ``reader`` is a numeric reviewer ID.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.aggregates import total
from shelflens.functions.hashing import bucket
from shelflens.operators.candidates import generate_candidate_pairs
from shelflens.operators.joins import lookup_join, get_shuffle_partitions
from shelflens.operators.ranking import number_rows, top_k_per_group
from shelflens.workspace import (
    WIDE_ROW_PARQUET_OPTIONS,
    materialize,
    materialize_and_observe,
)

# Approximate limits on co-occurrences packed into one row, and on books from one history processed by one task.
PACKED_COMPANIONS = 4096
TILE_BOOKS = 256
# Readers are processed in several passes so that only one pass's shuffle files are on disk at a time.
PASS_READINGS = 500_000

_MAX_PASSES = 6
_INTERACTIONS_PER_TASK = 10_000
# Weight of the popularity prior, expressed as a number of books in a reviewer's history.
_POPULARITY_WEIGHT = 0.5
# Prevents floating-point error from pruning a book tied for k-th place.
_EPSILON = 1e-11


def _log2_band(count: Column) -> Column:
    """Return ``floor(log2(count))`` for a positive integer ``count``."""
    return F.length(F.bin(count)) - 1


def _count_cooccurrences(history: DataFrame, is_long: Column) -> DataFrame:
    """Return ``(source, book, popularity, count)`` co-occurrence counts, where a source is a book or a long history."""
    short_histories = history.filter((F.col("n_read") > 1) & ~is_long).select(
        "reader", "book", "n_read", "popularity"
    )
    symmetric_pairs = F.stack(
        F.lit(2), "item_a", "item_b", "popularity_b", "item_b", "item_a", "popularity_a"
    )
    return (
        generate_candidate_pairs(
            short_histories.toDF("signature", "item", "n_items", "popularity")
        )
        .groupBy("item_a", "item_b", "popularity_a", "popularity_b")
        .count()
        .select(symmetric_pairs.alias("source", "book", "popularity"), "count")
        .union(
            history.filter(is_long).select(
                -F.col("reader"), "book", "popularity", F.lit(1)
            )
        )
    )


def _compute_source_weights(
    history: DataFrame, is_long: Column, shrinkage: float
) -> DataFrame:
    """Return ``(reader, n_read, source, weight)``. Each source contributes ``count * weight`` to a book's score."""
    weight = (1 / (F.sum(F.col("n_read") - 1) + shrinkage)).alias("weight")
    book_weights = lookup_join(
        history, history.filter(F.col("n_read") > 1).groupBy("book").agg(weight), "book"
    )
    overlaps = lookup_join(
        book_weights,
        history.filter(is_long).select("book", (-F.col("reader")).alias("source")),
        "book",
    )
    history_weights = overlaps.groupBy("reader", "n_read", "source").agg(
        F.sum("weight").alias("weight")
    )
    return history_weights.union(
        book_weights.select("reader", "n_read", "book", "weight")
    )


def _popular_books(history: DataFrame, ranked_books: DataFrame, k: int) -> DataFrame:
    """Return a superset of each reader's ``k`` most popular unread books.

    Each such book is either in the overall top ``k`` or at most ``k`` ranks below a book the reader has read.
    """
    popular_reads = history.filter(F.col("book") < F.col("n_read") + k)
    start_ranks = popular_reads.select("reader", "book").union(
        history.select("reader", F.lit(0)).distinct()
    )
    next_ranks = F.explode(F.sequence(F.col("book") + 1, F.col("book") + k))
    return lookup_join(
        start_ranks.select("reader", next_ranks.alias("book")),
        ranked_books.select("book", "popularity"),
        "book",
    )


def _build_candidates(
    suggestions: DataFrame, fallback: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each reader's unread suggested and fallback books, with popularity plus summed ``chance`` as ``score``."""
    return (
        suggestions.select("reader", "book", "popularity", "chance")
        .unionByName(fallback, allowMissingColumns=True)
        .unionByName(history, allowMissingColumns=True)
        .groupBy("reader", "book", "popularity")
        .agg(
            (total("chance") + F.col("popularity")).alias("score"),
            (F.count("n_read") == 0).alias("unread"),
        )
        .filter("unread")
        .drop("unread")
    )


def _kth_highest(candidates: DataFrame, metric_col: str, k: int) -> DataFrame:
    """Return the minimum of each reader's top ``k`` values of ``metric_col``."""
    top_k = top_k_per_group(candidates, "reader", [F.desc(metric_col)], k)
    return top_k.groupBy("reader").agg(F.min(metric_col).alias(metric_col))


def _compute_scan_depths(sources: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """Add each source's ``first_band`` to scan and ``bar``, a lower bound on the reader's k-th highest score.

    To reach that bound, a book outside the ``k`` most popular unread ones needs twice what the unscanned bands can add.
    """
    n_sources = sources.groupBy("reader").agg(F.count("*").alias("n_sources"))
    readers = (
        _kth_highest(seeds, "score", k)
        .join(_kth_highest(seeds, "popularity", k), "reader")
        .join(n_sources, "reader")
    )
    threshold = F.col("score") - _EPSILON
    slack = F.greatest(threshold - F.col("popularity"), F.lit(0.0)) / (
        2 * F.col("n_sources")
    )
    first_band = _log2_band(F.floor(slack / F.col("weight")) + 1)
    return lookup_join(sources, readers, "reader").select(
        *sources.columns, threshold.alias("bar"), first_band.alias("first_band")
    )


def _pack_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    """Pack co-occurrences into arrays per source and band, splitting large sources across rows to limit array size."""
    n_rows = F.ceil(F.count("*") / PACKED_COMPANIONS).alias("n_rows")
    large_sources = materialize(
        cooccurrences.groupBy("source").agg(n_rows).filter(F.col("n_rows") > 1)
    )
    fields = ["book", "popularity", "count"]
    sorted_entries = F.sort_array(F.collect_list(F.struct(*fields)))
    return (
        lookup_join(cooccurrences, large_sources, "source", "left")
        .withColumn("row", bucket(F.coalesce("n_rows", F.lit(1)), "book"))
        .repartition("source", "row")
        .groupBy("source", "row", _log2_band(F.col("count")).alias("band"))
        .agg(*[sorted_entries[name].alias(name) for name in fields])
        .drop("row")
    )


def _scan_bands(
    depths: DataFrame, packed: DataFrame, last_band: int, n_partitions: int
) -> DataFrame:
    """Sum each book's ``chance`` over the scanned bands, pruning books that cannot reach the score threshold."""
    bands = F.explode(F.sequence("first_band", F.lit(last_band)))
    n_tiles = F.ceil(F.col("n_read") / TILE_BOOKS)
    # When a history spans several tiles, each tile has only a partial sum and cannot safely prune.
    min_score = F.when(n_tiles == 1, F.col("bar") - F.col("unseen")).otherwise(0.0)
    probes = depths.filter(F.col("first_band") <= last_band).select(
        "reader",
        "source",
        "weight",
        min_score.alias("needed"),
        n_tiles.alias("n_tiles"),
        bands.alias("band"),
    )
    return (
        lookup_join(probes, packed.hint("merge"), ["source", "band"])
        .withColumn("tile", bucket(F.col("n_tiles"), "source"))
        # Shuffle the packed arrays, then explode, aggregate and prune without another shuffle.
        .repartition(n_partitions, "reader", "tile")
        .select(
            "reader",
            "tile",
            "weight",
            "needed",
            F.inline(F.arrays_zip("book", "popularity", "count")),
        )
        .groupBy("reader", "tile", "book", "popularity", "needed")
        .agg(F.sum(F.col("count") * F.col("weight")).alias("chance"))
        .filter(F.col("chance") + F.col("popularity") >= F.col("needed"))
    )


def _score_candidates(
    candidates: DataFrame, depths: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Compute each candidate's exact ``score`` by adding the contributions from the unscanned bands."""
    partially_scanned = depths.filter(F.col("first_band") > 0).select(
        "reader", "source", "weight", "first_band"
    )
    probes = lookup_join(
        candidates.select("reader", "book"), partially_scanned, "reader"
    )
    matches = lookup_join(probes, cooccurrences, ["source", "book"]).filter(
        _log2_band(F.col("count")) < F.col("first_band")
    )
    return (
        candidates.select("reader", "book", "score")
        .union(matches.select("reader", "book", F.col("count") * F.col("weight")))
        .groupBy("reader", "book")
        .agg((F.rint(F.sum("score") * 1e12) / 1e12).alias("score"))
    )


def recommend(
    reviews: DataFrame, k: int = 10, n_seeds: int = 20, shrinkage: float = 50.0
) -> DataFrame:
    """Return ``(reviewer_id, place, asin, score)`` for the top ``k`` books each reviewer has not reviewed.

    Two books co-occur when the same person reviewed both. A book's score is its popularity plus the sum of its
    co-occurrence probabilities given each book in the reviewer's history. The search is seeded with the top
    ``n_seeds`` co-occurrences per book, which affects performance but not the result.
    """
    interactions, n_interactions = materialize_and_observe(
        reviews.select("reviewer_id", "asin").dropna().distinct(), F.count("*")
    )
    popularity = (F.count("*") * _POPULARITY_WEIGHT / max(n_interactions, 1)).alias(
        "popularity"
    )
    books = number_rows(
        interactions.groupBy("asin").agg(popularity),
        [F.desc("popularity"), "asin"],
        "book",
    )
    readers = number_rows(
        interactions.groupBy("reviewer_id").agg(F.count("*").alias("n_read")),
        ["reviewer_id"],
        "reader",
    )
    history = materialize(
        lookup_join(
            lookup_join(interactions, books, "asin"), readers, "reviewer_id"
        ).drop("asin", "reviewer_id")
    )
    # Above this length, expanding a history into pairs yields more rows than joining it to all interactions as a source.
    is_long = F.col("n_read") > math.isqrt(n_interactions)
    max_band = F.zeroifnull(_log2_band(F.max("count")))
    cooccurrences, last_band = materialize_and_observe(
        _count_cooccurrences(history, is_long), max_band
    )
    sources = materialize(_compute_source_weights(history, is_long, shrinkage))
    fallback = materialize(_popular_books(history, books, k))

    top_cooccurrences = top_k_per_group(
        cooccurrences, "source", [F.desc("count"), "book"], n_seeds
    )
    seeds = lookup_join(sources, top_cooccurrences, "source").withColumn(
        "chance", F.col("count") * F.col("weight")
    )
    depths = materialize(
        _compute_scan_depths(
            sources, materialize(_build_candidates(seeds, fallback, history)), k
        )
    )
    max_residual = F.col("weight") * (F.pow(2, "first_band") - 1)
    residual_bounds = materialize(
        depths.groupBy("reader").agg(F.sum(max_residual).alias("unseen"))
    )

    n_passes = min(n_interactions // PASS_READINGS + 1, _MAX_PASSES)
    n_partitions = max(
        get_shuffle_partitions(history),
        math.ceil(n_interactions / n_passes / _INTERACTIONS_PER_TASK),
    )
    packed = materialize(_pack_cooccurrences(cooccurrences), WIDE_ROW_PARQUET_OPTIONS)
    pass_results = []
    for pass_index in range(n_passes):
        in_pass = F.col("reader") % n_passes == pass_index
        scanned = _scan_bands(
            lookup_join(depths.filter(in_pass), residual_bounds, "reader"),
            packed,
            last_band,
            n_partitions,
        )
        pass_results.append(
            materialize(
                _build_candidates(
                    scanned, fallback.filter(in_pass), history.filter(in_pass)
                )
            )
        )
    partial_scores = reduce(DataFrame.union, pass_results)
    min_score = (F.col("score") - F.zeroifnull("unseen") - _EPSILON).alias("needed")
    thresholds = (
        _kth_highest(partial_scores, "score", k)
        .join(residual_bounds, "reader", "left")
        .select("reader", min_score)
    )
    candidates = materialize(
        lookup_join(partial_scores, thresholds, "reader").filter(
            F.col("score") >= F.col("needed")
        )
    )
    scored = lookup_join(
        _score_candidates(candidates, depths, cooccurrences), books, "book"
    )
    top_k = top_k_per_group(scored, "reader", [F.desc("score"), "asin"], k)
    return lookup_join(top_k, readers, "reader").select(
        "reviewer_id", "place", "asin", "score"
    )
