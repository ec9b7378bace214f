"""Detect benchmark contamination in training texts with spaced seeds (Ma et al., 2002), using only DataFrame functions.

A seed hashes the tokens at the 1 positions of a mask and ignores the 0 positions, so it tolerates substitutions
that would break every contiguous n-gram. A seed shared by a text and a benchmark item gives a candidate alignment,
which is verified by comparing the tokens around the hits. The masks are guaranteed to hit every qualifying overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.tables import KEY_COLUMNS, deduplicate_and_add_keys
from shelflens.operators.joins import lookup_join
from shelflens.workspace import materialize, materialize_and_observe

# For any 2 substitutions in a 13-token window, at least one of these masks still matches.
SEED_MASKS = ("1110111", "111010011")

# Broadcast threshold for benchmark text (about 40 MB of seeds). Larger benchmarks use a shuffle join.
BROADCAST_BYTES = 1024 * 1024

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Return whether some mask matches within the window for every combination of substituted positions."""
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted) for placement in placements)
        for substituted in combinations(range(window), substitutions)
    )


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def _generate_seeds(
    rows: DataFrame, id_columns: Sequence[str], tokens: Column, masks: Sequence[str]
) -> DataFrame:
    """Return ``id_columns`` with the ``seed`` hash of each mask at every position ``at`` where the mask fits."""
    position = F.col("at")
    n_tokens = F.size("hashes")
    min_mask_length = min(map(len, masks))

    def hash_seed(mask: str) -> Column:
        masked_hashes = [
            F.get("hashes", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.when(
            position + len(mask) <= n_tokens,
            F.xxhash64(F.lit(int(mask, 2)), *masked_hashes),
        )

    return (
        rows.select(
            *id_columns,
            F.transform(tokens, lambda token: F.xxhash64(token)).alias("hashes"),
        )
        .withColumn(
            "at",
            F.explode(
                F.when(
                    n_tokens >= min_mask_length,
                    F.sequence(F.lit(0), n_tokens - min_mask_length),
                )
            ),
        )
        .select(
            *id_columns, "at", F.explode(F.array(*map(hash_seed, masks))).alias("seed")
        )
    )


def _compute_overlaps(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    substitutions: int,
    masks: Sequence[str],
) -> DataFrame:
    masks = [mask.strip("0") for mask in masks]
    if not is_lossless(masks, window, substitutions):
        raise ValueError(
            f"The masks would miss some overlaps of {window} tokens with {substitutions} substitutions"
        )
    distinct_items = benchmark.groupBy(_tokenize_text().alias("item_tokens")).agg(
        F.min("item_id").alias("item_id")
    )
    items, n_bytes = materialize_and_observe(
        distinct_items.withColumn("item", F.xxhash64("item_tokens")),
        F.sum(F.octet_length(F.array_join("item_tokens", " ")) + 1),
    )

    def join_benchmark(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        return (
            rows.join(F.broadcast(lookup), key)
            if (n_bytes or 0) <= BROADCAST_BYTES
            else lookup_join(rows, lookup, key)
        )

    seed_index = _generate_seeds(
        items, ["item"], F.col("item_tokens"), masks
    ).withColumnRenamed("at", "item_at")
    hits = join_benchmark(
        _generate_seeds(texts, KEY_COLUMNS, _tokenize_text(), masks), seed_index, "seed"
    )
    # Any window containing a hit lies within one window length of that hit.
    begin = F.greatest(F.min("at") - window, F.col("shift"), F.lit(0))
    alignments = materialize(
        hits.groupBy(
            *KEY_COLUMNS, "item", (F.col("at") - F.col("item_at")).alias("shift")
        )
        .agg(begin.alias("begin"), (F.max("at") + window - begin).alias("size"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("item", "shift", "begin", "size")).alias(
                "alignments"
            )
        )
    )
    candidate_spans = (
        texts.join(alignments, KEY_COLUMNS)
        .select(*KEY_COLUMNS, "doc_id", "alignments", _tokenize_text().alias("tokens"))
        .select(*KEY_COLUMNS, "doc_id", "tokens", F.inline("alignments"))
        .withColumn("tokens", F.slice("tokens", F.col("begin") + 1, F.col("size")))
    )

    aligned_item_tokens = F.slice(
        "item_tokens", F.col("begin") - F.col("shift") + 1, F.col("size")
    )
    match_flags = F.zip_with(
        "tokens",
        aligned_item_tokens,
        lambda doc_token, item_token: doc_token == item_token,
    )
    match_positions = F.array_compact(
        F.transform(
            match_flags, lambda is_match, i: F.when(is_match, F.col("begin") + i)
        )
    )
    min_matches = F.least(F.size("item_tokens"), F.lit(window - substitutions))

    def get_overlap_bounds(first: Column, index: Column) -> Column:
        last = F.get("agreeing", index + min_matches - 1)
        return F.when(last - first < window, F.array(first, last + 1))

    overlap_bounds = F.flatten(
        F.array_compact(F.transform("agreeing", get_overlap_bounds))
    )
    return (
        join_benchmark(candidate_spans, items, "item")
        # Use explode instead of a plain projection so a later filter doesn't recompute the arrays for each element.
        .withColumn("agreeing", F.explode(F.array(match_positions)))
        .withColumn("edges", F.explode(F.array(overlap_bounds)))
        .filter(F.size("edges") > 0)
        .select(
            *KEY_COLUMNS,
            "doc_id",
            "item_id",
            F.array_min("edges").alias("start"),
            F.array_max("edges").alias("end"),
        )
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
) -> DataFrame:
    """Return one ``(doc_id, item_id, start, end)`` row per alignment where a text overlaps a benchmark item.

    Tokens are lowercased runs of letters and digits. An overlap is a span of ``window`` aligned tokens of which
    at most ``substitutions`` differ or are missing. ``start`` and ``end`` are token offsets in the document that
    enclose all such spans. Items too short for this must match in full. Items that are null or shorter than
    every mask never match. Items with identical tokens are deduplicated, keeping the smallest id.

    Null and empty texts have no overlaps. Documents are deduplicated by id and text, and null ids are reported
    like any other. Other columns are ignored.
    """
    return _compute_overlaps(
        deduplicate_and_add_keys(docs.select("doc_id", "text")),
        benchmark,
        window,
        substitutions,
        masks,
    ).drop(*KEY_COLUMNS)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``keep`` columns with a summary of :func:`find_overlaps`.

    Adds ``contaminated``, ``n_overlaps`` and ``longest_overlap`` (in tokens). The last two are 0 for clean documents.
    """
    texts = deduplicate_and_add_keys(docs.select("doc_id", "text", *keep))
    overlaps = _compute_overlaps(
        texts, benchmark, window, substitutions, masks
    ).groupBy(*KEY_COLUMNS)
    max_length = F.max(F.col("end") - F.col("start")).cast("bigint")
    overlap_stats = materialize(
        overlaps.agg(
            F.count("*").alias("n_overlaps"), max_length.alias("longest_overlap")
        )
    )
    return texts.join(overlap_stats, KEY_COLUMNS, "left").select(
        "doc_id",
        "text",
        *keep,
        F.col("n_overlaps").isNotNull().alias("contaminated"),
        *[F.zeroifnull(name).alias(name) for name in ("n_overlaps", "longest_overlap")],
    )
