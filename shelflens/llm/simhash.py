"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

Fingerprints are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m``
bits. Candidates come from an equi-join on the chain's head: its prefix through the first segment that may differ
by one bit. Longer prefixes prune the candidates before the full Hamming distance check. No matching pair is missed.
"""

from __future__ import annotations

from itertools import accumulate, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import measure_texts
from shelflens.llm.components import label_components
from shelflens.llm.tables import KEY_COLUMNS, deduplicate_and_add_keys
from shelflens.operators.joins import lookup_join
from shelflens.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than ``shingle_words`` words form one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _bitmask_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(source, target)`` pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair may appear in either order, once or twice per matching chain. Fingerprints are deduplicated before the
    join, so each has a bounded number of neighbours regardless of its group's size.
    """
    n_segments = 2 * max_distance + 1
    if not 0 < n_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {FINGERPRINT_BITS // 2 - 1}"
        )
    segments = [
        [
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * n_segments // FINGERPRINT_BITS == i
        ]
        for i in range(n_segments)
    ]
    rotations = [segments[start:] + segments[:start] for start in range(n_segments)]
    # For each chain length, the bitmask of the chain beginning at segment ``start`` and its distance threshold.
    chain_masks = [
        _bitmask_literal(list(masks))[F.col("start")]
        for masks in zip(*(accumulate(map(sum, rotation)) for rotation in rotations))
    ]
    thresholds = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]
    head_index = min(thresholds.count(0), n_segments - 1)

    starts = F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1))).alias("start")
    exploded = (
        fingerprints.select("fingerprint").distinct().select("fingerprint", starts)
    )
    fingerprint_col = F.col("fingerprint")
    targets = exploded.select(
        "start",
        fingerprint_col.bitwiseAND(chain_masks[head_index]).alias("head"),
        fingerprint_col.alias("target"),
    )
    # To match heads that differ by one bit, the side with that bit set clears it in its join key.
    flip_masks = F.array(
        *[
            _bitmask_literal(
                [0, *rotation[head_index]] if thresholds[head_index] else [0]
            )
            for rotation in rotations
        ]
    )[F.col("start")]
    flip_mask = F.col("flip")
    probes = (
        exploded.withColumn("flip", F.explode(flip_masks))
        .filter(fingerprint_col.bitwiseAND(flip_mask) == flip_mask)
        .select(
            "start",
            fingerprint_col.bitwiseXOR(flip_mask)
            .bitwiseAND(chain_masks[head_index])
            .alias("head"),
            fingerprint_col.alias("source"),
        )
    )
    diff_bits = F.col("source").bitwiseXOR(F.col("target"))
    # Force a sort-merge join: Spark estimates both sides from their pre-explode size and would broadcast one.
    candidates = lookup_join(probes, targets.hint("merge"), ["start", "head"]).filter(
        diff_bits != 0
    )
    for chain_mask, threshold in zip(
        chain_masks[head_index + 1 : -1], thresholds[head_index + 1 : -1]
    ):
        candidates = candidates.filter(
            F.bit_count(diff_bits.bitwiseAND(chain_mask)) <= threshold
        )
    return candidates.filter(F.bit_count(diff_bits) <= max_distance).select(
        "source", "target"
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(batch: list[bytes]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in batch]]

    fingerprints = materialize(
        measure_texts(
            docs.select(*KEY_COLUMNS, "doc_id", "text"),
            lambda: compute_fingerprints,
            "fingerprint bigint",
        )
    )
    # Avoid broadcasting labels and groups: they grow with the corpus and take many times their stored size in memory.
    labels = (
        label_components(find_near_duplicate_pairs(fingerprints, max_distance))
        .toDF("fingerprint", "label")
        .hint("merge")
    )
    members = materialize(
        lookup_join(fingerprints, labels, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )
    groups = members.groupBy("label").agg(
        F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
        F.count("*").alias("size"),
    )
    return lookup_join(members, groups.hint("merge"), "label").select(
        *KEY_COLUMNS,
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
        (F.struct(*KEY_COLUMNS, "doc_id") == F.col("first")).alias("is_first"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id), ``component_size`` and
    ``is_first``, which is true for exactly one document per group.

    Null or blank text has fingerprint 0 and is grouped like any other. Rows with the same id and text are
    deduplicated. Different texts with the same id are ordered by hash, and null ids sort last. Other columns are
    ignored.
    """
    return _cluster_by_fingerprint(
        deduplicate_and_add_keys(docs.select("doc_id", "text")),
        shingle_words,
        max_distance,
    ).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``keep`` columns for the first document in each near-duplicate group.

    See :func:`find_near_duplicate_groups` for how documents are grouped and ordered.
    """
    keyed_docs = deduplicate_and_add_keys(docs.select("doc_id", "text", *keep))
    duplicate_keys = materialize(
        _cluster_by_fingerprint(keyed_docs, shingle_words, max_distance)
        .filter(~F.col("is_first"))
        .select(*KEY_COLUMNS)
    )
    return keyed_docs.join(duplicate_keys, KEY_COLUMNS, "left_anti").drop(*KEY_COLUMNS)
