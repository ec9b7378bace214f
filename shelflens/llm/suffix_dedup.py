"""Exact substring deduplication using suffix arrays and longest previous factors.

A window is a substring of length ``min_bytes`` within one document. It is a duplicate if its longest previous factor
is at least that long. The suffix array is sharded so that a task sorts only a few hundred kilobytes at a time:

1. Each window is assigned an anchor hash, shared by identical windows. Windows whose anchor occurs only once in the
   corpus can't be duplicates, which rules out most of the text without shuffling it.
2. The text segments around the remaining anchors are shuffled by anchor. Their suffixes are sorted bytewise, and
   the longest previous factors identify the duplicates.
3. Segments with a skewed anchor are salted across several shards. Windows with no earlier match in their shard go
   through another pass that uses whole windows as anchors. This repeats until no anchor needs salting.

Hashes only determine which suffixes are compared. Every removal is based on an exact byte match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.hashing import bucket
from shelflens.llm.batches import (
    from_blobs,
    concat_ranges,
    slice_text_batches,
    to_blobs,
)
from shelflens.llm.suffix_arrays import (
    RUN_WINDOWS,
    AnchorHasher,
    longest_previous_factors,
    sort_suffixes,
)
from shelflens.llm.tables import KEY_COLUMNS, deduplicate_and_add_keys, to_utf8_bytes
from shelflens.operators.joins import lookup_join, get_shuffle_partitions
from shelflens.workspace import materialize_and_clean_up, materialize

SHARD_BYTES = 256 * 1024

# A segment (one row of ``stretches``) is a slice of a document's text beginning at byte offset ``start``.
_SEGMENT_KEY = [*KEY_COLUMNS, "start"]
_SEGMENT_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in _SEGMENT_KEY)


def _find_candidate_runs(stretches: DataFrame, min_bytes: int, level: int) -> DataFrame:
    """Find each segment's ``runs`` of windows whose anchor occurs more than once, and assign each run a shard."""
    anchor_bytes = min_bytes if level else (min_bytes + 1) // 2
    run_columns = ["offset", "n_windows", "anchor", "n_places"]

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = AnchorHasher(min_bytes, anchor_bytes, seed=level)
        for batch in slice_text_batches(batches):
            if run_chunks := list(hasher.runs(*from_blobs(batch["text"], np.uint8))):
                row_indices, *columns = map(np.concatenate, zip(*run_chunks))
                yield pa.record_batch(
                    [*batch.select(_SEGMENT_KEY).take(row_indices).columns, *columns],
                    _SEGMENT_KEY + run_columns,
                )

    schema = ", ".join(
        [_SEGMENT_KEY_SCHEMA, *(f"{name} bigint" for name in run_columns)]
    )
    runs = materialize(stretches.mapInArrow(find_runs, schema))
    runs = runs.withColumn("n_bytes", F.col("n_windows") + min_bytes - 1)
    # Size shards to hold at least several runs, so that every pass reduces the number of copies of a window.
    n_shards = F.ceil(
        F.sum("n_bytes") / max(SHARD_BYTES, 4 * (min_bytes + RUN_WINDOWS))
    ).alias("n_shards")
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("n_places").alias("n_places"), n_shards
    )
    repeated_anchors = anchor_stats.filter(F.col("n_places") > 1).drop("n_places")
    shard = F.xxhash64(
        "anchor", bucket(F.col("n_shards"), *_SEGMENT_KEY, "offset")
    ).alias("shard")
    run = F.struct(
        "offset", "n_bytes", shard, (F.col("n_shards") > 1).alias("is_split")
    )
    return (
        lookup_join(runs, repeated_anchors, "anchor")
        .groupBy(*_SEGMENT_KEY)
        .agg(F.collect_list(run).alias("runs"))
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by shard into tables of about :data:`SHARD_BYTES` each, without splitting a shard."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        shards = rows["shard"].to_numpy()
        cumulative_bytes = np.cumsum(pc.binary_length(rows["text"]).to_numpy())
        shard_starts = np.flatnonzero(shards[1:] != shards[:-1]) + 1
        split_points = [
            0,
            *shard_starts[
                np.diff(cumulative_bytes[shard_starts - 1] // SHARD_BYTES, prepend=0)
                > 0
            ],
        ]
        for start, stop in pairwise(split_points):
            yield rows.slice(start, stop - start)
        pending = rows.slice(split_points[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_repeats_in_shards(
    rows: pa.Table, min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield spans to remove (null ``text``) and segments that still need a cross-shard check (non-null ``text``)."""
    rows = (
        rows.sort_by([(name, "ascending") for name in _SEGMENT_KEY])
        .combine_chunks()
        .to_batches()[0]
    )
    data, bounds = from_blobs(rows["text"], np.uint8)
    n_windows = np.diff(bounds) - min_bytes + 1
    starts = concat_ranges(bounds[:-1], n_windows)
    suffix_array, lcp = sort_suffixes(data, starts, min_bytes)
    lcp[lcp < min_bytes] = (
        0  # shorter matches are never removed, so the search can skip them
    )
    is_duplicate = longest_previous_factors(suffix_array, lcp) >= min_bytes
    should_remove = is_duplicate
    if not keep_first:
        should_remove = is_duplicate | (
            longest_previous_factors(len(starts) - 1 - suffix_array, lcp)[::-1]
            >= min_bytes
        )
    needs_next_pass = ~is_duplicate & np.repeat(
        rows["is_split"].to_numpy(zero_copy_only=False), n_windows
    )

    for positions, include_text in (
        (starts[should_remove], False),
        (starts[needs_next_pass], True),
    ):
        if not len(positions):
            continue
        row_indices = np.searchsorted(bounds, positions, "right") - 1
        first_indices = np.flatnonzero(np.diff(positions + row_indices, prepend=-2) > 1)
        span_starts = positions[first_indices]
        row_indices = row_indices[first_indices]
        sizes = np.diff(first_indices, append=len(positions)) + min_bytes - 1
        doc_offsets = (
            rows["start"].to_numpy()[row_indices] + span_starts - bounds[row_indices]
        )
        text = pa.nulls(len(first_indices), pa.binary())
        if include_text:
            text = to_blobs(
                data[concat_ranges(span_starts, sizes)], np.append(0, np.cumsum(sizes))
            )
        columns = [
            *rows.select(KEY_COLUMNS).take(row_indices).columns,
            doc_offsets,
            doc_offsets + sizes,
            text,
        ]
        yield pa.record_batch(columns, [*_SEGMENT_KEY, "end", "text"])


def _run_dedup_pass(
    stretches: DataFrame, min_bytes: int, keep_first: bool, level: int
) -> DataFrame:
    def extract_segment(run: Column) -> Column:
        text = F.substring(
            "text", (run["offset"] + 1).cast("int"), run["n_bytes"].cast("int")
        )
        start = F.col("start") + run["offset"]
        return F.struct(
            start.alias("start"), text.alias("text"), run["shard"], run["is_split"]
        )

    def find_repeats_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_shard(batches):
            yield from _find_repeats_in_shards(rows, min_bytes, keep_first)

    candidates = materialize_and_clean_up(
        stretches.sparkSession,
        partial(_find_candidate_runs, stretches, min_bytes, level),
    )
    return (
        stretches.join(candidates, _SEGMENT_KEY)
        .select(*KEY_COLUMNS, F.inline(F.transform("runs", extract_segment)))
        .repartition(get_shuffle_partitions(stretches), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            find_repeats_in_partition, f"{_SEGMENT_KEY_SCHEMA}, end bigint, text binary"
        )
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the merged, sorted ``spans`` to remove for each document that has any."""
    stretches = texts.select(
        *KEY_COLUMNS, F.lit(0).cast("bigint").alias("start"), "text"
    )
    spans_per_pass = []
    for level in count():
        pass_result = materialize_and_clean_up(
            texts.sparkSession,
            partial(_run_dedup_pass, stretches, min_bytes, keep_first, level),
        )
        spans_per_pass.append(pass_result.filter(F.col("text").isNull()).drop("text"))
        stretches = pass_result.filter(F.col("text").isNotNull()).drop("end")
        if stretches.isEmpty():
            break
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    return (
        reduce(DataFrame.union, spans_per_pass)
        .withColumn("opening", new_span_start)
        .select(
            *KEY_COLUMNS,
            F.max("opening")
            .over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("start"),
            "end",
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Concatenate the bytes outside the given spans into a string, which may not be valid UTF-8."""

    def slice_bytes(start: Column, stop: Column) -> Column:
        return F.substring(data, start + 1, stop - start).cast("string")

    return F.array_join(
        F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(data)),
            slice_bytes,
        ),
        "",
    )


def _align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the direction of ``step``."""
    candidates = [offset + step * distance for distance in range(4)]
    continuation_flags = [
        F.substring(data, candidate + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        for candidate in candidates
    ]
    return F.coalesce(
        *[
            F.when(~is_continuation, candidate)
            for is_continuation, candidate in zip(continuation_flags, candidates)
        ],
        offset,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Remove every byte covered by a duplicate of an earlier substring of length ``min_bytes``.

    Occurrences are ordered by ``doc_id``, then by offset. If ``keep_first`` is false, the first occurrence is also
    removed. Matches may overlap, never cross document boundaries, and are computed on the original input.

    Returns ``doc_id``, the ``keep`` columns, the input size ``n_bytes``, the merged removed ``spans`` as byte
    offsets ``(start, end)``, the remaining ``kept_bytes``, and the remaining ``text``, which preserves any
    multi-byte character that a span only partly covers.

    Null text is treated as empty and stays null. Rows with the same id and text are deduplicated. Different texts
    with the same id are ordered by hash, and null ids sort last. Other columns are ignored.
    """
    texts = deduplicate_and_add_keys(docs.select("doc_id", "text", *keep))
    texts = texts.withColumns(
        {"_has_text": F.col("text").isNotNull(), "text": to_utf8_bytes()}
    )
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, min_bytes, keep_first), KEY_COLUMNS, "left"
    )
    data = F.col("text")
    spans = F.coalesce("spans", F.array())
    starts = spans["start"].cast("array<int>")
    ends = spans["end"].cast("array<int>")
    aligned_starts = F.transform(
        starts, lambda offset: _align_to_char_boundary(data, offset, 1)
    )
    aligned_ends = F.zip_with(
        ends,
        aligned_starts,
        lambda end, start: F.greatest(_align_to_char_boundary(data, end, -1), start),
    )
    return texts_with_spans.select(
        "doc_id",
        *keep,
        F.length(data).cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(data, starts, ends).cast("binary").alias("kept_bytes"),
        F.when(
            F.col("_has_text"), _remove_spans(data, aligned_starts, aligned_ends)
        ).alias("text"),
    )
