"""Read records in parallel from files whose record boundaries depend on the preceding parser state.

A newline or brace may be inside a quoted string, so a task that starts mid-file doesn't know its parser state. Each
block is therefore scanned speculatively, once per possible initial quote state. A sequential pass over the small
per-block summaries resolves each block's actual start state, and the block is then split into records. Only the
records at block boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join
from shelflens.sources.raw_files import add_preceding_sums
from shelflens.workspace import WIDE_ROW_PARQUET_OPTIONS, materialize

_BLOCK_KEY_COLUMNS = ["file", "split", "block"]
_BLOCK_KEY_SCHEMA = "file string, split bigint, block bigint"
_START_STATE_COLUMNS = ["opening", "depth", "line", "n_before", "n_records"]

ScanResult = tuple[list[tuple[int, int]], bytes, int]


@dataclass(frozen=True)
class RecordSyntax:
    """Rules for detecting record boundaries in a file format.

    Files can be split before any ``separator``, which must occur frequently. ``scan`` starts in the unquoted state.
    It returns the candidate record ends as ``(offset, nesting depth)`` pairs, the unterminated quote if any, and the
    final depth. Depths are relative to the start of the text; a record ends where the depth in its file is zero.
    """

    separator: str
    quotes: str
    scan: Callable[[bytes], ScanResult]

    def openings(self) -> list[bytes]:
        """Return the block prefix for each initial quote state: empty for unquoted, then each quote character."""
        return [b"", *(quote.encode() for quote in self.quotes)]


def _count_ends_by_start_depth(candidate_ends: list[tuple[int, int]]) -> list[int]:
    return np.bincount(
        np.array([-depth for _, depth in candidate_ends if depth <= 0], int),
        minlength=1,
    ).tolist()


def _summarize_blocks(
    syntax: RecordSyntax, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks into one block per batch and split, and compute its end state for each initial quote state."""
    previous_key = None
    block_index = 0
    quote_prefixes = syntax.openings()
    for batch in batches:
        for split_key, rows in groupby(
            zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0, 1, 2)
        ):
            previous_key, block_index = split_key, (
                block_index + 1 if split_key == previous_key else 0
            )
            file, split_offset, file_bytes = split_key
            chunks = [row[-1] for row in rows]
            text = syntax.separator.encode().join(
                [b"", *chunks] if split_offset or block_index else chunks
            )
            scan_results = [syntax.scan(prefix + text) for prefix in quote_prefixes]
            summary = {
                "file": file,
                "split": split_offset,
                "block": block_index,
                "file_bytes": file_bytes,
                "n_bytes": len(text),
                "n_breaks": text.count(b"\n"),
                "exits": [quote_prefixes.index(quote) for _, quote, _ in scan_results],
                "descents": [depth for _, _, depth in scan_results],
                "n_ends": [
                    _count_ends_by_start_depth(candidate_ends)
                    for candidate_ends, _, _ in scan_results
                ],
                "text": text,
            }
            yield pa.RecordBatch.from_pylist([summary])


def _resolve_start_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each block's start state and number of record ends. The summaries must cover whole files, in order."""
    current_file = None
    for batch in batches:
        start_states = []
        for summary in batch.to_pylist():
            if summary["file"] != current_file:
                current_file = summary["file"]
                quote_state = 0
                depth = 0
                line = 1
                n_before = 0
            n_records = sum(summary["n_ends"][quote_state][depth : depth + 1])
            start_states.append((quote_state, depth, line, n_before, n_records))
            quote_state, depth = summary["exits"][quote_state], max(
                depth + summary["descents"][quote_state], 0
            )
            line = line + summary["n_breaks"]
            n_before = n_before + n_records
        yield pa.record_batch(
            [*batch.columns, *map(pa.array, zip(*start_states))],
            [*batch.column_names, *_START_STATE_COLUMNS],
        )


def _split_blocks(
    syntax: RecordSyntax, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block at record boundaries. Only the first and last fragments can be partial records."""
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        quote_prefix = syntax.openings()[block["opening"]]
        text = quote_prefix + block["text"]
        end_offsets = [
            offset
            for offset, depth in syntax.scan(text)[0]
            if block["depth"] + depth == 0
        ]
        fragments = [
            text[start:end]
            for start, end in pairwise([len(quote_prefix), *end_offsets, len(text)])
        ]
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(block[name], len(fragments))
                    for name in _BLOCK_KEY_COLUMNS
                },
                "n_before": range(
                    block["n_before"], block["n_before"] + len(fragments)
                ),
                "is_edge": [i in (0, len(end_offsets)) for i in range(len(fragments))],
                "line": list(
                    accumulate(
                        (fragment.count(b"\n") for fragment in fragments[:-1]),
                        initial=block["line"],
                    )
                ),
                "text": fragments,
            }
        )


def split_files(spark: SparkSession, path: str, syntax: RecordSyntax) -> DataFrame:
    """Return ``(file_id, n_before, is_last, line_id, raw_text)`` for each record and each file's trailing text.

    ``n_before`` counts the preceding records in the file, and ``is_last`` marks the trailing text. File IDs and each
    record's starting line are numbered from 1 in path order. A file's ``raw_text`` values concatenate to its content,
    except for a trailing separator in a compressed file. A record too large for a single value fails the job.
    """
    chunks = spark.read.text(path, lineSep=syntax.separator).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_size",
        F.col("value").cast("binary"),
    )
    size_schema = "file_bytes bigint, n_bytes bigint, n_breaks bigint"
    summary_schema = f"{_BLOCK_KEY_SCHEMA}, {size_schema}, exits array<bigint>, descents array<bigint>, n_ends array<array<bigint>>"
    blocks = materialize(
        chunks.mapInArrow(
            partial(_summarize_blocks, syntax), f"{summary_schema}, text binary"
        ),
        WIDE_ROW_PARQUET_OPTIONS,
    )
    sorted_summaries = (
        blocks.drop("text")
        .repartition("file")
        .sortWithinPartitions(*_BLOCK_KEY_COLUMNS)
    )
    start_states = materialize(
        sorted_summaries.mapInArrow(
            _resolve_start_states,
            ", ".join(
                [summary_schema, *(f"{name} bigint" for name in _START_STATE_COLUMNS)]
            ),
        )
    )

    fragment_schema = f"{_BLOCK_KEY_SCHEMA}, n_before bigint, is_edge boolean, line bigint, text binary"
    fragments = (
        blocks.select(*_BLOCK_KEY_COLUMNS, "text")
        .join(start_states, _BLOCK_KEY_COLUMNS)
        .mapInArrow(partial(_split_blocks, syntax), fragment_schema)
    )
    fragments = fragments.withColumn("text", F.col("text").cast("string"))
    reassembled_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "block", "text")))["text"], ""
    )
    boundary_records = (
        fragments.filter("is_edge")
        .groupBy("file", "n_before")
        .agg(F.min("line"), reassembled_text)
    )
    records = (
        fragments.filter("NOT is_edge")
        .select("file", "n_before", "line", "text")
        .union(boundary_records)
    )

    # Spark's reader strips a byte order mark and a trailing separator, which can only be detected from the file size.
    is_compressed = F.col("file").rlike(r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$")
    has_trailing_separator = ~is_compressed & (
        F.max("file_bytes") - F.sum("n_bytes")
    ).isin(1, 4)
    file_stats = start_states.groupBy("file").agg(
        has_trailing_separator.alias("has_lost_end"),
        (F.sum("n_breaks") + 1).alias("n_lines"),
        F.sum("n_records").alias("n_records"),
    )
    file_stats = add_preceding_sums(
        file_stats.withColumn("one", F.lit(1)),
        ["file"],
        files_before="one",
        lines_before="n_lines",
    )
    is_last = F.col("n_before") == F.col("n_records")
    trailing_separator = F.when(
        is_last & F.col("has_lost_end"), syntax.separator
    ).otherwise("")
    return lookup_join(records, file_stats, "file").select(
        (F.col("files_before").cast("bigint") + 1).alias("file_id"),
        "n_before",
        is_last.alias("is_last"),
        (F.col("lines_before") + F.col("line")).alias("line_id"),
        F.concat("text", trailing_separator).alias("raw_text"),
    )
