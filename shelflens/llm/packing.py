"""Pack document pieces into training sequences to reduce padding.

Planning collects only the length histogram, which has at most one row per possible length. The plan assigns each
length a list of slots. Pieces are numbered within each length, using range partitioning to spread a skewed length
across many tasks, and are then mapped to slots by row number.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.llm.packing_plan import plan_sequences
from shelflens.llm.tokenization import ID_TYPE
from shelflens.operators.ranking import number_rows
from shelflens.workspace import WIDE_ROW_PARQUET_OPTIONS, materialize

_SLOT_COLUMNS = [
    "length",
    "first_place",
    "n_places",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def _build_slot_table(histogram: dict[int, int], window: int, depth: int) -> pa.Table:
    """Build one row per length in each layout, mapping a range of piece row numbers to sequences and offsets."""
    lengths = sorted(histogram)
    next_row_number = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    slots, sequence_id = [], 0
    for layout, n_sequences in plan_sequences(histogram, window, depth):
        offset = 0
        for length, n_pieces in layout:
            slots.append(
                (
                    length,
                    next_row_number[length],
                    n_pieces * n_sequences,
                    sequence_id,
                    n_pieces,
                    offset,
                )
            )
            next_row_number[length] += n_pieces * n_sequences
            offset += n_pieces * length
        sequence_id += n_sequences
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )


def place_pieces(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`tokenization.tokenize_into_pieces`.

    Sequences are numbered from 0, hold at most ``window`` tokens and have no gaps. Pieces of equal length are ordered
    by a hash of ``doc_id`` and ``start``, so the result is independent of row order. Duplicate rows each get their
    own position. All other columns are passed through, so drop any unneeded ones first.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    piece_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    indexed_pieces = materialize(
        piece_structs.withColumn("serial", F.monotonically_increasing_id()),
        WIDE_ROW_PARQUET_OPTIONS,
    )
    sort_keys = indexed_pieces.select(
        "serial",
        "piece.length",
        F.xxhash64("piece.doc_id", "piece.start").alias("draw"),
    )
    histogram = dict(sort_keys.groupBy("length").count().collect())
    # The histogram and slot table sizes are bounded by the window, not by the number of pieces.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(histogram, window, depth)
    )

    rank = F.col("place") - F.col("first_place")
    per_sequence = F.col("per_sequence")
    assignments = (
        number_rows(sort_keys, ["length", "draw", "serial"])
        .join(F.broadcast(slots), "length")
        .filter((rank >= 0) & (rank < F.col("n_places")))
        .select(
            "serial",
            (
                F.col("first_sequence") + F.call_function("div", rank, per_sequence)
            ).alias("sequence_id"),
            (F.col("first_offset") + rank % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )
    return indexed_pieces.join(assignments, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its pieces' ``offsets`` and ``doc_ids``, and ``ids``.

    Token ids are padded to ``window`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_tokens = F.col("n_tokens")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, n_bytes.cast("int"), F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    )
    piece_columns = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    return sequences.select(
        "sequence_id", n_tokens, *piece_columns, padded_ids.alias("ids")
    )
