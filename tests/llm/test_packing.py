"""Tests that sequence packing places every token exactly once, with no gaps and little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflens.llm import packing, packing_plan, queries, tokenization
from tests.llm.corpus import documents, edge_case_texts
from tests.support.tables import load_rows, collect_dicts

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c\xa0~.,'sSİΣ\u0301a1", "<|endoftext|>"]
)
COUNTS = st.integers(1, 5) | st.integers(1, 10**11)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def _tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def _sequence_sizes(pieces, max_seq_length):
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    assert sorted(sizes) == list(range(len(sizes))) and all(
        size <= max_seq_length for size in sizes.values()
    )
    return sizes


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request):
    return tokenization.Encoder(
        Tokenizer.from_file(_tokenizer_file(request.param)).to_str()
    )


@hypothesis_settings
@given(parts=st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")))
def test_encoder_matches_reference_tokenizer(encoder, parts):
    text = "".join(parts)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        _ids(encoder.tokenizer, text)[:-1].tobytes()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 2, 12)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient * solution).max() < 1e-6
    )


def test_solver_finds_optimal_packing_that_best_fit_misses():
    plan = packing_plan.plan_sequences(
        {51: 600, 27: 600, 26: 600, 23: 1200}, window=100, depth=4
    )
    assert sum(n_sequences for _, n_sequences in plan) == 900


@hypothesis_settings
@given(histogram=st.dictionaries(st.integers(1, 30), COUNTS), depth=st.integers(1, 3))
def test_plan_preserves_length_histogram(histogram, depth):
    planned_counts = Counter()
    for layout, n_sequences in packing_plan.plan_sequences(histogram, 30, depth):
        assert n_sequences > 0 and 0 < sum(length * n for length, n in layout) <= 30
        for length, n in layout:
            planned_counts[length] += n * n_sequences
    assert planned_counts == histogram


def test_rejects_oversized_pieces():
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing_plan.plan_sequences({9: 1}, 8, 3)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = tokenization.tokenize_into_pieces(
        documents(spark, edge_case_texts()), _tokenizer_file(), end_id=1, window=100
    )
    placed_df = packing.place_pieces(
        pieces_df.withColumns(dict.fromkeys(["offset", "serial"], F.lit("clash"))), 100
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(packing.assemble_sequences(placed_df, 100, pad_id=7))
    }
    for sequence_id, size in _sequence_sizes(collect_dicts(placed_df), 100).items():
        padding = np.frombuffer(sequences[sequence_id]["ids"], "<u4")[size:].tolist()
        assert padding == ([] if size.bit_count() == 1 else (100 - size) * [7])

    actual = Counter()
    expected = Counter()
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    for piece in collect_dicts(placed_df):
        token_ids = sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        actual[piece["doc_id"], piece["start"], token_ids] += 1
    for doc_id, text in edge_case_texts():
        token_ids = _ids(tokenizer, text)
        expected.update(
            (doc_id, start, token_ids[start : start + 100].tobytes())
            for start in range(0, len(token_ids), 100)
        )
    assert actual == expected


def test_query_covers_every_document_with_little_padding(spark, corpus_dir):
    pieces = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    for doc in load_rows(corpus_dir, "documents"):
        token_ids = _ids(tokenizer, doc["text"])
        position = 0
        for piece in pieces_by_doc.pop(doc["doc_id"]):
            checksum = zlib.crc32(
                token_ids[position : position + piece["length"]].tobytes()
            )
            assert (piece["start"], piece["ids_crc32"], piece["doc_tokens"]) == (
                position,
                checksum,
                len(token_ids),
            )
            position += piece["length"]
        assert position == len(token_ids)
    sizes = _sequence_sizes(pieces, 2048)
    assert not pieces_by_doc and len(sizes) <= 1.01 * sizes.total() / 2048 + 1
