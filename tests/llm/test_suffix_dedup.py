"""Tests that substring deduplication matches a brute-force comparison of all byte windows."""

import hashlib
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm import queries, suffix_dedup
from shelflens.llm.suffix_arrays import (
    AnchorHasher,
    longest_previous_factors,
    sort_suffixes,
)
from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support.compare import assert_same_rows
from tests.support.tables import load_rows, collect_tuples

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def _remove_duplicate_spans(texts, window_size, keep_first):
    """Yield each document's removed spans and remaining bytes. The order of ``texts`` determines first occurrences."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    window_counts = Counter(
        hash(data[pos : pos + window_size])
        for _, data in encoded
        for pos in range(len(data) - window_size + 1)
    )
    seen = set()
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window_size + 1):
            if window_counts[window_hash := hash(data[pos : pos + window_size])] > 1:
                removal_mask[pos : pos + window_size] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        span_bounds = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        kept_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept_bytes": kept_bytes,
        }


@hypothesis_settings
@given(
    text=st.text("ab\0é", min_size=12, max_size=150),
    depth=st.integers(1, 12),
    seed=st.integers(0, 9),
)
def test_longest_previous_factors_match_brute_force(text, depth, seed):
    data = text.encode()
    starts = np.random.default_rng(seed).permutation(len(data) - depth + 1)
    suffixes = [data[start : start + depth] for start in starts]
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    match_lengths = [
        [len(commonprefix([suffix, previous])) for previous in suffixes[:i]]
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(order, lcp).tolist() == [
        max(lengths, default=0) for lengths in match_lengths
    ]


@hypothesis_settings
@given(
    texts=st.lists(st.text("ab", max_size=60), min_size=1),
    anchor_bytes=st.integers(1, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    covered_windows, anchor_by_window = [], {}
    for runs in AnchorHasher(8, anchor_bytes, seed=0).runs(data, bounds):
        for text_index, offset, n_windows, anchor, _ in zip(*runs):
            for pos in range(offset, offset + n_windows):
                covered_windows.append((text_index, pos))
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][pos : pos + 8], anchor
                    )
                    == anchor
                )
    assert covered_windows == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 7)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplicates_frequent_passages_across_shards(spark, monkeypatch, keep_first):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 2000)
    rng = Random(0)
    passage = generate_text(0, 12, "é ß ta ri")
    texts = [
        (
            n,
            "".join(rng.choices("ab", k=rng.randrange(60)))
            + passage[: rng.randrange(90)]
            + generate_text(n, 2),
        )
        for n in range(500)
    ]
    texts += [
        (500, "ab" * 3000),
        (501, "x" * 20),
        (502, "y" * 21),
        (503, "0123456789"),
        (504, "ABCDEFGHIJ"),
    ]
    texts += [(505, "0123456789ABCDEFGHIJ")]
    deduplicated_df = suffix_dedup.remove_repeats(
        documents(spark, texts), 20, keep_first
    )
    assert_same_rows(
        deduplicated_df.drop("text"),
        list(_remove_duplicate_spans(texts, 20, keep_first)),
    )


def test_handles_edge_case_rows(spark):
    sorted_texts = sorted(
        set(edge_case_texts()), key=lambda row: (row[0] is None, row[0] or 0)
    )
    deduplicated_df = suffix_dedup.remove_repeats(documents(spark, edge_case_texts()))
    assert_same_rows(
        deduplicated_df.drop("text"),
        list(_remove_duplicate_spans(sorted_texts, 200, keep_first=True)),
    )
    texts = dict(collect_tuples(deduplicated_df, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 2, 7, 8, -10)] == [
        None,
        "",
        dict(sorted_texts)[7],
        "",
        "a",
    ]


def test_text_preserves_multibyte_characters_at_span_boundaries(spark):
    deduplicated_df = suffix_dedup.remove_repeats(
        documents(spark, [(1, "é-shared-é"), (2, "©-shared-è")]), min_bytes=8
    )
    assert collect_tuples(
        deduplicated_df.filter("doc_id = 2"), "kept_bytes", "text"
    ) == [(b"\xc2\xa8", "©è")]


def test_query_removes_every_occurrence(spark, corpus_dir):
    texts = [(doc["doc_id"], doc["text"]) for doc in load_rows(corpus_dir, "documents")]
    expected = [
        {
            **row,
            "n_removed": row["n_bytes"] - len(row["kept_bytes"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
        }
        for row in _remove_duplicate_spans(texts, 200, keep_first=False)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)
