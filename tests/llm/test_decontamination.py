"""Tests that seed-based overlap detection matches a brute-force comparison of all alignments."""

import re
from collections import defaultdict
from random import Random

import pytest

from shelflens.llm import decontamination, queries
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_df, load_rows, collect_tuples


def _expected_overlaps(texts, items):
    inverted_index = defaultdict(list)
    item_lengths = {}
    for item_id, item in items:
        for pos, token in enumerate(re.findall(r"[^\W_]+", (item or "").lower())):
            inverted_index[token].append((item_id, pos))
            item_lengths[item_id] = pos + 1
    for doc_id, text in texts:
        diagonals = defaultdict(list)
        for pos, token in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            for item_id, item_pos in inverted_index.get(token, ()):
                diagonals[item_id, pos - item_pos].append(pos)
        for (item_id, _), match_positions in diagonals.items():
            min_matches = max(7, min(11, item_lengths[item_id]))
            if spans := [
                (first, last)
                for first, last in zip(
                    match_positions, match_positions[min_matches - 1 :]
                )
                if last - first < 13
            ]:
                yield doc_id, item_id, spans[0][0], spans[-1][1] + 1


def _benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_finds_overlaps_with_token_substitutions(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng, texts = Random(0), []
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([5, 7, 10, 11, 13, 13, 20, 60])
    ]
    for doc_id in range(400):
        item_words = rng.choice(items)[1].upper().split()[rng.choice([0, 0, 1, 2]) :]
        mutated_words = [
            word if rng.random() > doc_id / 1200 else "other" for word in item_words
        ]
        texts.append(
            (
                doc_id,
                " ; ".join(
                    [
                        generate_text(1000 + doc_id, doc_id % 30),
                        *mutated_words,
                        generate_text(-doc_id, doc_id % 3),
                    ]
                ),
            )
        )
    expected = sorted(_expected_overlaps(texts, items), key=repr)
    assert 100 < len(expected) < 300
    assert (
        collect_tuples(
            decontamination.find_overlaps(
                documents(spark, texts), _benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_rejects_lossy_seed_masks(spark):
    assert decontamination.is_lossless(decontamination.SEED_MASKS, 13, 2)
    with pytest.raises(ValueError, match="would miss"):
        decontamination.find_overlaps(
            documents(spark, []), _benchmark_df(spark, []), masks=["111111"]
        )


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(5, 20)),
        (3, generate_text(1, 15)),
        (3, generate_text(1, 15)),
        (4, generate_text(4, 15)),
    ]
    items += [(5, "la " * 12), (6, generate_text(2, 30_000)[-200:])]
    flagged_df = decontamination.mark_contaminated(
        documents(spark, edge_case_texts()), _benchmark_df(spark, items)
    )
    assert flagged_df.count() == len(set(edge_case_texts()))
    contaminated_ids = sorted(
        [(n,) for n in (6, 7, 8, 9, None, None, 2**63 - 1)], key=repr
    )
    assert (
        collect_tuples(flagged_df.filter("contaminated"), "doc_id") == contaminated_ids
    )
    assert collect_tuples(
        flagged_df.filter("doc_id IN (1, 7)"), "n_overlaps", "longest_overlap"
    ) == [(0, 0), (1, 15)]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = decontamination.mark_contaminated(
        documents(spark, [(1, generate_text(1, 30))]), _benchmark_df(spark, [])
    )
    assert collect_tuples(flagged_df, "doc_id", "contaminated") == [(1, False)]


def test_query_contamination_flags_match_reference(spark, corpus_dir):
    texts = [(doc["doc_id"], doc["text"]) for doc in load_rows(corpus_dir, "documents")]
    items = [tuple(item.values()) for item in load_rows(corpus_dir, "benchmark")]
    contaminated_ids = {doc_id for doc_id, *_ in _expected_overlaps(texts, items)}
    expected = sorted(
        ((doc_id, doc_id in contaminated_ids) for doc_id, _ in texts), key=repr
    )
    assert (
        collect_tuples(
            queries.benchmark_leaks(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
