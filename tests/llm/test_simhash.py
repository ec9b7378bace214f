"""Tests that SimHash fingerprints, near-duplicate pairs and connected components match a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from shelflens.llm import components, queries, simhash
from tests.llm.corpus import documents, edge_case_texts, generate_text, split_words
from tests.support.compare import assert_same_rows
from tests.support.plans import plan_of, written_frames
from tests.support.tables import create_df, load_rows, collect_tuples


def _reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 6])
def test_finds_all_pairs_within_hamming_distance(spark, max_distance):
    rng, fingerprints = Random(max_distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))):
        for _ in range(60):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
                )
            )
    signed_fingerprints = sorted(
        value - 2**64 * (value >> 63) for value in fingerprints
    )
    expected = {
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    pairs_df = simhash.find_near_duplicate_pairs(
        create_df(
            spark, "fingerprint bigint", [(value,) for value in 2 * signed_fingerprints]
        ),
        max_distance,
    )
    assert {tuple(sorted(pair)) for pair in collect_tuples(pairs_df)} == expected


@pytest.mark.parametrize("task_links", [50, components.TASK_LINKS])
def test_merges_connected_components_across_tasks(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    nodes = Random(0).sample(range(-1000, 1000), 300)
    edges_df = create_df(
        spark, "source long, target long", list(zip(nodes, nodes[3:]))
    ).repartition(6)
    labels = dict(collect_tuples(components.label_components(edges_df)))
    assert [labels[node] for node in nodes] == 100 * [
        labels[node] for node in nodes[:3]
    ]
    assert len(set(labels.values())) == 3


def test_query_matches_brute_force_connected_components(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: _reference_simhash(doc["text"])
        for doc in load_rows(corpus_dir, "documents")
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": min(groups[n]),
        }
        for n in fingerprints
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs_df = documents(
        spark, [*edge_case_texts(), (11, generate_text(2, 30_000).upper() + " more")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df, keep=("score",))
    assert deduplicated_df.columns == ["doc_id", "text", "score"]
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(
        [(n,) for n in (1, 4, 5, 6, 7, 9, 9, None, -10, 2**63 - 1)], key=repr
    )
    groups = collect_tuples(
        simhash.find_near_duplicate_groups(docs_df),
        "doc_id",
        "component_id",
        "component_size",
    )
    assert {(3, 1, 3), (8, 7, 3), (None, 7, 3), (None, None, 1), (11, 6, 2)} < set(
        groups
    )


def test_does_not_broadcast_tables_that_scale_with_corpus(spark):
    docs_df = documents(
        spark, [(n, generate_text(n % 10, 2000) + n * "!") for n in range(30)]
    )
    with written_frames() as stage_dfs:
        stage_dfs.append(simhash.find_near_duplicate_groups(docs_df))
    assert [df.columns for df in stage_dfs if "BroadcastExchange" in plan_of(df)] == []
