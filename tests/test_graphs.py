"""Tests comparing the iterative graph jobs with pure-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import count
from unittest import mock

import pytest

from shelflens.operators import graph
from shelflens.operators.communities import find_communities
from shelflens.plans import readers, related
from shelflens.schemas import LINK_TYPES
from tests.support.compare import assert_same_rows
from tests.support.site import main_genres
from tests.support.tables import create_df, load_rows, collect_dicts, collect_tuples


def _load_edges(data_dir, link_types, both_ways=False):
    books = [book for book in load_rows(data_dir, "books") if book["asin"] is not None]
    adjacency = {book["asin"]: set() for book in books}
    for book in books:
        targets = {
            target
            for link_type in link_types
            for target in (book["related"] or {}).get(link_type) or []
        }
        for target in targets & adjacency.keys() - {book["asin"]}:
            adjacency[book["asin"]].add(target)
            if both_ways:
                adjacency[target].add(book["asin"])
    return adjacency


def _modularity(adjacency, labels):
    total_degree = sum(map(len, adjacency.values()))
    internal_edges = sum(
        labels[a] == labels[b] for a in adjacency for b in adjacency[a]
    )
    community_degrees = Counter(labels[a] for a in adjacency for _ in adjacency[a])
    return internal_edges / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )


def test_pagerank(spark, data_dir):
    adjacency = _load_edges(data_dir, ["also_bought"])
    scores = {asin: 1 / len(adjacency) for asin in adjacency}
    for _ in range(20):
        dangling_mass = sum(scores[asin] for asin in adjacency if not adjacency[asin])
        contribs = Counter()
        for asin, targets in adjacency.items():
            contribs.update({target: scores[asin] / len(targets) for target in targets})
        scores = {
            asin: 0.15 / len(adjacency)
            + 0.85 * (contribs[asin] + dangling_mass / len(adjacency))
            for asin in adjacency
        }
    in_degrees = Counter(target for targets in adjacency.values() for target in targets)
    expected = [
        {"asin": asin, "in_links": in_degrees[asin], "score": score}
        for asin, score in scores.items()
    ]
    assert_same_rows(related.related_pagerank(spark, data_dir), expected)


def test_bought_together_groups(spark, data_dir):
    adjacency = _load_edges(data_dir, ["bought_together"], both_ways=True)
    expected = []
    for asin in adjacency:
        component, frontier = set(), {asin}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        expected.append(
            {"asin": asin, "group_asin": min(component), "group_size": len(component)}
        )
    assert_same_rows(related.bought_together_groups(spark, data_dir), expected)


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    materialize_spy = mock.Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    nodes = spark.range(3000).toDF("node")
    chain = spark.range(2999).selectExpr("id AS source", "id + 1 AS target")
    components = graph.canonicalize_labels(graph.connected_components(nodes, chain))
    assert set(collect_tuples(components, "smallest", "size")) == {(0, 3000)}
    assert 5 < materialize_spy.call_count < 20


def test_shortest_paths_to_most_reviewed_book(spark, data_dir):
    adjacency = _load_edges(data_dir, LINK_TYPES)
    n_reviews = Counter(review["asin"] for review in load_rows(data_dir, "reviews"))
    frontier = {
        asin: None
        for asin in sorted(adjacency, key=lambda asin: (-n_reviews[asin], asin))[:1]
    }
    paths = {}
    for hops in count():
        paths |= {
            asin: {"hops": hops, "next_asin": next_hop}
            for asin, next_hop in frontier.items()
        }
        next_hops = {
            asin: adjacency[asin] & frontier.keys()
            for asin in adjacency.keys() - paths.keys()
        }
        if not (
            frontier := {
                asin: min(candidates)
                for asin, candidates in next_hops.items()
                if candidates
            }
        ):
            break
    expected = [
        {"asin": asin, "hops": None, "next_asin": None, **paths.get(asin, {})}
        for asin in adjacency
    ]
    assert_same_rows(related.related_hops(spark, data_dir), expected)


def test_shortest_paths_and_label_propagation_traverse_entire_chain(spark, monkeypatch):
    monkeypatch.setattr(graph, "FIRST_WAVES", 2)
    chain = graph.symmetrize_edges(
        spark.range(13).selectExpr("id AS source", "id + 1 AS target")
    )
    paths = graph.shortest_paths_to(chain, spark.range(1).toDF("node"))
    assert sorted(collect_tuples(paths)) == [(0, 0, None)] + [
        (node, node, node - 1) for node in range(1, 14)
    ]
    labels = graph.propagate_labels(
        chain, create_df(spark, "node bigint, label string", [(0, "z"), (12, "a")])
    )
    assert sorted(collect_tuples(labels)) == [
        (n, min(n, abs(12 - n)), "z" if n < 6 else "a") for n in range(14)
    ]


def test_target_missing_from_catalog_is_unreachable(spark, awkward_dir):
    assert set(
        collect_tuples(related.related_hops(spark, awkward_dir, goal="GONE"), "hops")
    ) == {(None,)}


def test_genre_propagation(spark, data_dir):
    adjacency = _load_edges(data_dir, LINK_TYPES, both_ways=True)
    frontier = {
        asin: genre
        for asin, genre in main_genres(data_dir).items()
        if genre is not None
    }
    labels = {}
    for iteration in count():
        labels |= {
            asin: {"genre": genre, "filled_round": iteration}
            for asin, genre in frontier.items()
        }
        votes = {
            a: Counter(labels[b]["genre"] for b in adjacency[a] if b in labels)
            for a in adjacency.keys() - labels.keys()
        }
        frontier = {
            a: min((-n, genre) for genre, n in counts.items())[1]
            for a, counts in votes.items()
            if counts
        }
        if not frontier:
            break
    expected = [
        {"asin": asin, "genre": None, "filled_round": None, **labels.get(asin, {})}
        for asin in adjacency
    ]
    assert_same_rows(related.genre_propagation(spark, data_dir), expected)


def test_five_core(spark, data_dir):
    core = {
        (review["reviewer_id"], review["asin"])
        for review in load_rows(data_dir, "reviews")
    }
    core = {pair for pair in core if None not in pair}
    while True:
        n_books, n_reviewers = Counter(reviewer for reviewer, _ in core), Counter(
            asin for _, asin in core
        )
        if not (
            pruned := {
                (reviewer, asin)
                for reviewer, asin in core
                if min(n_books[reviewer], n_reviewers[asin]) < 5
            }
        ):
            break
        core -= pruned
    expected = [
        {
            "reviewer_id": reviewer,
            "asin": asin,
            "reviewer_books": n_books[reviewer],
            "book_reviewers": n_reviewers[asin],
        }
        for reviewer, asin in core
    ]
    assert_same_rows(readers.review_five_core(spark, data_dir), expected)


def test_debiased_ratings(spark, data_dir):
    by_book = defaultdict(list)
    by_reviewer = defaultdict(list)
    ratings = []
    for review in load_rows(data_dir, "reviews"):
        if None not in (review["asin"], review["reviewer_id"]) and review[
            "overall"
        ] in range(1, 6):
            by_book[review["asin"]].append((review["reviewer_id"], review["overall"]))
            by_reviewer[review["reviewer_id"]].append(
                (review["asin"], review["overall"])
            )
            ratings.append(review["overall"])
    mean = sum(ratings) / max(len(ratings), 1)

    def estimate_biases(groups, other_biases):
        residuals = {
            key: [rating - mean - other_biases[other] for other, rating in rows]
            for key, rows in groups.items()
        }
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    reviewer_biases = Counter()
    for _ in range(10):
        book_biases = estimate_biases(by_book, reviewer_biases)
        reviewer_biases = estimate_biases(by_reviewer, book_biases)
    expected = [
        {
            "asin": asin,
            "n_ratings": len(rows),
            "mean_rating": sum(rating for _, rating in rows) / len(rows),
            "fair_rating": mean + book_biases[asin],
        }
        for asin, rows in by_book.items()
    ]
    assert_same_rows(readers.debiased_book_ratings(spark, data_dir), expected)


def test_communities_are_consistent_and_have_higher_modularity_than_genres(
    spark, data_dir
):
    adjacency = _load_edges(data_dir, ["also_bought"], both_ways=True)
    result = related.related_communities(spark, data_dir)
    labels = dict(collect_tuples(result, "asin", "community_asin"))
    members = {
        label: [asin for asin in labels if labels[asin] == label]
        for label in set(labels.values())
    }
    expected = [
        {
            "asin": asin,
            "n_neighbours": len(adjacency[asin]),
            "community_asin": min(members[labels[asin]]) if adjacency[asin] else asin,
            "community_size": len(members[labels[asin]]) if adjacency[asin] else 1,
        }
        for asin in adjacency
    ]
    assert_same_rows(result, expected)
    if any(adjacency.values()):
        assert _modularity(adjacency, labels) > _modularity(
            adjacency, main_genres(data_dir)
        )


@pytest.mark.parametrize("size", [2, 6])
def test_disjoint_cliques_form_separate_communities(spark, size):
    nodes = range(3 * size)
    edges = [(a, b) for a in nodes for b in nodes if a != b and a // size == b // size]
    labels = find_communities(
        spark.range(3 * size).toDF("node"),
        create_df(spark, "source bigint, target bigint", edges),
    )
    assert all(
        row["smallest"] == row["node"] // size * size
        for row in collect_dicts(graph.canonicalize_labels(labels))
    )
