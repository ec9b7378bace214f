"""Tests that the lexicon matches obfuscated terms, skips benign uses and learns from labels. Insults are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm import queries, toxicity
from shelflens.llm.lexicon import LexiconMatcher, normalize_and_tokenize
from tests.llm.corpus import documents, edge_case_texts, generate_text, write_corpus
from tests.support.tables import create_df, load_rows, collect_dicts, collect_tuples


@pytest.mark.parametrize(
    ("text", "n_hits"),
    [
        ("You IDIOT!! idiots, $cum, 1d10t, l0s3r, m0r0n$$$", 6),
        (
            "\u0456di\u043et \uff4d\uff4f\uff52\uff4f\uff4e lo\u200bser \u201cstupid\u201d",
            4,
        ),
        ("go  to\nhell", 1),
        ("an oxymoron, a closer look", 0),
        ("idiot-proof soap scum remover, you idiot", 1),
    ],
)
def test_counts_lexicon_matches(text, n_hits):
    assert (
        LexiconMatcher(toxicity.INSULTS, toxicity.EXCEPTIONS).weigh(text.encode())[1]
        == n_hits
    )


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_and_tokenize(b"455 a55 $5") == [b"455", b"ass", b"5"]


@settings(deadline=None, database=None, derandomize=True)
@given(words=st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"])))
def test_automaton_matches_naive_search(words):
    weights = {"a": 1.0, "ab*": 2.0, "abc": 4.0, "b c": 8.0}
    expected = 0
    for i in range(len(words)):
        suffix = " ".join(words[i:]) + " "
        if words[max(i - 1, 0) : i + 1] != ["c", "a"]:
            expected += max(
                [
                    0,
                    *(
                        w
                        for term, w in weights.items()
                        if re.match(term.replace("*", r"\w*") + " ", suffix)
                    ),
                ]
            )
    assert (
        LexiconMatcher(weights, ["c a"]).weigh(" ".join(words).encode())[2] == expected
    )


def test_score_reflects_match_density_over_full_text(spark):
    texts = [
        (1, "idiot"),
        (2, generate_text(1, 20_000) + " idiot"),
        (3, generate_text(1, 20_000) + 400 * " idiot"),
    ]
    scores = dict(
        collect_tuples(
            toxicity.score_toxicity(documents(spark, texts)), "doc_id", "score"
        )
    )
    assert scores[2] < 0.01 and min(scores[1], scores[3]) > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        (n, generate_text(n, 60) + (" grobnik" if n % 5 == 0 else ""))
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in texts] + [
        (None, 1),
        (1, 1),
        (2, None),
        (7, 0),
        (7, 0),
        (100, 0),
        (9, 5),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, texts + edge_case_texts()),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    scores_df = toxicity.score_toxicity(
        documents(spark, [*edge_case_texts(), (0, generate_text(0, 50) + " GR0BNIK")]),
        model,
    )
    assert scores_df.count() == len(edge_case_texts()) + 1
    assert (
        collect_tuples(scores_df.filter("score > 0"), "doc_id")
        == collect_tuples(scores_df.filter("score > 0.5"), "doc_id")
        == [(0,)]
    )


def test_fit_without_labels_returns_initial_model(spark):
    empty_model = toxicity.ToxicityModel({}, ())
    docs_df = documents(spark, [(1, "idiot")])
    assert (
        toxicity.fit_toxicity(
            docs_df, create_df(spark, "doc_id long, toxic int", []), empty_model
        )
        == empty_model
    )
    assert collect_tuples(toxicity.score_toxicity(docs_df, empty_model)) == [
        (1, 0.0, 1, 0)
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    labels = load_rows(sample_dir, "labels")
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in collect_dicts(scores_df)
        if row["held_out"]
    }
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predictions
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.7

    flipped_labels = [
        {**row, "toxic": 1 - row["toxic"]} if row["doc_id"] in predictions else row
        for row in labels
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=load_rows(sample_dir, "documents"), labels=flipped_labels
    )
    assert collect_tuples(
        queries.toxicity_scores(spark, flipped_dir)
    ) == collect_tuples(scores_df)
