"""Tests that quality signals match their definitions and the label model estimates rule accuracies without labels."""

import pytest
from pyspark.sql import functions as F

from shelflens.functions.hashing import hash_to_uniform
from shelflens.llm import quality, queries, queries_sql
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support.tables import load_rows, collect_dicts, collect_tuples


def test_label_model_recovers_accuracies_from_votes(spark):
    accuracies = {"sharp": 0.95, "fair": 0.8, "also_fair": 0.8, "weak": 0.6}
    is_good = hash_to_uniform("id") < 0.7

    def make_noisy_rule(name):
        has_vote = hash_to_uniform("id", F.lit(name)) < 0.6
        is_correct = hash_to_uniform(F.lit(name), "id") < accuracies[name]
        return quality.make_voting_rule(
            good=has_vote & (is_good == is_correct),
            bad=has_vote & (is_good != is_correct),
        )

    model = quality.fit_label_model(
        spark.range(100_000), {name: make_noisy_rule(name) for name in accuracies}
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)


def test_single_failed_rule_does_not_reject_document(spark):
    texts = [(n, generate_text(n, 100)) for n in range(40)] + [
        (40, "Tari moke sula nevi tala. Rimo kesu lane vita kela.")
    ]
    texts += [
        (41, generate_text(41, 100).upper().replace(" ", "!! ")),
        (42, generate_text(42, 100).replace(" ", "### ")),
    ]
    scores_df = quality.score_quality(documents(spark, texts))
    assert collect_tuples(
        scores_df.filter(quality.default_rules()["length"] == quality.BAD), "doc_id"
    ) == [(40,)]
    assert collect_tuples(scores_df.filter("NOT is_good"), "doc_id") == [(41,), (42,)]


def test_handles_edge_case_rows(spark):
    rows = collect_dicts(quality.score_quality(documents(spark, edge_case_texts())))
    assert len(rows) == len(edge_case_texts()) and all(
        0 <= row["probability"] <= 1 for row in rows
    )
    for row in rows:
        if row["doc_id"] in (1, 2, 3):
            assert not row["is_good"] and not any(row[name] for name in quality.SIGNALS)


def test_counts_overlapping_repeats_and_duplicate_lines(spark):
    texts = [
        (1, "a a a a a a b"),
        (2, "x y\n \nx y\n \nx y \nX y"),
        (3, "1 2 3 4 5 - 1 2 3 4 5"),
    ]
    signals_df = quality.compute_text_signals(documents(spark, texts))
    assert collect_tuples(signals_df, "doc_id", "n_repeat_words", "n_dup_lines") == [
        (1, 6, 0),
        (2, 0, 1),
        (3, 10, 0),
    ]


def test_counts_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    assert_columns_match_sql(verdicts_df, queries_sql.TEXT_COUNTS_SQL, corpus_dir)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_verdicts_agree_with_unseen_labels(spark, sample_dir):
    predictions = dict(
        collect_tuples(queries.quality_verdicts(spark, sample_dir), "doc_id", "kept")
    )
    labels = load_rows(sample_dir, "labels")
    assert sum(
        predictions[row["doc_id"]] == bool(row["quality"]) for row in labels
    ) >= 0.97 * len(labels)
