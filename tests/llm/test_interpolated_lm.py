"""Tests that scores match a pure-Python reference model and interpolation weights maximise held-out likelihood."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.llm import interpolated_lm, ngram_counts, queries, queries_sql
from shelflens.llm.interpolated_lm import MAGNITUDES
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    edge_case_texts,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import collect_dicts, collect_tuples


def _extract_ngrams(text, order):
    tokens = (order - 1) * [None] + split_words(text, lower=True) + [""]
    return [
        [tuple(tokens[pos - n : pos + 1]) for n in range(order)]
        for pos in range(order - 1, len(tokens))
    ]


def _build_estimator(train_texts, order, vocab_size):
    gram_counts = Counter(
        gram
        for text in train_texts
        for token_grams in _extract_ngrams(text, order)
        for gram in token_grams
    )
    context_counts = Counter()
    for gram, count in gram_counts.items():
        context_counts[gram[:-1]] += count

    def estimate(token_grams):
        supported_grams = [gram for gram in token_grams if context_counts[gram[:-1]]]
        bucket = (
            len(supported_grams) * MAGNITUDES
            + context_counts[supported_grams[-1][:-1]].bit_length()
        )
        return bucket, [
            1 / (vocab_size + 1),
            *(
                gram_counts[gram] / context_counts[gram[:-1]]
                for gram in supported_grams
            ),
        ]

    return estimate


def _vocabulary_size(texts):
    return len({word for text in texts for word in split_words(text, lower=True)}) + 1


def _generate_markov_texts():
    """Generate texts from a noisy second-order Markov chain."""
    rng, texts = Random(0), []
    for _ in range(60):
        tokens = [rng.randrange(12), rng.randrange(12)]
        for _ in range(50):
            tokens.append(
                (tokens[-2] + 5 * tokens[-1]) % 12
                if rng.random() < 0.7
                else rng.randrange(40)
            )
        texts.append(" ".join(map(str, tokens)))
    return texts


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model_across_blocks_and_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 500)
    monkeypatch.setattr(ngram_counts, "SHARD_TOKENS", 1000)
    texts = edge_case_texts() + list(enumerate(_generate_markov_texts(), 100))
    corpus = ngram_counts.count_ngrams(
        documents(spark, texts), F.col("doc_id") % 4 != 0, order
    )
    weights = interpolated_lm.fit_interpolation_weights(corpus)
    assert weights.sum(axis=1) == pytest.approx(1)

    train_texts = [text for doc_id, text in texts if doc_id is not None and doc_id % 4]
    estimate = _build_estimator(train_texts, order, _vocabulary_size(train_texts))
    expected = []
    for doc_id, text in texts:
        token_probs = [
            weights[bucket, : len(ngram_probs)] @ ngram_probs
            for bucket, ngram_probs in map(estimate, _extract_ngrams(text, order))
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "n_tokens": len(token_probs),
                "score": sum(map(math.log10, token_probs)),
            }
        )
    assert_same_rows(
        interpolated_lm.score_corpus(corpus, weights).select(
            "doc_id", "n_tokens", "score"
        ),
        expected,
    )


def test_weights_match_likelihood_of_leave_one_document_out_fit(spark):
    texts = _generate_markov_texts()
    probs_by_bucket = defaultdict(list)
    for i, text in enumerate(texts):
        for bucket, ngram_probs in map(
            _build_estimator(texts[:i] + texts[i + 1 :], 3, _vocabulary_size(texts)),
            _extract_ngrams(text, 3),
        ):
            probs_by_bucket[bucket].append(ngram_probs)
    corpus = ngram_counts.count_ngrams(
        documents(spark, list(enumerate(texts))), F.lit(True), 3
    )
    weights = interpolated_lm.fit_interpolation_weights(corpus)
    for bucket, ngram_probs in probs_by_bucket.items():
        estimates = np.array(ngram_probs).T
        reference_weights = interpolated_lm.fit_mixture_weights(
            estimates, np.ones(len(ngram_probs))
        )
        fitted_weights = weights[bucket, : len(reference_weights)]
        assert np.log(fitted_weights @ estimates).mean() == pytest.approx(
            np.log(reference_weights @ estimates).mean(), abs=0.01
        )
    rare_context_weights = weights[3 * MAGNITUDES + 1]
    common_context_weights = weights[3 * MAGNITUDES + 4]
    assert (
        common_context_weights[3] > rare_context_weights[3]
        and common_context_weights[3] > 0.6
    )


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.9, 0.1], [0.1, 0.9]])
    counts = 1e6 * np.array([0.25, 0.75]) @ estimates
    assert interpolated_lm.fit_mixture_weights(estimates, counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = interpolated_lm.score_documents(
        documents(spark, [(1, "a b")]), F.lit(None).cast("boolean")
    )
    assert collect_tuples(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_unigram_baseline_matches_reference_sql(spark, corpus_dir):
    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_columns_match_sql(scores_df, queries_sql.UNIGRAM_SCORES_SQL, corpus_dir)
    held_out = collect_dicts(scores_df.filter("held_out"))
    assert (
        len(held_out) < 100
        or sum(row["score"] - row["base_score"] for row in held_out) > 0
    )
