"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform estimate and the maximum-likelihood estimates of every order whose
context was seen. Mixture weights are bucketed by the longest seen context and the binary magnitude of its count.
They are fitted by expectation-maximization with leave-one-out estimates: each training document's own counts are
subtracted from the totals before its token probabilities are estimated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.ngram_counts import (
    TokenBlock,
    NgramCounts,
    CountedCorpus,
    count_ngrams,
    distinct,
)
from shelflens.workspace import materialize_and_clean_up, materialize

MAX_ORDER = 5
MAGNITUDES = 64

_PSEUDO_COUNT = 0.5  # Keeps all weights, and therefore all probabilities, positive
_TOLERANCE = 1e-6


def _binary_magnitude(values: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(x)) + 1`` for positive values, read from their floating-point exponent bits."""
    return (np.ascontiguousarray(values, np.float64).view(np.int64) >> 52) - 1022


def _estimate_token_probabilities(
    block: TokenBlock,
    counts: list[np.ndarray],
    n_documents: int,
    n_tokens: int | np.ndarray,
    n_types: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and a matrix of estimates, with one row for the uniform model and one per order."""
    context_counts = [
        np.broadcast_to(n_tokens, counts[0].shape),
        *(block.previous(c, n_documents) for c in counts[:-1]),
    ]
    buckets = np.zeros(len(block.tokens), np.int64)
    estimates = np.zeros((len(counts) + 1, len(block.tokens)))
    estimates[0] = 1 / (n_types + 1)
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.divide(count, np.maximum(context_count, 1), out=estimates[order])
        np.maximum(
            buckets,
            (order * MAGNITUDES + _binary_magnitude(context_count))
            * (context_count > 0),
            out=buckets,
        )
    return buckets, estimates


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one weight per row of ``estimates`` by expectation-maximization, with ``counts`` as column frequencies."""
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = (
            weights * (estimates @ (counts / (weights @ estimates))) + _PSEUDO_COUNT
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights


def fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit each bucket's weights (uniform model first, then ascending orders) on all training tokens.

    Tokens whose estimates have the same binary magnitudes are aggregated into one cell with their mean estimates,
    so the problem size per bucket is bounded by the order rather than the corpus size. An empty bucket uses the
    weights of the nearest fitted bucket of the same order, falling back to equal weights.
    """
    n_documents = corpus.n_documents
    n_tokens = corpus.n_tokens
    n_types = corpus.n_types
    sum_columns = [f"sum_{order}" for order in range(corpus.order + 1)]

    def aggregate_held_out_cells(
        block: TokenBlock, ngram_counts: list[NgramCounts]
    ) -> pa.Table:
        doc_index = block.per_token(np.arange(len(block.lengths)))
        is_train = block.per_token(block.trains)
        leave_one_out_counts = []
        for index, total in ngram_counts:
            # Only n-grams that occur more than once can have a nonzero count once their document is held out.
            repeated_positions = np.flatnonzero(is_train & (total > 1))
            doc_ngram_index = distinct(
                doc_index[repeated_positions] * len(index) + index[repeated_positions]
            )[1]
            leave_one_out_counts.append(np.zeros_like(total))
            leave_one_out_counts[-1][repeated_positions] = (
                total[repeated_positions]
                - np.bincount(doc_ngram_index)[doc_ngram_index]
            )
        n_other_tokens = n_tokens - block.per_token(block.lengths)
        cells, estimates = _estimate_token_probabilities(
            block, leave_one_out_counts, n_documents - 1, n_other_tokens, n_types
        )
        for estimate in estimates:
            cells = cells * MAGNITUDES + (2 - _binary_magnitude(estimate)) * (
                estimate > 0
            )
        cells, index = distinct(cells[is_train])
        sizes = np.bincount(index)
        totals = {
            name: np.bincount(index, row[is_train]).astype(float)
            for name, row in zip(sum_columns, estimates)
        }
        return pa.table(
            {
                "bucket": cells // MAGNITUDES ** len(sum_columns),
                "cell": cells,
                "size": sizes,
                **totals,
            }
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        sizes = cells["size"].to_numpy()
        means = np.array(
            [
                cells[name].to_numpy() / sizes
                for name in sum_columns[: bucket // MAGNITUDES + 1]
            ]
        )
        return pa.table(
            {"bucket": [bucket], "weights": [fit_mixture_weights(means, sizes)]}
        )

    schema = ", ".join(
        [
            "bucket bigint, cell bigint, size bigint",
            *(f"{name} double" for name in sum_columns),
        ]
    )
    cells = corpus.map_blocks(aggregate_held_out_cells, schema).groupBy(
        "bucket", "cell"
    )
    cell_totals = cells.agg(
        *[F.sum(name).alias(name) for name in ["size", *sum_columns]]
    )
    fitted = cell_totals.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket bigint, weights array<double>"
    )
    weights_by_bucket = dict(materialize(fitted).collect())

    weights = np.zeros((len(sum_columns) * MAGNITUDES, len(sum_columns)))
    for bucket in range(len(weights)):
        order = bucket // MAGNITUDES
        neighbors = [
            (abs(other - bucket), other)
            for other in weights_by_bucket
            if other // MAGNITUDES == order
        ]
        weights[bucket, : order + 1] = (
            weights_by_bucket[min(neighbors)[1]] if neighbors else 1 / (order + 1)
        )
    return weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score the corpus with the given weights. See :func:`score_documents` for the output columns."""
    n_documents = corpus.n_documents
    n_tokens = corpus.n_tokens
    n_types = corpus.n_types

    def score_block(block: TokenBlock, ngram_counts: list[NgramCounts]) -> pa.Table:
        counts = [total for _, total in ngram_counts]
        buckets, estimates = _estimate_token_probabilities(
            block, counts, n_documents, n_tokens, n_types
        )
        interpolated_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * (n_types + 1))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.trains,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), n_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
            }
        )

    base_schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    scores = corpus.map_blocks(
        score_block, f"{base_schema}, base_score double, score double"
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def score_documents(docs: DataFrame, trains: Column, order: int = 3) -> DataFrame:
    """Train a model on the rows where ``trains`` is true, then score the full ``text`` of every row.

    Returns ``doc_id``, ``held_out`` (not a training row), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing), ``score``
    (log10 probability under the trained model) and ``perplexity``. Out-of-vocabulary words share one extra type.

    A null or empty text contains only the end token. Every row is counted and scored, even with a null or duplicate
    id. A null ``trains`` is treated as false. Without training rows, both scores are 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")

    def fit_and_score() -> DataFrame:
        corpus = count_ngrams(docs, trains, order)
        return score_corpus(corpus, fit_interpolation_weights(corpus))

    return materialize_and_clean_up(docs.sparkSession, fit_and_score)
