"""Quality filtering by weak supervision (Ratner et al., 2016).

Each rule is a labeling function that votes good, votes bad, or abstains. Expectation-maximisation estimates each
rule's accuracy from the agreement between rules, without labeled data. Documents are filtered on their posterior
probability of being good, so one low-accuracy rule can't override several high-accuracy ones.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import measure_texts
from shelflens.workspace import materialize

GOOD, BAD, ABSTAIN = 1, -1, 0
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Fitting collects one row per vote pattern to the driver, so this caps the result at 3 ** MAX_RULES rows.
MAX_RULES = 12

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_stops",
    "top_word_count",
)

# Smoothing prior for each rule: its initial accuracy, and the weight of that accuracy as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_TOLERANCE = 1e-8

_BYTE_CLASSES = (
    SYMBOLS,
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b".?",
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)
_WORD_CHAR_START_MASK = np.array(
    [not (bytes([byte]).isspace() or 0x80 <= byte < 0xC0) for byte in range(256)],
    np.int64,
)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    repeat_starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return int(np.minimum(np.diff(repeat_starts), REPEAT_WORDS).sum()) + REPEAT_WORDS


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_symbols, *class_counts = (_BYTE_CLASS_MASKS @ byte_counts).tolist()
    base_signals = (
        len(words),
        int(_WORD_CHAR_START_MASK @ byte_counts),
        n_symbols,
        len(lines) - len(set(lines)),
    )
    return (
        *base_signals,
        _count_repeated_words(words),
        len(lines),
        *class_counts,
        max(Counter(words).values(), default=0),
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :data:`SIGNALS` computed over each full ``text``, all 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    repeated 5-gram. The capital, digit, punctuation and sentence terminator counts include ASCII characters only.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return measure_texts(
        docs.select("doc_id", "text"),
        lambda: lambda texts: zip(*map(_compute_signals, texts)),
        schema,
    )


def make_voting_rule(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a rule that votes ``BAD`` if ``bad`` is true, else ``GOOD`` if ``good`` is true, else ``ABSTAIN``."""
    always_false = F.lit(False)
    return (
        F.when(always_false if bad is None else bad, BAD)
        .when(always_false if good is None else good, GOOD)
        .otherwise(ABSTAIN)
    )


def default_rules() -> dict[str, Column]:
    """Return rules over the :data:`SIGNALS` that need no word lists, so they suit any space-delimited language."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(numerator, denominator)

    punctuation_ratio = ratio("n_punctuation", "word_chars")
    uppercase_ratio = ratio("n_capitals", "word_chars")
    repeat_ratio = ratio("n_repeat_words", "n_words")
    top_word_ratio = ratio("top_word_count", "n_words")
    symbol_ratio = ratio("n_symbols", "n_words")
    mean_word_length = ratio("word_chars", "n_words")
    is_long = F.col("n_words") >= 25
    # Prose-like signals are easy to fake, so positive votes also require low symbol, uppercase and repeat ratios.
    is_plain = (symbol_ratio <= 0.1) & (uppercase_ratio <= 0.4) & (repeat_ratio <= 0.2)
    return {
        "symbols": make_voting_rule(bad=symbol_ratio > 0.1),
        "punctuation": make_voting_rule(
            good=is_plain & (punctuation_ratio < 0.08), bad=punctuation_ratio > 0.12
        ),
        "shouting": make_voting_rule(bad=uppercase_ratio > 0.4),
        "digits": make_voting_rule(bad=ratio("n_digits", "word_chars") > 0.3),
        "repeated_lines": make_voting_rule(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": make_voting_rule(bad=repeat_ratio > 0.2),
        "vocabulary": make_voting_rule(
            good=is_plain & (top_word_ratio < 0.15),
            bad=is_long & (top_word_ratio > 0.25),
        ),
        "word_length": make_voting_rule(bad=~mean_word_length.between(3, 10)),
        "sentences": make_voting_rule(
            good=is_plain & ratio("n_words", "n_stops").between(3, 60)
        ),
        "length": make_voting_rule(bad=~is_long),
    }


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy when it doesn't abstain."""

    prior: float
    accuracies: dict[str, float]

    def probability(self, rules: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a document is good, which equals the prior if all rules abstain."""
        weighted_votes = (
            rules[name] * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.prior))))))


def _logit(probability):
    return np.log(probability / (1 - probability))


def fit_label_model(signals: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Estimate rule accuracies from all rows, using expectation-maximisation on vote pattern counts.

    Accuracies are clipped to a minimum of 0.5 to prevent label switching.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    pattern_counts = signals.groupBy(
        *[rule.alias(f"vote_{i}") for i, rule in enumerate(rules.values())]
    ).count()
    pattern_matrix = np.array(sorted(pattern_counts.collect()), float).reshape(
        -1, len(rules) + 1
    )
    votes = pattern_matrix[:, :-1]
    counts = pattern_matrix[:, -1]
    prior = 0.5
    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    while True:
        p_good = 1 / (1 + np.exp(-_logit(prior) - votes @ _logit(accuracies)))
        expected_correct = (counts * p_good) @ (votes == GOOD) + (
            counts * (1 - p_good)
        ) @ (votes == BAD)
        estimates = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != ABSTAIN) + _PRIOR_VOTES
        )
        previous_params = np.append(accuracies, prior)
        prior = (counts @ p_good + 1) / (counts.sum() + 2)
        accuracies = np.maximum(estimates, 0.5)
        if np.abs(np.append(accuracies, prior) - previous_params).max() < _TOLERANCE:
            return LabelModel(float(prior), dict(zip(rules, accuracies.tolist())))


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return :func:`compute_text_signals` with each row's ``probability`` of being good and an ``is_good`` flag.

    Build ``rules`` with :func:`make_voting_rule`. ``is_good`` requires a probability of at least ``threshold`` and
    at least one word, so null text never passes. Every row is used for fitting and is scored, including rows with
    null or duplicate ids. Other columns are ignored.
    """
    signals = materialize(compute_text_signals(docs))
    rules = rules or default_rules()
    scored = signals.withColumn(
        "probability", fit_label_model(signals, rules).probability(rules)
    )
    return scored.withColumn(
        "is_good", (F.col("probability") >= threshold) & (F.col("n_words") > 0)
    )
