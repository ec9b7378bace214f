"""Toxicity scoring based on the density of weighted lexicon hits.

The lexicon is seeded with a short list of insults and extended with terms, in any language, learned from labelled
texts. Scoring takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.hashing import bucket, hash_to_uniform
from shelflens.llm.batches import measure_texts, slice_text_batches
from shelflens.llm.lexicon import LexiconMatcher, normalize_and_tokenize
from shelflens.llm.tables import to_utf8_bytes
from shelflens.workspace import (
    WIDE_ROW_PARQUET_OPTIONS,
    materialize,
    materialize_and_observe,
    temporary_scratch,
)

# Common English insults, weighted from 0 to 1. A higher weight means the term is less often benign.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.7,
    "dumbass*": 1.0,
    "go to hell": 0.8,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser": 0.5,
    "moron*": 0.8,
    "scum*": 0.7,
    "shut up": 0.5,
    "stupid": 0.5,
}
# Benign phrases containing words that are abusive on their own.
EXCEPTIONS = (
    "bastard sword",
    "clown fish",
    "idiot light",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash can",
)

# The lexicon is shipped to every task. Above this size, fitting fails rather than dropping terms.
MAX_LEXICON_BYTES = 16 * 1024 * 1024

_CALIBRATION_FOLDS = 5
_STANDARD_ERRORS = 2.5
_LABEL_NOISE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and its scoring parameters.

    A text's density is its total hit weight divided by the sum of its word count and ``extra_words``, a smoothing
    term that keeps one hit from dominating a short text. A density of ``half_density`` scores 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    half_density: float = 0.003
    extra_words: int = 50


def _density_to_score(half_density: Column | float) -> Column:
    odds = F.pow(F.col("density") / half_density, 2)
    return odds / (1 + odds)


def _compute_hit_densities(df: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = dict(model.weights)
    exceptions = model.exceptions

    def make_scorer():
        matcher = LexiconMatcher(weights, exceptions)
        return lambda texts: zip(*map(matcher.weigh, texts))

    hit_stats = measure_texts(
        df, make_scorer, "n_words bigint, n_hits bigint, weight double"
    )
    return hit_stats.withColumn(
        "density", F.col("weight") / (F.col("n_words") + max(model.extra_words, 1))
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, grouped by label and calibration split."""
    for batch in slice_text_batches(batches):
        counts: dict[tuple[bool, bool], Counter] = {}
        for text, *group_key in zip(
            *(batch[name].to_pylist() for name in ("text", "toxic", "calibrates"))
        ):
            counts.setdefault(tuple(group_key), Counter()).update(
                set(normalize_and_tokenize(text))
            )
        for (is_toxic, is_calibration), doc_freqs in counts.items():
            columns = [
                pa.array(list(doc_freqs), pa.string()),
                pa.array(list(doc_freqs.values()), pa.int64()),
            ]
            key_columns = [
                pa.repeat(is_toxic, len(doc_freqs)),
                pa.repeat(is_calibration, len(doc_freqs)),
            ]
            yield pa.record_batch(
                columns + key_columns, ["term", "n_texts", "toxic", "calibrates"]
            )


def _compute_term_weights(
    counts: DataFrame, base_rate: float, min_weight: float
) -> dict[str, float]:
    """Weight each term by how far the Wilson lower bound of its toxicity rate exceeds the base rate."""
    n_toxic = F.col("n_toxic")
    n_texts = F.col("n_texts")
    z = _STANDARD_ERRORS
    margin = z * F.sqrt(n_toxic * F.try_divide(n_texts - n_toxic, n_texts) + z**2 / 4)
    weight = ((n_toxic + z**2 / 2 - margin) / (n_texts + z**2) - base_rate) / (
        1 - base_rate
    )
    term_weights = counts.select("term", weight.alias("weight")).filter(
        F.col("weight") >= min_weight
    )
    term_weights, n_bytes = materialize_and_observe(
        term_weights, F.sum(F.octet_length("term"))
    )
    if (n_bytes or 0) > MAX_LEXICON_BYTES:
        raise ValueError(f"The learned words take {n_bytes} bytes; raise min_weight")
    return dict(sorted(term_weights.collect()))


def _calibrate(examples: DataFrame, model: ToxicityModel) -> float:
    """Grid-search ``half_density`` to maximize the label likelihood, regularized towards the model's current value."""
    log2_scale = F.col("step") / 4
    p_toxic = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * _density_to_score(
        model.half_density * F.pow(2.0, log2_scale)
    )
    log_likelihood = F.sum(
        F.log(F.when(F.col("toxic"), p_toxic).otherwise(1 - p_toxic))
    )
    grid = _compute_hit_densities(examples, model).withColumn(
        "step", F.explode(F.sequence(F.lit(-16), F.lit(16)))
    )
    scores = grid.groupBy("step").agg(
        (log_likelihood - log2_scale * log2_scale).alias("fit")
    )
    best = scores.orderBy(F.desc("fit"), "step").first()
    return model.half_density * 2 ** (best["step"] / 4) if best else model.half_density


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 200_000,
    min_weight: float = 0.25,
) -> ToxicityModel:
    """Extend the lexicon of ``base_model`` using the texts labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Trains on a hash-based sample of up to ``max_examples`` labelled ids, deduplicated by text. Every term with a
    weight of at least ``min_weight`` is added to the lexicon. ``half_density`` is calibrated on a held-out fifth of
    the texts, using a lexicon learned from the rest.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Returns ``base_model`` unless both
    classes are present. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    # Downsample first so that the single task applying the exact limit doesn't process every label.
    downsampled = valid_labels.filter(
        hash_to_uniform("doc_id") * valid_labels.count() < 2 * max_examples
    )
    sample = downsampled.orderBy(hash_to_uniform("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", to_utf8_bytes()).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with temporary_scratch(docs.sparkSession):
        examples = materialize(
            deduplicated.withColumn(
                "calibrates", bucket(_CALIBRATION_FOLDS, "text") == 0
            ),
            WIDE_ROW_PARQUET_OPTIONS,
        )
        base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return base_model
        is_toxic = F.col("toxic")
        is_train = ~F.col("calibrates")
        conditions = {
            "n_toxic": is_toxic,
            "n_texts": F.lit(True),
            "fit_toxic": is_toxic & is_train,
            "fit_texts": is_train,
        }
        terms = examples.mapInArrow(
            _count_terms,
            "term string, n_texts bigint, toxic boolean, calibrates boolean",
        )
        sums = [
            F.sum(F.col("n_texts") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        ]
        counts = materialize(
            terms.groupBy("term").agg(*sums).filter(F.col("n_toxic") > 0)
        )

        def extend_model(*count_columns: str) -> ToxicityModel:
            term_counts = counts.select("term", *count_columns).toDF(
                "term", "n_toxic", "n_texts"
            )
            return replace(
                base_model,
                weights={
                    **base_model.weights,
                    **_compute_term_weights(term_counts, base_rate, min_weight),
                },
            )

        half_density = _calibrate(
            examples.filter(~is_train), extend_model("fit_toxic", "fit_texts")
        )
        return replace(extend_model("n_toxic", "n_texts"), half_density=half_density)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row's full ``text`` from 0 to 1, returning ``(doc_id, score, n_words, n_hits)``.

    A text with no hits, such as a null or empty one, scores 0. Every row is scored, including those with null or
    duplicate ids. Other columns are ignored.
    """
    densities = _compute_hit_densities(docs.select("doc_id", "text"), model)
    return densities.select(
        "doc_id",
        _density_to_score(model.half_density).alias("score"),
        "n_words",
        "n_hits",
    )
