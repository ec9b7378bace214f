"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Each phrase costs the
bits needed to encode a position in that reference, which makes references of different lengths comparable. The
language with the lowest total cost is predicted. Prediction is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import measure_texts
from shelflens.llm.suffix_automaton import Parser, build_parser, count_phrases
from shelflens.workspace import materialize

UNDETERMINED = "und"

# Fitting fails above these limits rather than dropping a language or broadcasting an arbitrarily large model.
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 1024**3

_PASSAGE_PATTERN = r"(?s).{1,256}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Parallel lists of language names, parsers and per-phrase bit costs, in tie-breaking order."""

    languages: list[str]
    parsers: list[Parser]
    phrase_bits: list[float]


def normalize_letters(text: bytes) -> bytes:
    """Lowercase the text, collapse each run of ASCII non-letters to a space, and pad both ends to one space."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_LETTERS_ONLY_TABLE)
        .split()
    )
    return b" ".join([b"", *words, b""])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_languages(
    labelled: DataFrame, sample_size: int = 512, reference_bytes: int = 32_000
) -> LanguageModel:
    """Build an automaton for each ``lang`` from a bounded sample of its ``text``.

    The sample contains up to ``sample_size`` passages from anywhere in up to as many distinct texts, and is
    truncated to ``reference_bytes``. Each hash bucket keeps the text with the lowest hash, so the sample is
    independent of ids, duplicates and row order.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model is empty.
    """
    valid_docs = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    texts = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    bucket = F.pmod("draw", F.lit(sample_size)).alias("slot")
    sampled_hashes = materialize(
        texts.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    )
    n_languages = sampled_hashes.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, but a model holds at most {MAX_LANGUAGES} languages"
        )
    passages = (
        texts.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        .select(
            "lang", F.col("passage").cast("binary"), F.xxhash64("passage").alias("draw")
        )
    )
    passages_by_language = defaultdict(list)
    for language, _, passage in sorted(
        passages.groupBy("lang", bucket).agg(F.min_by("passage", "draw")).collect()
    ):
        passages_by_language[language].append(passage)

    model = LanguageModel(list(passages_by_language), [], [])
    for language_passages in passages_by_language.values():
        reference = normalize_letters(b" ".join(language_passages))[:reference_bytes]
        model.parsers.append(build_parser(reference))
        model.phrase_bits.append(
            float(np.log2(len(reference) + 256))
        )  # Encodes a position or a literal byte
        if sum(table.nbytes for _, table in model.parsers) > MAX_MODEL_BYTES:
            raise ValueError(
                f"The automata of {n_languages} languages are too large; lower reference_bytes"
            )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the language predicted from its full ``text``.

    - ``lang_pred``: the language with the lowest normalized phrase count, with ties broken alphabetically.
    - ``score``: that language's probability, derived from the differences in bit cost.
    - ``match_length``: the mean length in bytes of its longest matches; close to 1 for an unknown script.

    If the text is null or has no letters, or the model is empty, the prediction is ``und`` and both metrics are 0.
    Every row gets a prediction, even with a null or duplicate id. Other columns are ignored.
    """
    parsers = docs.sparkSession.sparkContext.broadcast(model.parsers)
    languages = np.array(model.languages, object)
    phrase_bits = np.array(model.phrase_bits)

    def predict(texts: list[bytes]):
        if not len(languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        normalized = [normalize_letters(text) for text in texts]
        phrase_counts = count_phrases(normalized, parsers.value)
        bits = phrase_counts * phrase_bits
        best_index = bits.argmin(axis=1)
        probability = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        match_length = (
            np.array([len(text) for text in normalized])
            / phrase_counts[np.arange(len(texts)), best_index]
        )
        return languages[best_index], probability, match_length

    # Leave the text itself out of the passthrough struct so it is serialized to Python only once when kept.
    passthrough = F.struct(
        F.col("text").isNotNull().alias("text"),
        *[name for name in keep if name != "text"],
    )
    inputs = docs.select(
        passthrough.alias("others"), _has_letter().alias("has_letter"), "text"
    )
    schema = "lang_pred string, score double, match_length double"
    text = F.when(F.col("others.text"), F.col("text").cast("string"))
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "match_length": 0.0}
    return measure_texts(
        inputs, lambda: predict, schema, keep_text="text" in keep
    ).select(
        *[
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in keep
        ],
        *[
            F.when(F.col("has_letter"), F.col(name)).otherwise(default).alias(name)
            for name, default in defaults.items()
        ],
    )
