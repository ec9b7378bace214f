"""Texts as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflens.llm.batches import (
    from_blobs,
    concat_ranges,
    slice_text_batches,
    to_blobs,
)

ID_TYPE = np.dtype("<u4")

# An encoder remembers the words that it met first, and so the common ones, up to this size.
WORD_CACHE_BYTES = 32 * 1024 * 1024

_WORD_BATCH_SIZE = 256
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f" It's  One\tTWO,\n\nthree{_PUNCTUATION} Été. \r\n 45 "


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode the distinct words of some texts, and put each text's ids together from theirs."""
    words = pc.ascii_split_whitespace(texts)
    offsets = words.offsets
    words = words.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, encode_words(words.dictionary).take(words.indices)
        ),
        b"",
    )


class Encoder:
    """Encodes texts exactly as a tokenizer does.

    A tokenizer that marks word ends, ignores case and white space, and parts words from punctuation, gets to see
    each distinct word only once. Any other gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.known = pa.table(
            {"run": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = bool(suffix) and _encode_by_word(
            probe, self._encode_words
        ).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as little-endian unsigned 32-bit numbers in one binary value."""
        return (
            _encode_by_word(texts, self._encode_words)
            if self.by_word
            else self._encode_each(texts)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that differ only in case or in the punctuation after them share the work for their letters."""
        is_plain = pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION))
        parted = pc.replace_substring_regex(
            pc.ascii_lower(words), f"[{_PUNCTUATION}]+", r" \0"
        )
        return _encode_by_word(pc.if_else(is_plain, parted, words), self._encode_parts)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        seen = self.known.filter(pc.is_in(self.known["run"], parts))
        new = parts.filter(pc.invert(pc.is_in(parts, seen["run"])))
        letters = new.filter(pc.utf8_is_alpha(new))
        others = new.filter(pc.invert(pc.utf8_is_alpha(new)))
        ids = pa.concat_arrays(
            [*self._encode_letters(letters), self._encode_each(others)]
        )
        learned = pa.table(
            {"run": pa.concat_arrays([letters, others]).cast(pa.string()), "ids": ids}
        )
        if self.known.nbytes < WORD_CACHE_BYTES:
            self.known = pa.concat_tables([self.known, learned])
        needed = pa.concat_tables([seen, learned])
        return needed["ids"].combine_chunks().take(pc.index_in(parts, needed["run"]))

    def _encode_letters(self, runs: pa.Array) -> Iterator[pa.Array]:
        """Runs of letters are encoded many at a time, and told apart by the word end that each has exactly one of."""
        for some in (
            runs.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(runs), _WORD_BATCH_SIZE)
        ):
            ids = self._ids(" ".join(some.to_numpy(zero_copy_only=False)))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            yield (
                to_blobs(ids, np.append(0, ends))
                if len(ends) == len(some)
                else self._encode_each(some)
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and cut the ids into full windows and one shorter rest.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens`` and ``ids``, as
    little-endian unsigned 32-bit numbers. The tokenizer's file is read here and sent to the executors.

    A null or empty text is just ``end_id``. Every row is encoded, whether or not its id is null or repeated. Other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps a broadcast value from task to task, and so the words that its encoder knows.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["definition"])
        encoder = shared.value["encoder"]
        for batch in slice_text_batches(batches):
            ended = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), ID_TYPE.type(end_id).tobytes(), b""
            )
            ids, bounds = from_blobs(ended, ID_TYPE)
            sizes = np.diff(bounds)
            n_pieces = -(-sizes // window)
            owners = np.repeat(np.arange(len(sizes)), n_pieces)
            starts = concat_ranges(np.zeros_like(sizes), n_pieces) * window
            lengths = np.minimum(sizes[owners] - starts, window)
            pieces = to_blobs(ids, np.append(0, np.cumsum(lengths)))
            yield pa.record_batch(
                [batch["doc_id"].take(owners), starts, lengths, sizes[owners], pieces],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
