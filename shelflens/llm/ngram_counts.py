"""Compute the training count of the n-gram ending at each corpus token, without shuffling one row per token.

Documents are tokenized once into blocks. Each block sends its distinct n-grams and their local counts to shards
partitioned by 64-bit n-gram hash. Each shard sums the counts and returns the totals in request order, so responses
need no keys. An n-gram is sent once per block regardless of its frequency. Nothing is pruned or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import from_blobs, slice_text_batches, to_blobs
from shelflens.llm.tables import to_utf8_bytes
from shelflens.workspace import WIDE_ROW_PARQUET_OPTIONS, materialize

BLOCK_BYTES = 4 * 1024 * 1024
SHARD_TOKENS = 1_000_000

_BOS_HASH = np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, words binary, tokens binary"


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit values in a deterministic order, and each input value's index among them.

    Sorting integers that pack a hash and a position is faster than the indirect sort used by ``np.unique``.
    """
    hashes = values.view(np.uint64) * _HASH_MULTIPLIER
    position_mask = np.uint64(2 ** len(values).bit_length() - 1)
    order = (
        np.sort(hashes & ~position_mask | np.arange(len(values), dtype=np.uint64))
        & position_mask
    ).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        order = order[np.argsort(hashes, kind="stable")]
        hashes = np.sort(hashes, kind="stable")
    is_first = np.ones(len(values), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    index = np.empty(len(values), np.int64)
    index[order] = np.cumsum(is_first) - 1
    return values[order.compress(is_first)], index


def _assign_shards(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard and the sort order shared by requests and responses."""
    shards = (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    return shards, np.argsort(shards, kind="stable")


class TokenBlock:
    """The concatenated tokens of a batch of documents, represented as word hashes."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        byte_planes = from_blobs(row["tokens"], np.uint8)[0].reshape(4, -1)
        self.ranks = (
            np.stack(list(byte_planes), axis=1).view(np.uint32).ravel().astype(np.intp)
        )
        self.words = from_blobs(row["words"], np.uint64)[0]
        self.tokens = self.words[self.ranks]

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(doc_values, self.lengths)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            return self.words, self.ranks
        keys = self.tokens
        for _ in range(order - 1):
            context = self.previous(keys, _BOS_HASH) * _HASH_MULTIPLIER
            keys = (
                context ^ (context >> np.uint64(29))
            ) * _HASH_MULTIPLIER + self.tokens
        return distinct(keys)


# Per-token arrays for one order: the n-gram's index within its block, and its count across all training texts.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and shard responses, with the training set's document, token and type counts."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    n_shards: int
    n_documents: int
    n_tokens: int
    n_types: int

    def map_blocks(
        self, func: Callable[[TokenBlock, list[NgramCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts, listed from unigrams to the highest order."""
        orders = range(1, self.order + 1)
        n_shards = self.n_shards
        count_type = np.min_scalar_type(self.n_tokens)

        def apply_with_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, ngram_counts = TokenBlock(row), []
            responses = responses.sort_by(
                [("order", "ascending"), ("shard", "ascending")]
            )
            totals = from_blobs(responses["totals"], count_type)[0]
            for order in orders:
                keys, index = block.ngrams(order)
                key_totals = np.empty(len(keys), np.int64)
                key_totals[_assign_shards(keys, n_shards)[1]] = totals[: len(keys)]
                ngram_counts.append((index, key_totals[index]))
                totals = totals[len(keys) :]
            return func(block, ngram_counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(apply_with_counts, schema)
        )


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, BLOCK_BYTES):
        # A trailing space yields an empty final token, which serves as the end token. Empty texts yield only that token.
        texts = pc.ascii_trim_whitespace(
            pc.ascii_lower(batch["text"].cast(pa.string(), safe=False))
        )
        tokens = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(texts, "", " "))
        )
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        index = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Frequency ranks stored as consecutive byte planes compress to about a quarter of the text size.
        frequency_order = np.argsort(-np.bincount(index), kind="stable")
        ranks = np.argsort(frequency_order).astype(np.uint32)[index]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["trains"]),
                "lengths": [np.diff(tokens.offsets).astype(np.int64)],
                "words": [word_hashes[frequency_order].tobytes()],
                "tokens": [ranks.view(np.uint8).reshape(-1, 4).T.tobytes()],
            }
        )


def _lookup_sharded_counts(
    blocks: DataFrame, order: int, n_shards: int, count_type: np.dtype
) -> DataFrame:
    def sum_shard_counts(requests: pa.Table) -> pa.Table:
        keys, bounds = from_blobs(requests["keys"], np.uint64)
        index = distinct(keys)[1]
        totals = np.bincount(
            index, from_blobs(requests["counts"], np.uint32)[0]
        ).astype(count_type)
        responses = requests.select(["block", "shard"]).append_column(
            "totals", to_blobs(totals[index], bounds)
        )
        return responses.append_column(
            "n_types", pa.array(np.full(len(responses), np.count_nonzero(totals)))
        )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = TokenBlock(row)
            keys, index = block.ngrams(order)
            counts = np.bincount(
                index[block.per_token(block.trains)], minlength=len(keys)
            ).astype(np.uint32)
            shards, request_order = _assign_shards(keys, n_shards)
            keys = keys[request_order]
            counts = counts[request_order]
            sorted_shards = shards[request_order].astype(np.int64)
            shard_starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
            bounds = np.append(shard_starts, len(keys))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(shard_starts)),
                    "shard": sorted_shards[shard_starts],
                    "keys": to_blobs(keys, bounds),
                    "counts": to_blobs(counts, bounds),
                }
            )

    requests = blocks.mapInArrow(
        build_requests, "block bigint, shard bigint, keys binary, counts binary"
    ).groupBy("shard")
    responses = requests.applyInArrow(
        sum_shard_counts, "block bigint, shard bigint, totals binary, n_types bigint"
    )
    return materialize(
        responses.withColumn("order", F.lit(order)), WIDE_ROW_PARQUET_OPTIONS
    )


def count_ngrams(docs: DataFrame, trains: Column, order: int) -> CountedCorpus:
    """Count n-grams up to ``order`` in the rows where ``trains`` is true, and look up the counts for all rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        trains.eqNullSafe(True).alias("trains"),
        to_utf8_bytes(),
    )
    tokenized = texts.mapInArrow(_tokenize, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize(tokenized, WIDE_ROW_PARQUET_OPTIONS)
    doc_lengths = blocks.select(F.inline(F.arrays_zip("trains", "lengths")))
    aggregates = (
        F.count_if("trains"),
        F.sum(F.when(F.col("trains"), F.col("lengths"))),
        F.sum("lengths"),
    )
    n_documents, n_tokens, n_all_tokens = (
        value or 0 for value in doc_lengths.agg(*aggregates).first()
    )

    n_shards = max(
        math.ceil(n_all_tokens / SHARD_TOKENS),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    responses = [
        _lookup_sharded_counts(blocks, n, n_shards, np.min_scalar_type(n_tokens))
        for n in range(1, order + 1)
    ]
    n_types = (
        responses[0]
        .select("shard", "n_types")
        .distinct()
        .agg(F.sum("n_types"))
        .first()[0]
        or 0
    )
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, responses),
        order,
        n_shards,
        n_documents,
        n_tokens,
        n_types,
    )
