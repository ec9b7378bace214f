"""Pipeline that turns raw documents into packed training sequences.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, where ``DATA_DIR`` contains ``documents.parquet`` and
``benchmark.parquet``. Each stage takes ``(spark, docs, sf_dir)``, ignores columns outside the document schema, and
returns an empty DataFrame for empty input. Every stage except the last returns the document schema.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm import (
    decontamination,
    language_id,
    packing,
    queries,
    simhash,
    suffix_dedup,
)
from shelflens.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from shelflens.session import build_session
from shelflens.sources import folders
from shelflens.workspace import materialize_and_clean_up

# Minimum mean match length in bytes. Below it, almost none of a text's letter bigrams occur in any known language.
MIN_MATCH_LENGTH = 1.25

_METADATA = ("lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A null ``lang`` is filled with the prediction, and duplicate rows get the same result. If no row is labelled,
    there are no known languages and every row is dropped.
    """
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs), keep=tuple(DOCUMENT_COLUMNS)
    )
    identified = predictions.filter(F.col("match_length") >= MIN_MATCH_LENGTH)
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates with SimHash, keeping the smallest id per cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, max_distance=2, keep=_METADATA
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and rows are
    deduplicated on id and text.
    """
    deduped = suffix_dedup.remove_repeats(docs, keep_first=True, keep=_METADATA)
    is_unchanged = F.size("spans") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark. Null texts are kept, and rows are deduplicated on id and text."""
    flagged = decontamination.mark_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), keep=_METADATA
    )
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token pieces with their ``ids`` and sequence positions. A null text yields one end token."""
    packed = packing.place_pieces(
        queries.build_token_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed.select(*queries.PIECE_COLUMNS, "ids")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the padded training sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session()
    folders.require_absent(spark, args.output_dir)
    sequences = packing.assemble_sequences(
        run(spark, args.data_dir), queries.SEQUENCE_TOKENS
    )
    folders.new_folder_writer(sequences).parquet(args.output_dir)


if __name__ == "__main__":
    main()
