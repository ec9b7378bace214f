"""Tests that suffix automaton parsing matches a naive substring search and the model identifies languages."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflens.llm import language_id, queries
from shelflens.llm.suffix_automaton import BLOCK_BYTES, build_parser, count_phrases
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import create_df, load_rows, collect_dicts, collect_tuples

OTHER_LANGUAGE_SYLLABLES = "ung sch ber ach tz ö"


def _count_phrases(text, reference):
    n_phrases = 0
    for block in (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ):
        while block:
            length = 1
            while length < len(block) and block[: length + 1] in reference:
                length += 1
            block, n_phrases = block[length:], n_phrases + 1
    return n_phrases


@settings(deadline=None, database=None, derandomize=True)
@given(
    reference=st.text("abé ", min_size=1),
    texts=st.lists(st.text("abcé "), min_size=1),
    times=st.integers(1, 90),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts, times):
    encoded = [times * text.encode() for text in texts]
    counts = count_phrases(encoded, [build_parser(reference.encode())])
    assert counts[:, 0].tolist() == [
        _count_phrases(text, reference.encode()) for text in encoded
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [("aa", generate_text(n, 300)) for n in range(100, 130)] + [
        ("bb", generate_text(0, 300, OTHER_LANGUAGE_SYLLABLES))
    ]
    invalid_rows = [(None, generate_text(1, 50, "zy xw")), ("cc", None), ("cc", "123")]
    return language_id.fit_languages(
        with_conflicting_columns(
            create_df(spark, "lang string, text string", rows + invalid_rows)
        )
    )


def test_handles_imbalanced_training_data_and_scores_full_text(spark, model):
    assert model.languages == ["aa", "bb"]
    texts = [
        (1, generate_text(7, 8, OTHER_LANGUAGE_SYLLABLES)),
        (
            2,
            generate_text(8, 2000)
            + " "
            + generate_text(9, 6000, OTHER_LANGUAGE_SYLLABLES),
        ),
        (3, "Совсем другой алфавит"),
    ]
    rows = {
        row["doc_id"]: row
        for row in collect_dicts(
            language_id.identify_languages(documents(spark, texts), model)
        )
    }
    assert rows[1]["lang_pred"] == rows[2]["lang_pred"] == "bb"
    assert rows[3]["match_length"] < 1.1 < 3 < rows[1]["match_length"]


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = collect_dicts(
        language_id.identify_languages(documents(spark, edge_case_texts()), model)
    )
    assert len(rows) == len(edge_case_texts())
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.5 <= row["score"] <= 1
        for row in rows
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = language_id.fit_languages(
        create_df(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    )
    predictions_df = language_id.identify_languages(
        documents(spark, [(1, "sam")]), tied_model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_language_is_undetermined_without_labels(spark):
    docs_df = documents(spark, [(1, "text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert collect_tuples(
        language_id.identify_languages(docs_df, language_id.fit_languages(docs_df))
    ) == [(1, "und", 0.0, 0.0)]


def test_rejects_too_many_languages(spark):
    labelled_df = spark.range(300).select(
        F.col("id").cast("string").alias("lang"), F.lit("text").alias("text")
    )
    with pytest.raises(ValueError, match="300 values"):
        language_id.fit_languages(labelled_df)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs = load_rows(sample_dir, "documents")
    held_out_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    result = collect_tuples(queries.languages(spark, sample_dir))
    predictions = {
        doc_id: language for doc_id, held_out, language, *_ in result if held_out
    }
    assert predictions.keys() == held_out_labels.keys()
    assert sum(
        predictions[doc_id] == held_out_labels[doc_id] for doc_id in held_out_labels
    ) >= 0.98 * len(held_out_labels)

    mislabelled_docs = [
        {**doc, "lang": "zz"} if doc["doc_id"] in held_out_labels else doc
        for doc in reversed(docs)
    ]
    assert (
        collect_tuples(
            queries.languages(spark, write_corpus(tmp_path, documents=mislabelled_docs))
        )
        == result
    )
