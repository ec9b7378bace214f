"""Tests that each pipeline stage produces the expected output and query plans avoid operators that scale poorly."""

import re

import pytest

import corpus_pipeline
from shelflens.llm import queries
from shelflens.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from shelflens.workspace import materialize
from tests.llm.corpus import (
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.failures import losing_shuffle_output
from tests.support.plans import plan_of, written_frames
from tests.support.tables import create_df, collect_tuples

PASSAGE = generate_text(100, 70)
QUESTION = generate_text(101, 20)
SAMPLE_DOCUMENTS = {
    **{n: generate_text(n, 3000 if n == 0 else 150) for n in range(10)},
    10: "12345 !!!",
    11: "Совсем другой алфавит",
    12: generate_text(1, 150),
    13: generate_text(0, 3000) + " extra",
    14: f"{generate_text(14, 50)} A{PASSAGE}A",
    15: f"{generate_text(15, 50)} B{PASSAGE}B",
    16: PASSAGE,
    17: f"{generate_text(17, 50)} {QUESTION}",
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    docs = [
        {"doc_id": n, "text": text, "lang": "xx" if n < 9 else None}
        for n, text in SAMPLE_DOCUMENTS.items()
    ]
    benchmark = [{"item_id": 1, "text": QUESTION}]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=docs, benchmark=benchmark
    )


def test_each_stage_drops_expected_documents(spark, planted_dir):
    docs_df, remaining_ids, dropped_by_stage = (
        spark.read.parquet(f"{planted_dir}/documents.parquet"),
        set(SAMPLE_DOCUMENTS),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), planted_dir)
        )
        assert docs_df.dtypes == create_df(spark, SCHEMAS["documents"], []).dtypes
        dropped_by_stage.append(
            remaining_ids
            - (
                remaining_ids := {
                    doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")
                }
            )
        )
    assert dropped_by_stage == [{10, 11}, {12, 13}, {16}, {17}]
    deduplicated_text = f"{generate_text(15, 50)} BB"
    assert dict(collect_tuples(docs_df, "doc_id", "text")) == {
        **{n: SAMPLE_DOCUMENTS[n] for n in remaining_ids},
        15: deduplicated_text,
    }
    assert collect_tuples(docs_df.where("doc_id = 15"), "lang", "n_chars") == [
        ("xx", len(deduplicated_text))
    ]


def test_run_is_deterministic_under_executor_loss(spark, planted_dir):
    pieces = collect_tuples(corpus_pipeline.run(spark, planted_dir))
    assert {piece[0] for piece in pieces} == {*range(10), 14, 15}
    with losing_shuffle_output(spark, every_seconds=0.4, times=20):
        assert collect_tuples(corpus_pipeline.run(spark, planted_dir)) == pieces


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd_corpus, name, stage):
    rows = [
        (doc_id, text, "xx" if doc_id == 6 else None, None, None)
        for doc_id, text in edge_case_texts()
    ]
    result_df = stage(
        spark,
        with_conflicting_columns(create_df(spark, SCHEMAS["documents"], rows)),
        odd_corpus,
    )
    assert name == "packing" or result_df.columns == DOCUMENT_COLUMNS
    assert {(6,), (7,), (None,)} <= set(collect_tuples(result_df, "doc_id"))


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.languages, queries.toxicity_scores]
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.url_verdicts])
def test_dataframe_only_operators_avoid_python_udfs_and_cross_joins(
    spark, odd_corpus, query
):
    with written_frames() as stage_dfs:
        stage_dfs.append(query(spark, odd_corpus))
    for df in stage_dfs:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_of(df)
        )


def test_near_duplicate_search_avoids_broadcast(spark, planted_dir):
    with written_frames() as stage_dfs:
        corpus_pipeline.drop_near_copies(
            spark, spark.read.parquet(f"{planted_dir}/documents.parquet"), planted_dir
        )
    (pairs_df,) = (df for df in stage_dfs if df.columns == ["source", "target"])
    assert "BroadcastExchange" not in plan_of(pairs_df)
