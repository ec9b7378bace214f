"""Fixtures for running queries on three corpora: sample, edge-case and empty."""

import pytest

from tests.llm.corpus import edge_case_texts, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = [text for _, text in edge_case_texts()]
    urls = [
        None,
        "",
        "no scheme.org/",
        "HTTP://A.Example.ORG/es/",
        "x://org",
        "x://xorg/",
        "x://a.com/de/?q://org/#f",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {"doc_id": n, "text": text, "lang": [None, "xx"][n % 2]}
            for n, text in enumerate(texts)
        ],
        pages=[
            {"page_id": n, "url": urls[n % len(urls)], "html": text}
            for n, text in enumerate(texts)
        ],
        labels=[{"doc_id": n, "toxic": [None, 0, 1][n % 3]} for n in range(20)],
        benchmark=[
            {"item_id": None, "text": None},
            {"item_id": 1, "text": generate_text(3, 20)},
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
