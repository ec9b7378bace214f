"""Spelling suggestions match a brute-force comparison, and ranked search reads only the top-scoring books."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest

from shelflens.analytics import search
from shelflens.operators import edit_join
from shelflens.plans import catalog, catalog_sql
from tests.support.compare import assert_matches_sql
from tests.support.plans import shuffled_rows, written_frames
from tests.support.tables import (
    create_df,
    load_rows,
    create_table_df,
    collect_tuples,
    write_tables,
)


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _distinct_words(text):
    runs = groupby(
        (text or "").lower(),
        lambda character: unicodedata.category(character)[0] in "LMN",
    )
    return {"".join(run) for is_word, run in runs if is_word}


@pytest.mark.parametrize("indexed_length", [4, edit_join.INDEXED_LENGTH])
def test_edit_distance_join_finds_all_pairs_within_max_distance(
    spark, monkeypatch, indexed_length
):
    monkeypatch.setattr(edit_join, "INDEXED_LENGTH", indexed_length)
    rng = Random(0)
    words = {
        (n % 2, "".join(rng.choices("aé\U00010428", k=rng.randint(1, 8))))
        for n in range(200)
    }
    words_df = create_df(spark, "scope int, word string", list(words))
    matches_df = edit_join.edit_distance_join(
        words_df, words_df.toDF("scope", "known_word"), "scope", 2
    )
    pairs = [
        (scope_a, a, b, _edit_distance(a, b))
        for scope_a, a in words
        for scope_b, b in words
        if scope_a == scope_b
    ]
    expected = sorted((pair for pair in pairs if pair[3] <= 2), key=repr)
    assert (
        collect_tuples(matches_df, "scope", "word", "known_word", "distance")
        == expected
    )


def test_corrections_match_brute_force(spark, data_dir):
    books = load_rows(data_dir, "books")
    vocabulary = {"title": defaultdict(set), "author": defaultdict(set)}
    catalog_asins = {book["asin"] for book in books} - {None}
    for row in books + load_rows(data_dir, "book_details"):
        for field, column in [
            ("title", "title"),
            ("title", "book_title"),
            ("author", "author_names"),
        ]:
            for word in (
                _distinct_words(row.get(column)) if row["asin"] in catalog_asins else ()
            ):
                vocabulary[field][word].add(row["asin"])
    search_counts, expected = Counter(), []
    for log in load_rows(data_dir, "request_logs"):
        for field in vocabulary:
            if (log["request"] or "").startswith(prefix := f"GET /search?{field}="):
                search_counts.update(
                    (field, word)
                    for word in _distinct_words(log["request"][len(prefix) :])
                    - vocabulary[field].keys()
                )
    for (field, word), count in search_counts.items():
        candidates = [
            candidate
            for candidate in vocabulary[field]
            if abs(len(candidate) - len(word)) <= 2
        ]
        scored = [
            (
                _edit_distance(word, candidate),
                -len(vocabulary[field][candidate]),
                candidate,
            )
            for candidate in candidates
        ]
        distance, _, suggestion = min(
            (entry for entry in scored if entry[0] <= 2 and 2 * entry[0] < len(word)),
            default=3 * [None],
        )
        expected.append((field, word, count, suggestion, distance))
    assert collect_tuples(catalog.search_corrections(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_suggestions_rank_by_distance_then_frequency_then_alphabetically(spark):
    titles = [
        ("A", "Cart"),
        ("A", "cart"),
        ("B", "Dart"),
        ("C", "dart ox"),
        ("D", "night light"),
        (None, "xight"),
    ]
    books_df = create_table_df(
        spark, "books", *[{"asin": asin, "title": title} for asin, title in titles]
    )
    logs_df = create_table_df(
        spark,
        "request_logs",
        {"request": "GET /search?title=XART xart,xight ax dxrx nxgxt Night"},
    )
    corrections_df = search.suggest_corrections(
        logs_df, books_df, create_table_df(spark, "book_details")
    )
    assert collect_tuples(
        corrections_df, "word", "n_searches", "suggestion", "distance"
    ) == [
        ("ax", 1, None, None),
        ("dxrx", 1, None, None),
        ("nxgxt", 1, "night", 2),
        ("xart", 1, "dart", 1),
        ("xight", 1, "light", 1),
    ]


def test_ranked_search_reads_only_top_books_for_common_words(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    words = "abcdef"
    depths = []
    original_best_within = search._best_within
    texts = [
        " ".join(rng.choices(words, [rng.expovariate(1) for _ in words], k=150))
        for _ in range(2000)
    ]
    input_dir = write_tables(
        tmp_path,
        reviews=[
            {"id": n, "asin": f"B{n}", "review_text": text + n % 97 * " x"}
            for n, text in enumerate(texts)
        ],
        request_logs=[
            {"request": f"GET /search?title={a} {b}"}
            for a, b in combinations(words + words, 2)
        ],
    )
    monkeypatch.setattr(
        search,
        "_best_within",
        lambda *args: depths.append(args[2]) or original_best_within(*args),
    )
    assert_matches_sql(
        catalog.ranked_review_search(spark, input_dir),
        catalog_sql.RANKED_REVIEW_SEARCH_SQL,
        input_dir,
    )
    assert max(depths) < len(texts) / 3


def test_ranked_search_does_not_shuffle_partial_matches_per_query(
    spark, tmp_path, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words, n_books = [f"w{n}" for n in range(60)], 70
    queries = [f"{a} {b}" for a, b in combinations(words, 2)]
    texts = n_books * words + queries[::100]
    input_dir = write_tables(
        tmp_path,
        reviews=[
            {"id": n, "asin": f"B{n}", "review_text": text}
            for n, text in enumerate(texts)
        ],
        request_logs=[{"request": f"GET /search?title={query}"} for query in queries],
    )
    with written_frames() as stages:
        results_df = catalog.ranked_review_search(spark, input_dir)
    assert_matches_sql(results_df, catalog_sql.RANKED_REVIEW_SEARCH_SQL, input_dir)
    assert sum(map(shuffled_rows, [*stages, results_df])) < len(queries) * n_books
