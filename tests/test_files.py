"""Tests for file format round trips, external files and input validation. Malformed inputs are synthetic."""

import csv
import gzip
import json
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens import schemas
from shelflens.analytics import correlation
from shelflens.functions.delimited import csv_fields
from shelflens.jobs import analysis, from_files, tables
from shelflens.sources import (
    book_json,
    inputs,
    jdbc,
    json_arrays,
    raw_files,
    review_csv,
    score_files,
    tsv,
    tsv_repair,
)
from shelflens.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.failures import SimulatedCrash, stop_at_write
from tests.support.tables import (
    create_df,
    load_rows,
    collect_dicts,
    create_table_df,
    collect_tuples,
)

EDGE_CASE_TEXT = st.text(
    st.sampled_from('\\\\nNtrs\t\n\r",# \0\ufeff\U0001f4da')
    | st.characters(codec="utf-8"),
    max_size=8,
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

# Divide each scan into roughly 40 input splits, read by a few tasks.
TINY_SPLITS_CONF = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.minPartitionNum": "40",
    "spark.sql.files.maxPartitionNum": "3",
}


def _plain_line(review_id, asin, text):
    return (
        "\t".join(
            [
                str(review_id),
                asin,
                "[0, 0]",
                "5",
                text,
                "null",
                "R1",
                "name",
                "summary",
                "17",
            ]
        )
        + "\n"
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(
            st.none() | EDGE_CASE_TEXT,
            st.none() | st.binary(max_size=4),
            EDGE_CASE_TEXT,
        ),
        min_size=40,
    )
)
def test_tsv_round_trips_arbitrary_values(spark, tmp_path_factory, rows):
    df = create_df(spark, "a string, b binary, c string", rows)
    output_dir = f"{tmp_path_factory.mktemp('tsv')}/out"
    tsv.write_tsv(df.repartition(8), output_dir)
    assert collect_tuples(tsv.read_tsv(spark, output_dir, df.schema)) == sorted(
        rows, key=repr
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, st.floats(0, 1e9)), min_size=40
    )
)
def test_score_files_round_trip_arbitrary_asins_and_words(
    spark, tmp_path_factory, rows
):
    scores = [(asin, word, 1, score, score, score) for asin, word, score in rows]
    output_dir = f"{tmp_path_factory.mktemp('csv')}/out"
    score_files.write_scores(
        create_df(spark, schemas.SCORES.toDDL(), scores).repartition(8), output_dir
    )
    assert collect_tuples(score_files.read_scores(spark, output_dir)) == sorted(
        scores, key=repr
    )


@few_examples
@given(records=st.lists(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4), min_size=40))
def test_csv_fields_parses_quoted_records(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set('",\n') else field
        )

    raw_df = create_df(
        spark,
        "raw string",
        [(",".join(map(quote_field, fields)),) for fields in records],
    )
    assert collect_tuples(raw_df.select(csv_fields(raw_df["raw"]))) == sorted(
        ((fields,) for fields in records), key=repr
    )


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    scores = create_df(
        spark, schemas.SCORES.toDDL(), [("\ufeffB1", "", 1, 1.0, 0.0, 0.0)]
    ).coalesce(1)
    score_files.write_scores(scores, f"{tmp_path}/csv")
    tsv.write_tsv(scores, f"{tmp_path}/tsv")
    assert collect_tuples(
        score_files.read_scores(spark, f"{tmp_path}/csv")
    ) == collect_tuples(scores)
    assert collect_tuples(
        tsv.read_tsv(spark, f"{tmp_path}/tsv", schemas.SCORES)
    ) == collect_tuples(scores)


def test_scores_from_one_large_partition_are_read_in_parallel(spark, tmp_path):
    scores = spark.range(1_200_000, numPartitions=1).selectExpr(
        "'B1'", "string(id)", "id", "0.5d", "2d", "1d"
    )
    score_files.write_scores(
        scores.toDF(*schemas.SCORES.fieldNames()), f"{tmp_path}/csv"
    )
    partition_ids = score_files.read_scores(spark, f"{tmp_path}/csv").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size
        for (size,) in collect_tuples(partition_ids.groupBy("task").count(), "count")
    ]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) <= 700_000


@pytest.mark.parametrize(
    ("compression", "open_file"), [("none", open), ("gzip", gzip.open)]
)
def test_score_export_splits_files_on_record_boundaries(
    spark, tmp_path, monkeypatch, compression, open_file
):
    monkeypatch.setattr(score_files, "ROWS_PER_FILE", 4)
    words = [f'w,"{n}"' for n in range(10)]
    reviews = create_table_df(
        spark, "reviews", {"asin": "B\n1", "review_text": " ".join(words)}
    )
    exported = analysis.export_tfidf_scores(reviews, f"{tmp_path}/out", compression)
    assert collect_tuples(exported) == [
        ("B\n1", word, 10, 0.1, 0.0, 0.0) for word in words
    ]
    row_counts = []
    for part in tmp_path.glob("out/part-*"):
        with open_file(part, "rt", newline="") as file:
            row_counts.append(len(list(csv.reader(file))))
    assert sorted(row_counts) == [2, 4, 4]


def test_exported_scores_are_standard_gzip_csv(spark, tmp_path):
    reviews = create_table_df(
        spark, "reviews", {"asin": "B1", "review_text": 'say,"hi" '}
    )
    analysis.export_tfidf_scores(reviews, f"{tmp_path}/out", "gzip")
    lines = [
        line
        for part in tmp_path.glob("out/*.csv.gz")
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    exported_rows = sorted(csv.reader(line.decode() for line in lines))
    assert exported_rows == [
        ["B1", word, "2", "0.5", "0.0", "0.0"] for word in ("", 'say,"hi"')
    ]


def test_existing_output_is_not_overwritten(spark, tmp_path):
    tsv.write_tsv(
        create_table_df(spark, "reviews", {"id": 1, "asin": "B1", "review_text": "x"}),
        f"{tmp_path}/reviews",
    )
    book_json.write_books(create_table_df(spark, "books"), f"{tmp_path}/books")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        analysis.run_analytics(
            spark, f"{tmp_path}/reviews", f"{tmp_path}/books", f"{tmp_path}/out"
        )
    assert [(file.name, file.read_text()) for file in (tmp_path / "out").iterdir()] == [
        ("precious", "keep")
    ]


def test_read_tsv_rejects_incomplete_export(spark, tmp_path):
    with stop_at_write(1), pytest.raises(SimulatedCrash):
        analysis.export_tables(
            {"reviews": create_table_df(spark, "reviews", {"id": 1})}, str(tmp_path)
        )
    with pytest.raises(FileNotFoundError, match="partly written"):
        tsv.read_tsv(spark, f"{tmp_path}/reviews", schemas.REVIEWS)


def test_read_tsv_rejects_wrong_field_count(spark, tmp_path):
    tsv.write_tsv(spark.range(1), f"{tmp_path}/narrow")
    with pytest.raises(Exception, match="10 tab-separated fields"):
        tsv.read_tsv(spark, f"{tmp_path}/narrow", schemas.REVIEWS).collect()


def test_plain_tsv_reads_all_part_files_and_skips_marker_files(spark, tmp_path):
    for part in range(13):
        (tmp_path / f"part-m-{part:05d}").write_text(
            _plain_line(part, "B1", '"unclosed quote')
        )
    (tmp_path / "part-m-00013").write_text(_plain_line(13, "B1", "line\nbreak"))
    (tmp_path / "_SUCCESS").write_text(_plain_line(99, "B1", "marker"))

    reviews = inputs.read_reviews(spark, str(tmp_path), "plain-tsv")
    expected = {(n, '"unclosed quote', None) for n in range(13)} | {
        (13, "line\nbreak", None)
    }
    assert set(collect_tuples(reviews, "id", "review_text", "review_time")) == expected
    corrupt = tsv.read_plain_tsv(spark, str(tmp_path), schemas.REVIEWS).filter(
        "is_corrupt"
    )
    fragments = _plain_line(13, "B1", "line\nbreak").splitlines()
    assert collect_tuples(corrupt, "file_name", "raw_text") == [
        ("part-m-00013", fragment) for fragment in fragments
    ]


def test_plain_tsv_preserves_backslashes_and_reports_unrecoverable_records(
    spark, tmp_path
):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part-m-00000").write_text(
        _plain_line(1, "B1", r"C:\new\stuff") + "2\tB1\th\t5\tcut\n"
    )
    (tmp_path / "export" / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="plain-tsv"):
        inputs.read_reviews(spark, f"{tmp_path}/export", "tsv")
    with pytest.raises(ValueError, match="1 records"):
        inputs.read_reviews(spark, f"{tmp_path}/export", "plain-tsv")
    reviews = inputs.read_reviews(
        spark, f"{tmp_path}/export", "plain-tsv", f"{tmp_path}/lost"
    )
    assert collect_tuples(reviews, "review_text") == [(r"C:\new\stuff",)]
    assert collect_tuples(
        spark.read.json(f"{tmp_path}/lost"), "line_id", "raw_text"
    ) == [(2, "2\tB1\th\t5\tcut")]


def test_read_books_rejects_incomplete_export(spark, tmp_path):
    (tmp_path / "part-00000.json").write_text(
        '{"asin": "A", "price": 1}\n\n{"asin": "B", "pri'
    )
    with pytest.raises(FileNotFoundError, match="partly written"):
        book_json.read_books(spark, str(tmp_path))
    with pytest.raises(ValueError, match='"B", "pri'):
        book_json.read_books(spark, f"{tmp_path}/*.json")


def _export_lines_df(spark, content):
    lines = [
        {"line_id": 3 * n, "file_name": "part", "raw_text": line}
        for n, line in enumerate(content.split("\n"))
    ]
    return create_table_df(spark, "review_tsv", *lines)


@few_examples
@given(
    reviews=st.lists(
        st.tuples(*2 * [st.text('ab "\t\n', min_size=1, max_size=12)]), min_size=40
    )
)
def test_repair_recovers_reviews_from_unescaped_tsv(spark, reviews):
    records = [
        f"{n}\tB1\th\t5\t{text}\t01 2, 2020\tR1\tn\t{title}\t17\n"
        for n, (text, title) in enumerate(reviews)
    ]
    repaired = tsv_repair.repair_reviews(_export_lines_df(spark, "\n".join(records)))
    expected = [(n, *review, 17) for n, review in enumerate(reviews)]
    assert collect_tuples(
        repaired, "id", "review_text", "summary", "unix_review_time"
    ) == sorted(expected, key=repr)


def test_repair_reports_unrecoverable_records(spark):
    parts = [
        "orphan\n",
        _plain_line(1, "B1", "x"),
        "orphan\n",
        _plain_line(2, "B1", "a\nb"),
        "3\tB1\th\t5\tcut\n",
    ]
    large_record = _plain_line(4, "B1", 17 * (2**20 * "x" + "\n"))
    repaired = tsv_repair.repair_reviews(
        _export_lines_df(spark, "".join(parts) + large_record)
    )
    actual = [
        (status, review_id)
        for _, status, review_id in sorted(
            collect_tuples(repaired, "line_id", "status", "id")
        )
    ]
    assert actual == [
        ("lost", None),
        ("intact", 1),
        ("lost", None),
        ("repaired", 2),
        ("lost", None),
        ("repaired", 4),
    ]


def test_exported_books_are_strict_json_with_source_field_names(
    spark, tmp_path, awkward_dir
):
    book_json.write_books(read_table(spark, awkward_dir, "books"), f"{tmp_path}/books")
    lines = [
        line
        for part in tmp_path.glob("books/*.json")
        for line in part.read_bytes().splitlines()
    ]
    documents = [json.loads(line, parse_constant=pytest.fail) for line in lines]
    assert all(len(document["_id"]["$oid"]) == 24 for document in documents)
    assert {"imUrl", "salesRank", "related"} < {
        name for document in documents for name in document
    }


@pytest.mark.parametrize("infer_schema", [False, True])
def test_read_books_tolerates_unexpected_fields_and_invalid_prices(
    spark, tmp_path, infer_schema
):
    documents = [
        {"asin": "A", "price": 2, "binding.kind": {"pages": None}},
        {"asin": "B", "price": "4.5", "categories": "none"},
        {"asin": "C", "price": "free"},
        {"asin": "D", "price": {"amount": 3}},
    ]
    (tmp_path / "books.json").write_text("\n".join(map(json.dumps, documents)))
    books = book_json.read_books(spark, f"{tmp_path}/books.json", infer_schema)
    reviews = create_table_df(spark, "reviews", *[{"asin": asin} for asin in "ABCD"])
    assert collect_tuples(
        correlation.build_price_length_points(books, reviews), "asin", "price"
    ) == [("A", 2.0), ("B", 4.5)]
    assert ("binding.kind" in books.columns) == infer_schema


def test_csv_dumps_are_parsed_into_numbered_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '1,B1,"[0, 0]",5,"two\nlines, ""quoted""",t,R1, n ,s,17\n2,too few\n'
    )
    (tmp_path / "b.csv").write_text('3,"unclosed\nto the end')
    (tmp_path / "c.csv").write_text(
        '4,B2,h,4,a 6" screen,t,R1,n,,18\n5,B2,h,4,"a\nb",t,R1,n,s,18\n"a"b"\n'
        + "6," * 9
    )
    records = {
        row["record_id"]: row
        for row in collect_dicts(review_csv.read_records(spark, str(tmp_path)))
    }
    assert records[1]["fields"] == [
        "1",
        "B1",
        "[0, 0]",
        "5",
        'two\nlines, "quoted"',
        "t",
        "R1",
        " n ",
        "s",
        "17",
    ]
    assert records[3]["raw_text"] == "2,too few"
    review_ids = {
        record_id: row["fields"] and row["fields"][0]
        for record_id, row in records.items()
    }
    assert review_ids == {1: "1", 3: None, 4: None, 6: "4", 7: "5", 9: None, 10: "6"}


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_dumps_with_same_file_name_round_trip_across_small_splits(
    spark, tmp_path, spark_settings, quoting
):
    rng, expected = Random(quoting), []
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "é",
        "\n7,B9,h,1,fake,t,R9,n,s,18\n",
        '",\n"',
    ]
    for subdir in ("monday", "tuesday"):
        records = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(10)]
            for _ in range(25)
        ]
        (tmp_path / subdir).mkdir()
        with open(
            tmp_path / subdir / "dump.csv", "w", newline="", encoding="utf-8"
        ) as dump:
            csv.writer(dump, quoting=quoting).writerows(records)
        expected += records
    spark_settings(TINY_SPLITS_CONF)
    records = sorted(
        collect_tuples(
            review_csv.read_records(spark, f"{tmp_path}/*/dump.csv"),
            "record_id",
            "fields",
        )
    )
    assert [fields for _, fields in records] == expected


@pytest.mark.parametrize("indent", [None, 1])
def test_json_array_is_parsed_across_splits(store, tmp_path, spark_settings, indent):
    rng = Random(0)
    fragments = ["}", "{", '"', "'", "\\", "é", "\n", '},{"id":1}]', " "]
    requests = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(60)]
    logs = [
        {"id": n, "more": [{"a": {}}], "request": request}
        for n, request in enumerate(requests, 1)
    ]
    (tmp_path / "logs.json").write_text(
        json.dumps(logs, indent=indent, ensure_ascii=False)
    )
    (tmp_path / "details.json").write_text(
        "[{_id: {$oid: 'a'},\n book_title: 'it\\'s \"}\"'}, {asin: '\"'}]\n"
    )
    spark_settings(
        {**TINY_SPLITS_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    seeded = from_files.seed_collections(
        store, f"{tmp_path}/logs.json", f"{tmp_path}/details.json", "dump"
    )
    expected = [(n, n, request, None) for n, request in enumerate(requests, 1)]
    expected += [(1, None, None, 'it\'s "}"'), (2, None, None, None)]
    assert collect_tuples(
        seeded, "element_no", "id", "request", "book_title"
    ) == sorted(expected, key=repr)
    assert store.table(tables.REQUEST_LOGS).read().count() == len(logs)


MALFORMED_ARRAYS = [
    *(
        '[{"id":1}' + suffix
        for suffix in [
            "",
            ",",
            ",]",
            "]]",
            "]}",
            "] x",
            ',{"id":2',
            ',{"id":"2}]',
            '{"id":2}]',
            ",5]",
        ]
    ),
    *[
        '{"id":1}',
        '[,{"id":1}]',
        '[5,{"id":1}]',
        '[[{"id":1}]]',
        '[{"id":1},{"id":}]',
        '[{"id":1}]],"x":[',
        " ",
        "]",
    ],
]


def test_malformed_json_array_files_are_quarantined_in_full(store, tmp_path):
    (tmp_path / "in").mkdir()
    for index, text in enumerate([*MALFORMED_ARRAYS, " [ ] ", '\ufeff[{"id":7}]']):
        (tmp_path / "in" / f"{index:02d}.json").write_text(text)
    from_files.load_request_logs(store, f"{tmp_path}/in", "dump")
    assert collect_tuples(store.table(tables.REQUEST_LOGS).read(), "id") == [(7,)]
    chunks = sorted(
        collect_tuples(store.table(tables.get_quarantine_spec("request_logs")).read())
    )
    assert [
        "".join(chunk[-1] for chunk in group)
        for _, group in groupby(chunks, itemgetter(0))
    ] == MALFORMED_ARRAYS


def test_malformed_json_and_trailing_content_are_flagged_corrupt(spark):
    files = create_df(
        spark, "file_id bigint, raw_text string", list(enumerate(MALFORMED_ARRAYS))
    )
    assert collect_tuples(json_arrays.parse_log_files(files), "is_corrupt") == len(
        MALFORMED_ARRAYS
    ) * [(True,)]
    texts = [
        '{"asin":"B"}],"x":[1',
        '{"asin":"A"}],"end":true} junk',
        '{}],"values":[{},{}',
        "{},{}]}",
        "{},{}",
    ]
    lines = create_df(spark, "raw_text string", [(text,) for text in texts])
    assert collect_tuples(book_json.parse_book_lines(lines), "is_corrupt") == len(
        texts
    ) * [(True,)]


def test_invalid_sales_rank_is_nulled_without_affecting_other_ranks(spark):
    lines = create_df(
        spark, "raw_text string", [('{"salesRank": {"a": 5, "b": "n/a"}}',)]
    )
    assert collect_tuples(book_json.parse_book_lines(lines), "sales_rank") == [
        ([("a", 5), ("b", None)],)
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_dump_is_parsed_across_splits(
    spark, tmp_path, awkward_dir, spark_settings, quoting
):
    reviews = [
        [str(value) for value in review.values()]
        for review in load_rows(awkward_dir, "reviews")
    ]
    with open(tmp_path / "dump.csv", "w", newline="", encoding="utf-8") as dump:
        csv.writer(dump, quoting=quoting).writerows(reviews)
    spark_settings({"spark.sql.files.maxPartitionBytes": "2k"})
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = sorted(
        collect_tuples(
            review_csv.read_records(spark, str(tmp_path)), "record_id", "fields"
        )
    )
    assert [fields for _, fields in records] == reviews


def test_lines_are_numbered_in_file_order_across_splits(
    spark, tmp_path, spark_settings
):
    (tmp_path / "a.json").write_text("".join(f"{n}\n" for n in range(1, 20)))
    (tmp_path / "b.json").write_text("".join(f"{n}\n" for n in range(20, 300)))
    spark_settings({"spark.sql.files.maxPartitionBytes": "100"})
    lines = raw_files.read_numbered_lines(spark, str(tmp_path))
    actual = {
        (line_id, path.rpartition("/")[2], text)
        for line_id, path, text in collect_tuples(lines)
    }
    assert actual == {
        (n, "a.json" if n < 20 else "b.json", str(n)) for n in range(1, 300)
    }


def test_jdbc_export_includes_all_tables(spark, tmp_path):
    # Use an in-memory database embedded in the Spark JVM, so no port is opened.
    url = "jdbc:derby:memory:site;create=true"
    source_tables = {
        "REVIEWS": create_df(
            spark,
            "id bigint, text string",
            [*[(n, f"a\tb\n{n}") for n in range(50)], (None, "null")],
        ),
        "NOTES": create_df(spark, "text string", [("",)]),
        "UNUSED": create_df(spark, "id int", []),
    }
    for name, df in source_tables.items():
        df.write.jdbc(url, name)
    database = jdbc.Database(spark, url, "APP", connections=4)
    with pytest.raises(ValueError, match="NOTES has no integer column"):
        database.read_all()

    jdbc_tables = database.read_all({"NOTES": None})
    assert jdbc_tables["REVIEWS"].rdd.getNumPartitions() == 4
    export_paths = analysis.export_tables(jdbc_tables, str(tmp_path))
    assert export_paths.keys() == source_tables.keys()
    for name, df in source_tables.items():
        assert_same_rows(
            tsv.read_tsv(spark, export_paths[name], df.schema), collect_dicts(df)
        )
