"""Tests that pages round-trip through WARC archives readable by standard gzip. Corruption cases are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from shelflens.llm import queries, warc, warc_format
from shelflens.llm.tables import SCHEMAS
from tests.llm.corpus import edge_case_texts, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, load_rows, collect_dicts, collect_tuples

URLS = [None, "", "http://example.org/é ü", "http://example.org/\r\nWARC-Type: revisit"]
PAGES = [
    (page_id, URLS[(page_id or 0) % 4], html) for page_id, html in edge_case_texts()
]
PAGES += [(20, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "my archive"
    pages_df = with_conflicting_columns(create_df(spark, SCHEMAS["pages"], PAGES))
    warc.write_archives(
        pages_df,
        str(archive_dir),
        captured_at=datetime(2024, 2, 29, tzinfo=timezone.utc),
        file_bytes=2000,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    index_df = warc.read_index(spark, str(archive))
    expected = sorted(
        ((page_id, url, html or "") for page_id, url, html in set(PAGES)), key=repr
    )
    assert collect_tuples(warc.read_pages(index_df, index_df)) == expected
    revisits_df = warc.read_records(index_df).filter("record_type = 'revisit'")
    assert collect_tuples(revisits_df, "page_id", "refers_to", "payload") == [
        (1, 2, None),
        (7, 8, None),
        (None, 8, None),
    ]


def test_selected_revisit_resolves_to_response_payload(spark, archive):
    index_df = warc.read_index(spark, str(archive))
    assert collect_tuples(
        warc.read_pages(index_df.filter("page_id = 7"), index_df), "html"
    ) == [(dict(edge_case_texts())[7],)]


def test_index_covers_valid_archives_without_gaps_or_overlaps(spark, archive):
    index_rows = collect_dicts(warc.read_index(spark, str(archive)))
    files = list(archive.glob("*.warc.gz"))
    assert len(files) > 2
    for file in files:
        data, position = file.read_bytes(), 0
        entries = [
            (row["offset"], row["length"])
            for row in index_rows
            if row["file"].endswith(file.name)
        ]
        for offset, length in sorted(entries):
            record = gzip.decompress(data[offset : offset + length])
            assert (
                offset == position
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
            assert b"\r\nWARC-Date: 2024-02-29T00:00:00Z\r\n" in record
            position += length
        assert position == len(data)
    assert len({row["record_id"] for row in index_rows}) == len(index_rows)


def test_rebuilt_index_matches_written_index(spark, archive):
    written_df = warc.read_index(spark, str(archive))
    rebuilt_df = warc.index_archives(spark, str(archive))
    assert collect_tuples(rebuilt_df.drop("url")) == collect_tuples(
        written_df.drop("url")
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    index_df = warc.write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    assert collect_tuples(index_df.filter("record_type = 'revisit'"), "page_id") == [
        (3,)
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/out")


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140)
    ]
    batches = warc.coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in batch] for batch in batches] == [
        [0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]


def test_raises_on_corrupt_records(spark, archive):
    index_df = warc.read_index(spark, str(archive))
    with pytest.raises(Exception, match="isn't the indexed one"):
        warc.read_records(
            index_df.withColumn("payload_digest", index_df["record_id"])
        ).collect()
    with pytest.raises(ValueError, match="not a complete"):
        warc_format.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut")


def test_query_reports_digests_and_revisits(spark, corpus_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in load_rows(corpus_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response" if max_id_by_payload[payload] == page_id else "revisit"
            ),
            "refers_to": (
                None
                if max_id_by_payload[payload] == page_id
                else max_id_by_payload[payload]
            ),
        }
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)
