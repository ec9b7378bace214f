"""Read and write indexed WARC archives.

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. To read, filter or
join the index like any other table and pass the selected rows to :func:`read_records`, which sorts them and
coalesces nearby records into one byte-range read. This lets many tasks read even a single large archive in parallel.

Each task attempt writes uniquely named files, and only the attempt that Spark commits is indexed. A lost executor
can leave an orphan file behind, but never a missing or duplicate record. Tasks open the archives with
``pyarrow.fs``, so they must be on a file system that it supports, such as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import gzip
import math
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.llm import warc_format
from shelflens.llm.batches import slice_text_batches
from shelflens.llm.tables import deduplicate_and_add_keys, to_utf8_bytes
from shelflens.operators.joins import lookup_join, semi_join
from shelflens.sources import folders
from shelflens.workspace import materialize, materialize_and_observe

TASK_BYTES = 64 * 1024 * 1024

INDEX_COLUMNS = (
    "file string, offset bigint, length bigint, url string, payload_digest string, "
    "page_id bigint, record_id string, record_type string"
)

_INDEX_BATCH_SIZE = 4096


def _qualify_path(spark: SparkSession, folder: str) -> str:
    filesystem, path = folders.resolve_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _index_batches(
    entries: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    projected = ({name: entry[name] for name in schema.names} for entry in entries)
    while batch := list(islice(projected, _INDEX_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _record_id(*columns: Column | str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference an original written by any task."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1024**3,
) -> DataFrame:
    """Write each ``(page_id, url, html)`` row as a WARC record in a new ``folder``, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the rest as revisits. Ties go to the largest URL, and nulls sort lowest. Files roll over once
    they reach ``file_bytes``. All records are timestamped ``captured_at``, which defaults to the current time.

    A null ``html`` becomes an empty payload. URLs are stored unchanged in the index and percent-encoded in the
    record, with ``about:blank`` replacing a null or empty one. Rows identical in all three columns produce one
    record. Empty input produces an empty index and no archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    folders.require_absent(spark, folder)
    uri = _qualify_path(spark, folder)
    schema = _arrow_schema(INDEX_COLUMNS)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    deduplicated = deduplicate_and_add_keys(
        pages.select(F.col("page_id").cast("bigint"), "url", "html"),
        "page_id",
        ["url", "html"],
    )
    records = deduplicated.select(
        "page_id", "url", "_variant", to_utf8_bytes("html").alias("text")
    )
    records = records.withColumn("content", F.unhex(F.sha2("text", 256)))
    records = records.withColumn(
        "record_id", _record_id("page_id", "url", "content", "_variant")
    ).drop("_variant")
    originals = materialize(
        records.where(F.length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )
    refers_to = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    output_records = (
        lookup_join(records, originals, "content", "left")
        .withColumn("original", refers_to)
        .drop("content")
    )

    def write_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, path = _resolve_filesystem(uri)
        page_iter = (
            page for batch in slice_text_batches(batches) for page in batch.to_pylist()
        )
        for first_page in page_iter:
            filename = f"records-{uuid.uuid4().hex}.warc.gz"
            offset = 0
            with filesystem.open_output_stream(
                posixpath.join(path, filename), compression=None, buffer_size=1 << 20
            ) as file:
                for page in chain([first_page], page_iter):
                    page["payload_digest"] = warc_format.digest(page["text"])
                    length = file.write(warc_format.encode_record(page, date))
                    record_type = (
                        warc_format.REVISIT
                        if page["original"]
                        else warc_format.RESPONSE
                    )
                    yield {
                        **page,
                        "file": filename,
                        "offset": offset,
                        "length": length,
                        "record_type": record_type,
                    }
                    offset += length
                    if offset >= file_bytes:
                        break

    index = output_records.mapInArrow(
        lambda batches: _index_batches(write_records(batches), schema), INDEX_COLUMNS
    )
    folders.new_folder_writer(index).parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by :func:`write_archives`, even if the folder has since been moved."""
    folders.require_complete(spark, f"{folder}/index")
    index = spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")
    return index.withColumn(
        "file", F.concat(F.lit(f"{_qualify_path(spark, folder)}/"), "file")
    )


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index for a folder of unindexed ``*.warc.gz`` files, streaming each file through one task."""
    schema = _arrow_schema(INDEX_COLUMNS)

    def scan_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = _resolve_filesystem(uri)
            with filesystem.open_input_stream(path, compression=None) as file:
                for offset, length, record in warc_format.gzip_members(file):
                    yield {
                        **warc_format.parse_record(record),
                        "file": uri,
                        "offset": offset,
                        "length": length,
                    }

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(
        lambda batches: _index_batches(scan_archives(batches), schema), INDEX_COLUMNS
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by offset, into reads of up to ``max_bytes`` with no gap over ``max_gap``."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def read_records(
    selected: DataFrame, max_gap: int = 64 * 1024, max_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Read the record for each selected index row, returning the columns of :func:`warc_format.parse_record`.

    Records at most ``max_gap`` bytes apart are fetched together, in reads of up to ``max_bytes``. The job fails if
    a record is corrupt or its digest doesn't match the index.
    """
    schema = _arrow_schema(warc_format.RECORD_COLUMNS)

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for uri, file_entries in groupby(entries, itemgetter("file")):
            filesystem, path = _resolve_filesystem(uri)
            with filesystem.open_input_file(path) as file:
                for group in coalesce_ranges(file_entries, max_gap, max_bytes):
                    range_start, records = group[0]["offset"], []
                    data = file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - range_start,
                        range_start,
                    )
                    for entry in group:
                        pos = entry["offset"] - range_start
                        records.append(
                            warc_format.parse_record(
                                gzip.decompress(data[pos : pos + entry["length"]])
                            )
                        )
                        if records[-1]["payload_digest"] != entry["payload_digest"]:
                            raise ValueError(
                                f"The record at {entry['offset']} of {uri} isn't the indexed one"
                            )
                    yield pa.RecordBatch.from_pylist(records, schema)

    ranges = selected.select("file", "offset", "length", "payload_digest")
    ranges, n_bytes = materialize_and_observe(ranges, F.sum("length"))
    n_partitions = max(
        math.ceil((n_bytes or 0) / TASK_BYTES),
        selected.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_ranges = ranges.repartitionByRange(
        n_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(fetch_records, warc_format.RECORD_COLUMNS)


def read_pages(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(page_id, url, html)`` for the responses and revisits among the selected rows of ``index``.

    Each distinct payload is fetched once. A revisit with no matching response in the index gets a null ``html``.
    """
    pages = materialize(
        selected.where(
            F.col("record_type").isin(warc_format.RESPONSE, warc_format.REVISIT)
        )
    )
    responses = semi_join(
        index.where(F.col("record_type") == warc_format.RESPONSE),
        pages,
        "payload_digest",
    )
    payloads = read_records(responses.dropDuplicates(["payload_digest"]))
    html = payloads.select(
        "payload_digest",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
    return lookup_join(pages, html, "payload_digest", "left").select(
        "page_id", "url", "html"
    )
