"""The command line: ``python -m shelflens --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelflens.analytics import correlation
from shelflens.jobs import analysis, catalog_upkeep, daily_report, from_files, tables
from shelflens.plans import named_queries
from shelflens.session import build_session
from shelflens.sources import book_json, inputs
from shelflens.sources.jdbc import Database
from shelflens.sources.raw_files import read_numbered_lines
from shelflens.sources.review_csv import read_records
from shelflens.sources.store import Store
from shelflens.sources.tables import read_tables
from shelflens.streaming import reviews, runner, submissions, traffic

Arguments = argparse.Namespace

STREAM_JOBS = {
    "book-ratings": reviews.BookRatings,
    "correlation": reviews.PriceLengthCorrelation,
    "new-reviews": submissions.NewReviews,
    "scores": submissions.LiveScores,
    "reviewer-sessions": submissions.ReviewerSessions,
    "early-reviews": submissions.EarlyReviews,
    "request-health": traffic.RequestHealth,
    "trending-books": traffic.TrendingBooks,
}

_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "store": {"required": True, "help": "folder of the stored tables"},
    "input": {"required": True, "help": "file, folder or pattern to read"},
    "output": {"required": True, "help": "folder to write; it must not exist"},
    "batch": {
        "required": True,
        "help": "name of this batch; repeating a name resumes it and stores nothing twice",
    },
    "reviews": {"required": True, "help": "file or folder of reviews"},
    "books": {"required": True, "help": "file or folder of books"},
    "reviews-format": {"choices": inputs.REVIEW_FORMATS, "default": "tsv"},
    "quarantine": {
        "help": "new folder for the records of a plain export that can't be mended"
    },
    "books-format": {"choices": inputs.BOOK_FORMATS, "default": "json"},
    "compression": {"default": "none", "help": "a codec such as gzip"},
    "set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "save": {
        "help": "new folder to write the whole result to, as Parquet, instead of showing its first rows"
    },
    "day": {
        "action": "append",
        "type": date.fromisoformat,
        "help": "a day to compute; by default all",
    },
    "interval": {
        "help": "keep running with this time between batches, such as '1 minute'"
    },
    "files-per-batch": {
        "type": int,
        "help": "the most new files to take into one batch",
    },
    "url": {"required": True, "help": "JDBC URL"},
    "namespace": {
        "required": True,
        "help": "the schema or database that holds the tables",
    },
    "table": {
        "default": "reviews",
        "help": "name of the relational table; it is created if missing",
    },
    "options-file": {
        "type": Path,
        "help": "JSON object of JDBC options, such as user and password",
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_query_parameters(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    declared = inspect.signature(query).parameters.values()
    defaults = {
        parameter.name: parameter.default
        for parameter in declared
        if parameter.default is not parameter.empty
    }
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = (
            json.loads(text) if isinstance(defaults[name], (int, float)) else text
        )
    return parameters


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables."""
    query = named_queries()[args.name]
    result = query(spark, args.data, **_parse_query_parameters(query, args.set))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _tfidf(spark: SparkSession, args: Arguments) -> None:
    """Write the TF-IDF of every word for every book as comma-separated files."""
    texts = inputs.read_reviews(
        spark, args.reviews, args.reviews_format, args.quarantine
    )
    analysis.export_tfidf_scores(texts, args.output, args.compression)


def _correlation(spark: SparkSession, args: Arguments) -> None:
    """Report the correlation of price and average review length."""
    points = correlation.build_price_length_points(
        inputs.read_books(spark, args.books, args.books_format),
        inputs.read_reviews(spark, args.reviews, args.reviews_format, args.quarantine),
    )
    correlation.summarize_correlation(points).show(truncate=False, vertical=True)


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Deliver compressed scores from a file snapshot, then report the correlation."""
    report = analysis.run_analytics(
        spark,
        args.reviews,
        args.books,
        args.output,
        args.reviews_format,
        args.quarantine,
    )
    report.show(truncate=False, vertical=True)


def _load_export_analyze(spark: SparkSession, args: Arguments) -> None:
    """Load a review dump and a catalogue dump, export a snapshot and analyse it."""
    dumps = read_records(spark, args.reviews), read_numbered_lines(spark, args.books)
    analysis.load_export_analyze(Store(spark, args.store), *dumps, args.batch).show(
        truncate=False, vertical=True
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the stored reviews and books as a file snapshot."""
    store = Store(spark, args.store)
    analysis.export_tables({"reviews": store.table(tables.REVIEWS).read()}, args.output)
    book_json.write_books(store.table(tables.BOOKS).read(), f"{args.output}/books")


def _connect_database(spark: SparkSession, args: Arguments) -> Database:
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    return Database(spark, args.url, args.namespace, options)


def _export_database(spark: SparkSession, args: Arguments) -> None:
    """Copy every table of a relational database to tab-separated files."""
    analysis.export_tables(_connect_database(spark, args).read_all(), args.output)


def _load_database(spark: SparkSession, args: Arguments) -> None:
    """Copy the stored reviews that a relational table lacks into it."""
    _connect_database(spark, args).append_new(
        args.table, Store(spark, args.store).table(tables.REVIEWS).read(), "id"
    )


def _publish_catalog(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the served catalogue from the stored books and details."""
    store = Store(spark, args.store)
    catalog_upkeep.publish_catalog(
        store, store.table(tables.BOOKS).read(), store.table(tables.BOOK_DETAILS).read()
    )


def _daily_report(spark: SparkSession, args: Arguments) -> None:
    """Compute or recompute days of the stored activity report."""
    store = Store(spark, args.store)
    sources = read_tables(
        spark, args.data, "request_logs", "review_submissions", "book_submissions"
    )
    daily_report.publish_daily_report(store, *sources, args.batch, args.day)
    daily_report.current(store).orderBy("activity_day", ascending=False).show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in the tables' folders."""
    job = runner.run_stream_job(
        STREAM_JOBS[args.job],
        Store(spark, args.store),
        args.data,
        args.interval,
        args.files_per_batch,
    )
    job.current().show(truncate=40)


def _take_batch(spark: SparkSession, args: Arguments) -> None:
    args.job(Store(spark, args.store), args.input, args.batch).groupBy(
        "status"
    ).count().orderBy("status").show()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="shelflens",
        description="Analytics for a book-review site on Apache Spark.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        name: str, run: Callable, *options: str, about: Callable | None = None
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(about or run)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    commands.add_parser("list", help="List the named queries.")
    command("query", _query, "data", "set", "save").add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    command(
        "tfidf",
        _tfidf,
        "reviews",
        "reviews-format",
        "quarantine",
        "output",
        "compression",
    )
    command(
        "correlation",
        _correlation,
        "reviews",
        "reviews-format",
        "quarantine",
        "books",
        "books-format",
    )
    command(
        "analyze",
        _analyze,
        "reviews",
        "reviews-format",
        "quarantine",
        "books",
        "output",
    )
    command(
        "load-export-analyze",
        _load_export_analyze,
        "reviews",
        "books",
        "store",
        "batch",
    )
    for job in from_files.JOBS:
        name = job.__name__.replace("_", "-")
        command(name, _take_batch, "input", "store", "batch", about=job).set_defaults(
            job=job
        )
    command("publish-catalog", _publish_catalog, "store")
    command("export", _export, "store", "output")
    command(
        "export-database",
        _export_database,
        "url",
        "namespace",
        "options-file",
        "output",
    )
    command(
        "load-database",
        _load_database,
        "url",
        "namespace",
        "options-file",
        "table",
        "store",
    )
    command("daily-report", _daily_report, "data", "store", "batch", "day")
    command(
        "stream", _stream, "data", "store", "interval", "files-per-batch"
    ).add_argument("job", choices=STREAM_JOBS)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on a new session unless one is given."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:33}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelflens").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
