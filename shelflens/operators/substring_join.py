"""Exact substring join between large sets of texts and terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join, semi_join, get_shuffle_partitions

SEGMENT_POSITIONS = 256


def _floor_power_of_two(length: Column) -> Column:
    return F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int")


def _extract_anchors(
    texts: DataFrame, passthrough_cols: list[str], widths: Column
) -> DataFrame:
    """Extract the ``anchor`` n-gram and its longest possible match (``ahead``) for each width and text position.

    Indexing into a string requires a scan from its start, so texts are first split into overlapping
    segments. These are repartitioned evenly because each one explodes into many rows.
    """
    width = F.col("width")
    offset = F.col("offset")
    start = F.col("start")
    n_positions = F.length("text") - width + 1
    max_term_length = 2 * width - 1
    segments = (
        texts.withColumn("widths", widths)
        .withColumn("width", F.explode("widths"))
        .filter(n_positions > 0)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(1), n_positions, F.lit(SEGMENT_POSITIONS))),
        )
        .select(
            *passthrough_cols,
            "width",
            F.substr("text", offset, SEGMENT_POSITIONS - 1 + max_term_length).alias(
                "text"
            ),
        )
    )
    return (
        segments.repartition(get_shuffle_partitions(texts), *segments.columns)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), F.least(n_positions, F.lit(SEGMENT_POSITIONS)))
            ),
        )
        .select(
            *passthrough_cols,
            F.substr("text", start, width).alias("anchor"),
            F.substr("text", start, max_term_length).alias("ahead"),
        )
    )


def find_contained_terms(
    texts: DataFrame, terms: DataFrame, scope_col: str
) -> DataFrame:
    """Return each non-empty ``term`` found in a ``text`` of the same scope, with the other columns of ``texts``.

    Avoids comparing each text with every term. A term's anchor is its longest prefix whose length is a power of
    two. Each text position is joined on its few possible anchors to get the candidate term lengths, and the
    substrings of those lengths are then joined to the terms. Both lookups match at most one row, so the cost
    scales with the size of the texts rather than the number of terms.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    terms_with_width = terms.filter(F.col("term") != "").withColumn(
        "width", _floor_power_of_two(F.length("term"))
    )
    # An anchor of width w has at most w term lengths, and there are at most 31 widths.
    anchors = terms_with_width.groupBy(
        scope_col, F.left("term", F.col("width")).alias("anchor")
    ).agg(F.collect_set(F.length("term")).alias("lengths"))
    positions = _extract_anchors(
        texts, passthrough_cols, terms_with_width.agg(F.collect_set("width")).scalar()
    )
    candidates = (
        lookup_join(positions, anchors, [scope_col, "anchor"])
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("ahead"))
        .select(*passthrough_cols, F.left("ahead", F.col("length")).alias("term"))
    )
    return semi_join(candidates, terms, [scope_col, "term"]).distinct()
