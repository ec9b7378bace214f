"""Exact edit-distance join of words using the symmetric delete algorithm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.operators.joins import lookup_join

# If two words are within d edits, their prefixes of this length can be made equal by deleting at most d characters
# from each. Indexing only the prefix therefore loses no matches and bounds the number of join keys per word.
INDEXED_LENGTH = 16


def _deletion_variants(word: str, max_edits: int) -> Column:
    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array(F.left(word, F.lit(INDEXED_LENGTH)))
    for _ in range(max_edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.explode(variants)


def edit_distance_join(
    queries: DataFrame, known: DataFrame, scope: str, max_edits: int
) -> DataFrame:
    """Join distinct ``queries`` to ``known`` on ``scope`` where ``word`` is within ``max_edits`` of ``known_word``.

    Adds ``distance``, the Levenshtein distance in code points.
    """
    probes = queries.withColumn("_remainder", _deletion_variants("word", max_edits))
    index = known.withColumn("_remainder", _deletion_variants("known_word", max_edits))
    candidates = lookup_join(index, probes, [scope, "_remainder"]).drop("_remainder")
    with_distance = candidates.withColumn(
        "distance", F.levenshtein("word", "known_word", max_edits)
    )
    return with_distance.filter(F.col("distance") >= 0).distinct()
