"""Deterministic train/holdout splits. Assignment depends only on a row's key, so it is stable across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out_review() -> Column:
    """Return a ``held_out`` flag that is true for 1/5 of the reviews."""
    return (F.col("id") % 5 == 0).alias("held_out")


def held_out_book() -> Column:
    """Return a ``held_out`` flag that is true for 3/16 of the books."""
    return F.coalesce(F.col("oid").rlike(r"[012]\z"), F.lit(False)).alias("held_out")
