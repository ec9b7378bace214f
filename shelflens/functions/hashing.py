"""Deterministic hash-based alternatives to random numbers. Unlike ``rand``, they are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic bucket index from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets))
