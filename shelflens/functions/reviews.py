"""Column expressions for review votes and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.times import utc_date

# "[a, b]": a of b voters found the review helpful.
_VOTES_PATTERN = r"\A\[(\d{1,9}), (\d{1,9})\]\z"


def votes(helpful: Column | str) -> Column:
    """Parse a ``(helpful_votes, total_votes)`` struct. Return null if malformed or helpful votes exceed the total."""
    upvotes, total = (
        F.regexp_extract(helpful, _VOTES_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return F.when(
        upvotes <= total,
        F.struct(upvotes.alias("helpful_votes"), total.alias("total_votes")),
    )


def review_day(unix_review_time: Column) -> Column:
    """Return the UTC review date, or null for a non-positive timestamp, which means the time is unknown."""
    return F.when(unix_review_time > 0, utc_date(F.timestamp_seconds(unix_review_time)))
