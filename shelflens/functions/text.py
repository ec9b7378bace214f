"""Column expressions for tokenizing, measuring and normalizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches space and U+0009 to U+000D. A non-breaking space is treated as part of a word.
WHITESPACE_PATTERN = r"\s+"

# Null review text is treated as a single space when computing metrics.
MISSING_TEXT = " "


def words(text: Column | str) -> Column:
    """Split on runs of whitespace, preserving case, punctuation and leading or trailing empty tokens."""
    return F.split(text, WHITESPACE_PATTERN)


def word_pairs(text: Column | str) -> Column:
    """Return the bigrams of the non-empty words, each joined by a space."""

    def build_bigrams(tokens: Column) -> Column:
        return F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda word, i: F.concat(F.get(tokens, i), F.lit(" "), word),
        )

    return F.flatten(
        F.transform(F.array(F.array_remove(words(text), "")), build_bigrams)
    )


def tokenize_words(text: Column | str) -> Column:
    """Extract lowercase tokens of letters, digits and apostrophes for use as model features."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))),
        F.lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}']*"),
        0,
    )


def fill_null_text(text: Column | str) -> Column:
    """Replace null text with :data:`MISSING_TEXT`."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def review_length(text: Column | str) -> Column:
    """Return the number of spaces plus one. Unlike in :func:`words`, every space is a delimiter and tabs are not."""
    filled = fill_null_text(text)
    return F.octet_length(filled) - F.octet_length(F.replace(filled, F.lit(" "))) + 1


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def null_if_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", text)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse repeated spaces and trim it, for comparing names and titles."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Return whether the text contains the literal ``substring`` after lowercasing both."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements sequentially, in the order given."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
