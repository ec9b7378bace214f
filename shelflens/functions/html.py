"""Title and author extraction from scraped product pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.text import WHITESPACE_PATTERN, null_if_empty, replace_each

# An unclosed element captures nothing and consumes the rest of the page, so the page is scanned only once.
TITLE_PATTERN = r'(?s)<span id="book-title">(?:(.*?)</span>|.*+)'
AUTHOR_PATTERN = r'(?s)<a class="author"(?:[^>]*+>(.*?)</a>|.*+)'

# The ampersand comes last, so that "&amp;lt;" is decoded once, to "&lt;".
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def _clean_html_text(markup: Column) -> Column:
    return F.trim(
        F.regexp_replace(replace_each(markup, _ENTITIES), WHITESPACE_PATTERN, " ")
    )


def extract_first_text(html: Column, pattern: str) -> Column:
    """Return the cleaned text captured by the first match of ``pattern``, or null if it is missing or empty."""
    return null_if_empty(_clean_html_text(F.regexp_extract(html, pattern, 1)))


def extract_joined_texts(html: Column, pattern: str) -> Column:
    """Return all cleaned, non-empty captures of ``pattern`` joined by commas, or null if there are none."""
    texts = F.transform(F.regexp_extract_all(html, F.lit(pattern), 1), _clean_html_text)
    return null_if_empty(F.array_join(F.array_remove(texts, ""), ", "))
