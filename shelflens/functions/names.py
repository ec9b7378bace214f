"""Quoting for identifiers that come from data or a database and may contain any character."""

from __future__ import annotations


def quote_identifier(*parts: str) -> str:
    """Build a multipart Spark identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
