"""Column expressions for parsing web server log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.text import matches, null_if_empty

SEARCH_PREFIX = "GET /search?"
BOOK_PAGE_PREFIX = "GET /book/"
UNKNOWN = "unknown"

_METHOD_ROUTE_PATTERN = r"\A([A-Z]+) (/[^/?]*)"


def _extract_after_prefix(request: Column, prefix: str) -> Column:
    return F.when(request.startswith(prefix), F.substr(request, F.lit(len(prefix) + 1)))


def _extract_request_part(request: Column, group: int) -> Column:
    return F.coalesce(
        null_if_empty(F.regexp_extract(request, _METHOD_ROUTE_PATTERN, group)),
        F.lit(UNKNOWN),
    )


def http_method(request: Column) -> Column:
    """Return the HTTP method, or ``unknown`` if the request is malformed."""
    return _extract_request_part(request, 1)


def route(request: Column) -> Column:
    """Return the first path segment, or ``unknown`` if the request is malformed."""
    return _extract_request_part(request, 2)


def viewed_asin(request: Column) -> Column:
    """Return the ASIN of a book page request, or null for other requests."""
    return null_if_empty(_extract_after_prefix(request, BOOK_PAGE_PREFIX))


def search_text(request: Column, field: str) -> Column:
    """Return the query of a ``title`` or ``author`` search, or null for other requests."""
    return _extract_after_prefix(request, f"{SEARCH_PREFIX}{field}=")


def is_ok(response: Column) -> Column:
    """Return whether the status code is a success (2xx) or a redirect (3xx)."""
    return matches(response, r"[23]\d\d")


def is_client_error(response: Column) -> Column:
    """Return whether the status code is 4xx."""
    return matches(response, r"4\d\d")


def is_server_error(response: Column) -> Column:
    """Return whether the status code is 5xx."""
    return matches(response, r"5\d\d")
