"""Plain-Python readers of the raw formats, written independently of the library's expressions."""

from __future__ import annotations

import csv
import json
import re

from shelflens.schemas import REVIEWS

_INTEGER_BITS = {"id": 64, "overall": 32, "unix_review_time": 32}
_RELAXED_TOKEN = re.compile(
    r"""("(?:[^"\\]|\\.)*")|'((?:[^'\\]|\\.)*)'|([A-Za-z_$][\w$]*)(?=\s*:)"""
)


def _parse_integer(text: str, bits: int) -> int | None:
    fits = re.fullmatch("-?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    )
    return int(text) if fits else None


def _parse_csv_fields(record: str) -> list[str]:
    # The csv module ends a record at an unquoted line break, so line breaks pass through it as private characters.
    hidden = record.translate({10: 0xE000, 13: 0xE001})
    try:
        return [
            field.translate({0xE000: 10, 0xE001: 13})
            for field in next(csv.reader([hidden], strict=True))
        ]
    except csv.Error:
        return []


def expected_csv_rows(
    records: list[dict], stored_ids: frozenset = frozenset()
) -> list[dict]:
    seen, judged = set(stored_ids), []
    for record in sorted(records, key=lambda row: row["record_id"]):
        fields = _parse_csv_fields(record["raw_text"])
        review = {
            name: (
                _parse_integer(text, _INTEGER_BITS[name])
                if name in _INTEGER_BITS
                else text or None
            )
            for name, text in zip(REVIEWS.fieldNames(), fields)
        }
        if len(fields) != 10:
            status = "malformed"
        elif fields[0] == "id":
            status = "header"
        elif review["id"] is None or review["asin"] is None:
            status = "no_key"
        else:
            status = "duplicate" if review["id"] in seen else "loaded"
            seen.add(review["id"])
        values = review if status == "loaded" else dict.fromkeys(REVIEWS.fieldNames())
        judged.append({"record_id": record["record_id"], "status": status, **values})
    return judged


def parse_relaxed_json(text: str):
    """The value of a JSON text with single quotes and bare names; ``None`` if it is broken."""

    def strict(token: re.Match) -> str:
        content = token[1][1:-1] if token[1] else token[3] or token[2]
        return (
            '"'
            + re.sub(
                r'\\.|"', lambda it: {"\\'": "'", '"': '\\"'}.get(it[0], it[0]), content
            )
            + '"'
        )

    try:
        return json.loads(_RELAXED_TOKEN.sub(strict, text))
    except ValueError:
        return None


def _typed_or_none(kind: type, value):
    return value if type(value) is kind else None


def _get_object(document: dict, name: str) -> dict:
    return _typed_or_none(dict, document.get(name)) or {}


def _parse_price(value) -> float | None:
    readable = type(value) in (int, float) or (
        type(value) is str and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return float(value) if readable else None


def expected_book_rows(lines: list[dict]) -> list[dict]:
    judged = []
    for line in sorted(lines, key=lambda row: row["line_id"]):
        if line["raw_text"].strip():
            parsed = _typed_or_none(dict, parse_relaxed_json(line["raw_text"]))
            book = parsed or {}
            ranks = [
                rank
                for rank in _get_object(book, "salesRank").values()
                if rank is not None
            ]
            judged.append(
                {
                    "line_id": line["line_id"],
                    "status": "corrupt" if parsed is None else "loaded",
                    "oid": _get_object(book, "_id").get("$oid"),
                    **{
                        name: book.get(name)
                        for name in ("asin", "title", "description", "brand")
                    },
                    "price": _parse_price(book.get("price")),
                    "im_url": book.get("imUrl"),
                    "categories": _typed_or_none(list, book.get("categories")),
                    "also_bought": _get_object(book, "related").get("also_bought"),
                    "best_rank": min(ranks, default=None),
                }
            )
    return judged


def _parse_array_elements(files: list[dict], kind: str):
    for file in sorted(files, key=lambda row: row["file_id"]):
        if file["file_kind"] == kind:
            array = _typed_or_none(list, parse_relaxed_json(file["raw_text"]))
            whole = array is not None and all(
                type(element) is dict for element in array
            )
            for number, element in enumerate(array, 1) if whole else [(0, {})]:
                status = "loaded" if whole else "corrupt"
                yield {
                    "file_id": file["file_id"],
                    "element_no": number,
                    "status": status,
                }, element


def expected_log_rows(files: list[dict]) -> list[dict]:
    return [
        {
            **place,
            "id": _parse_integer(str(_typed_or_none(int, record.get("id"))), 64),
            "logged_at": record.get("timestamp"),
            "request": record.get("request"),
            "response": (
                None if record.get("response") is None else str(record["response"])
            ),
        }
        for place, record in _parse_array_elements(files, "request_logs")
    ]


def expected_detail_rows(files: list[dict]) -> list[dict]:
    seen, judged = set(), []
    for place, record in _parse_array_elements(files, "book_details"):
        oid = _get_object(record, "_id").get("$oid")
        if oid is not None and oid in seen:
            place["status"] = "duplicate"
        seen.add(oid)
        fields = {
            name: record.get(name) for name in ("asin", "book_title", "author_names")
        }
        judged.append({**place, "oid": oid, **fields})
    return judged
