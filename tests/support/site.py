"""Pure-Python reference calculations over the site's tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np

from tests.support.tables import load_rows


def words(text: str | None) -> list[str]:
    return [] if text is None else re.split("[ \t-\r]+", text)


def length(text: str | None) -> int:
    return 2 if text is None else text.count(" ") + 1


def main_genres(data_dir: str) -> dict[str, str | None]:
    books = sorted(load_rows(data_dir, "books"), key=lambda book: book["oid"])
    first_paths = {
        book["asin"]: (book["categories"] or [None])[0]
        for book in books
        if book["asin"] is not None
    }
    return {asin: path[-1] if path else None for asin, path in first_paths.items()}


def price_length_points(data_dir: str) -> np.ndarray:
    lengths = defaultdict(list)
    for review in load_rows(data_dir, "reviews"):
        if review["asin"] is not None:
            lengths[review["asin"]].append(length(review["review_text"]))
    books = [
        book
        for book in load_rows(data_dir, "books")
        if 0 < (book["price"] or 0) < math.inf
    ]
    return np.array(
        [
            (np.float32(b["price"]), np.mean(lengths[b["asin"]]))
            for b in books
            if b["asin"] in lengths
        ]
    )
