"""Match a weighted lexicon against texts that may contain obfuscated words."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from itertools import accumulate

import ahocorasick

# Pairs of a Cyrillic or Greek letter and the Latin letter it resembles.
HOMOGLYPHS = (
    "аa сc ԁd еe һh іi јj кk оo рp ѕs уy хx АA ВB СC ЕE НH ІI ЈJ КK МM ОO РP ЅS ТT ХX "
    "αa ιi κk νv οo ρp τt υu ΑA ΒB ΕE ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΧX ΥY ΖZ"
)
# Pairs of a leetspeak digit or symbol and the letter it represents.
LEET_SUBSTITUTIONS = "0o 1i 3e 4a 5s 7t @a $s"

STEM_WILDCARD = "*"

_HOMOGLYPH_TABLE = str.maketrans(dict(HOMOGLYPHS.split()))
_LEET_TABLE = str.maketrans(dict(LEET_SUBSTITUTIONS.split()))
_SPECIAL_CHARS_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]+")
_LEET_PATTERN = re.compile(r"[0-9@$]+")
_ALNUM_ONLY_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _normalize_special_chars(match: re.Match) -> str:
    """Map homoglyphs to Latin letters, remove invisible format characters and replace other symbols with spaces."""
    char_categories = (
        (char, unicodedata.category(char))
        for char in match[0].translate(_HOMOGLYPH_TABLE)
    )
    return "".join(
        char if category[0] in "LMN" else " "
        for char, category in char_categories
        if category != "Cf"
    )


def _normalize_leetspeak(match: re.Match) -> str:
    """Decode digits adjacent to a letter, and symbols only before one: ``l0s3r`` and ``$cum``, but not ``455``."""
    text, run = match.string, match[0]
    if text[match.end() : match.end() + 1].isalpha():
        return run.translate(_LEET_TABLE)
    return (
        run.rstrip("@$").translate(_LEET_TABLE)
        if text[match.start() - 1 : match.start()].isalpha()
        else run
    )


def normalize_and_tokenize(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words after normalizing styled letters, homoglyphs and leetspeak."""
    normalized = _SPECIAL_CHARS_PATTERN.sub(
        _normalize_special_chars,
        unicodedata.normalize("NFKC", text.decode(errors="replace")),
    )
    return (
        _LEET_PATTERN.sub(_normalize_leetspeak, normalized)
        .lower()
        .encode()
        .translate(_ALNUM_ONLY_TABLE)
        .split()
    )


def _join_and_pad(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode()


class LexiconMatcher:
    """An Aho-Corasick automaton that matches terms and exception phrases on word boundaries.

    A term ending in :data:`STEM_WILDCARD` also matches any word with that prefix.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := normalize_and_tokenize(term.encode()):
                pattern = (
                    _join_and_pad(words)[:-1]
                    if term.endswith(STEM_WILDCARD)
                    else _join_and_pad(words)
                )
                self.automaton.add_word(
                    pattern, (len(pattern), len(pattern.strip()), weight)
                )
        self.automaton.make_automaton()

    def weigh(self, text: bytes) -> tuple[int, int, float]:
        """Return the word count, the number of hits outside exception phrases, and the total weight of those hits.

        When several terms start at the same word, only the one with the highest weight counts.
        """
        words = normalize_and_tokenize(text)
        hits = []
        exception_spans = []
        for last_index, (length, stripped_length, weight) in (
            self.automaton.iter(_join_and_pad(words)) if len(self.automaton) else ()
        ):
            start = last_index - length + 1
            if weight is None:
                exception_spans.append((start, start + stripped_length))
            else:
                hits.append((start, start + stripped_length, weight))
        exception_spans.sort()
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        max_weight_by_start: dict[int, float] = {}
        for start, end, weight in hits:
            if end > max_ends[bisect_right(starts, start)]:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return (
            len(words),
            len(max_weight_by_start),
            float(sum(max_weight_by_start.values())),
        )
