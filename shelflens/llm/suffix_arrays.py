"""Per-task routines for substring deduplication: anchor selection, suffix sorting and longest previous factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Consecutive windows with the same anchor are split into runs of about this size, to bound runs in periodic text.
RUN_WINDOWS = 512

_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorHasher:
    """Assigns each window an anchor by winnowing (Schleimer et al., 2003).

    The anchor is the minimum hash over the window's substrings of length ``anchor_bytes``. It depends only on the
    window's bytes, so identical windows have the same anchor. Adjacent windows usually share an anchor, so each text
    has few of them. Hash collisions affect performance but not correctness.
    """

    def __init__(self, window_bytes: int, anchor_bytes: int, seed: int) -> None:
        self.window_bytes = window_bytes
        self.anchor_bytes = anchor_bytes
        rng = np.random.default_rng(seed)
        self.byte_values = rng.integers(0, 2**64, 256, np.uint64)
        base = int(rng.integers(0, 2**60)) * 8 + 5
        size = _CHUNK_WINDOWS + window_bytes
        self.powers = np.cumprod(np.full(size, base, np.uint64))
        self.inverse_powers = np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64))

    def _lowest(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each position and the position of each window's anchor."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            self.byte_values.take(chunk) * self.powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self.inverse_powers[: len(hashes)]
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        hashes_per_window = self.window_bytes - self.anchor_bytes + 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return hashes, (minima & _POSITION_MASK).view(np.int64)

    def runs(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group the windows of the texts delimited by ``bounds`` into consecutive runs that share an anchor.

        Yields arrays of each run's text index, offset, window count, anchor, and anchor occurrence count.
        """
        stops = np.maximum(bounds[1:] - self.window_bytes + 1, bounds[:-1])
        breakpoints = np.column_stack([bounds[:-1], stops]).ravel()
        for chunk_start in range(0, len(data) - self.window_bytes + 1, _CHUNK_WINDOWS):
            hashes, anchor_positions = self._lowest(
                data[chunk_start : chunk_start + _CHUNK_WINDOWS + self.window_bytes - 1]
            )
            is_boundary = np.diff(anchor_positions, prepend=-1) != 0
            is_boundary[
                breakpoints[
                    slice(
                        *np.searchsorted(
                            breakpoints,
                            [chunk_start, chunk_start + len(anchor_positions)],
                        )
                    )
                ]
                - chunk_start
            ] = True
            local_starts = np.flatnonzero(is_boundary)
            sizes = np.diff(local_starts, append=len(anchor_positions))
            anchors = hashes[anchor_positions[local_starts]]
            starts = local_starts + chunk_start
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts < stops[text_indices]
            if not in_bounds.any():
                continue
            text_indices = text_indices[in_bounds]
            sizes = sizes[in_bounds]
            anchors = anchors[in_bounds].view(np.int64)
            offsets = starts[in_bounds] - bounds[text_indices]
            is_new_run = np.diff([text_indices, anchors, offsets // RUN_WINDOWS]).any(
                axis=0
            )
            run_starts = np.flatnonzero(np.append(True, is_new_run))
            n_occurrences = np.diff(run_starts, append=len(text_indices))
            yield text_indices[run_starts], offsets[run_starts], np.add.reduceat(
                sizes, run_starts
            ), anchors[run_starts], n_occurrences


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as indices into ``starts``, and its longest common prefix (LCP) array.

    Each LCP value compares an entry with the previous one. Only the first ``depth`` bytes of each suffix are
    compared, and the order of ties is unspecified.
    """
    suffixes = sliding_window_view(data, depth)
    # Presort by the first 8 bytes as an integer to reduce the work of the slower string sort.
    prefixes = np.zeros((len(starts), 8), np.uint8)
    prefixes[:, :depth] = suffixes[starts, :8]
    prefix_order = np.argsort(prefixes.view(">u8").ravel().astype(np.uint64))
    suffix_array = prefix_order[
        np.argsort(
            suffixes[starts[prefix_order]].view(f"S{depth}").ravel(), kind="stable"
        )
    ]

    lcp = np.zeros(len(starts), np.int32)
    for chunk_start in range(0, len(starts) - 1, _CHUNK_WINDOWS):
        chunk = suffixes[
            starts[suffix_array[chunk_start : chunk_start + _CHUNK_WINDOWS + 1]]
        ]
        mismatches = chunk[1:] != chunk[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[chunk_start + 1 : chunk_start + len(chunk)] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth
        )
    return suffix_array, lcp


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position, or 0 if there is none.

    Uses binary lifting over sparse tables of range minima (widths 1, 2, 4, ...) to skip larger positions.
    """
    levels = [(1, positions, lcp)]
    while levels[-1][2].any():
        width, *tables = levels[-1]
        levels.append(
            (2 * width, *(np.minimum(table, np.roll(table, width)) for table in tables))
        )
    match_lengths = lcp.copy()
    pending = np.flatnonzero((lcp > 0) & (np.roll(positions, 1) > positions))
    query_positions = positions[pending]
    cursors = pending - 1
    running_lcp = lcp[pending]
    for width, min_positions, min_lcp in reversed(levels):
        to_advance = np.flatnonzero(
            (min_positions[cursors] > query_positions) & (running_lcp > 0)
        )
        running_lcp[to_advance] = np.minimum(
            running_lcp[to_advance], min_lcp[cursors[to_advance]]
        )
        cursors[to_advance] = np.maximum(cursors[to_advance] - width, 0)
    match_lengths[pending] = running_lcp
    return match_lengths


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest match that starts at an earlier position.

    The best match is the nearest entry with a smaller position on either side in the suffix array (Crochemore
    and Ilie, 2008).
    """
    positions = suffix_array.astype(np.int32)
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))[::-1]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors
