"""Suffix array over a shard of texts small enough to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from roomtide.llm.blocks import lengths_to_offsets, concat_ranges, mix64

# Two ranks and a position are packed into one 63-bit sort key, which limits the shard size.
_POSITION_BITS = 21
_PREFIX_BYTES = 5
_WORD_BYTES = 8
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - _PREFIX_BYTES


class Shard:
    """A buffer of concatenated texts. A *window* is a span of ``width`` bytes within one text."""

    def __init__(self, texts: Sequence[bytes], width: int) -> None:
        self.width = width
        self.offsets = lengths_to_offsets([len(text) for text in texts])
        self.size = int(self.offsets[-1])
        if not width <= self.size <= MAX_SHARD_BYTES:
            raise ValueError(
                f"a shard holds {width} to {MAX_SHARD_BYTES} bytes, not {self.size}"
            )
        self._bytes = np.frombuffer(b"".join([*texts, bytes(_WORD_BYTES)]), np.uint8)
        self._words = np.ndarray(self.size + 1, "<u8", self._bytes, strides=1).copy()
        tail_lengths = np.minimum(np.diff(self.offsets), width - 1)
        self.starts_window = np.ones(self.size, bool)
        self.starts_window[
            concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)
        ] = False

    @cached_property
    def suffixes(self) -> np.ndarray:
        """The suffix array: all positions, sorted by their suffix.

        Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Each pass
        doubles the sorted depth using the rank of the second half, and re-sorts only tied groups.
        """
        slots = np.arange(self.size)
        # Positions past the end rank below all others, so that a shorter suffix comes first.
        rank = np.concatenate([slots, np.arange(_PREFIX_BYTES)[::-1]])
        prefixes = self._words[:-1].byteswap() >> np.uint64(
            8 * (_WORD_BYTES - _PREFIX_BYTES)
        )
        keys = prefixes.view(np.int64) << _POSITION_BITS | slots
        depth = _PREFIX_BYTES
        while len(keys):
            keys.sort()
            positions = keys & ((1 << _POSITION_BITS) - 1)
            groups = keys >> _POSITION_BITS
            is_boundary = np.concatenate([[True], groups[1:] != groups[:-1], [True]])
            rank[positions] = ranks = (
                np.maximum.accumulate(slots * is_boundary[:-1]) + _PREFIX_BYTES
            )
            tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            slots, positions = slots[tied], positions[tied]
            keys = (
                ranks[tied] << _POSITION_BITS | rank[positions + depth]
            ) << _POSITION_BITS | positions
            depth *= 2
        suffix_array = np.empty(self.size, np.int64)
        suffix_array[rank[: self.size] - _PREFIX_BYTES] = np.arange(self.size)
        return suffix_array

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the bytes each sorted suffix shares with its predecessor.

        Kasai et al., 2001: in text order a match never ends earlier than the previous one. A match
        that continues the previous one therefore has the same end and needs no comparison.
        """
        predecessor = np.empty(self.size, np.int64)
        predecessor[self.suffixes] = np.concatenate([[self.size], self.suffixes[:-1]])
        matched = self._bytes[: self.size - 1] == self._bytes[predecessor[:-1]]
        continues_match = matched & (predecessor[1:] == predecessor[:-1] + 1)
        starts = np.flatnonzero(np.concatenate([[True], ~continues_match]))
        ends = np.zeros(self.size, np.int64)
        ends[starts] = starts + self._match_lengths(starts, predecessor[starts])
        return np.maximum.accumulate(ends)[self.suffixes] - self.suffixes

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of the positions whose window also occurs elsewhere in this shard."""
        matches_previous = np.append(self.common_prefixes() >= self.width, False)
        slots = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
        group_ids = np.cumsum(~matches_previous[slots])
        positions = self.suffixes[slots]
        # Exclude matches that cross a text boundary, which sort among the valid windows.
        valid = self.starts_window[positions]
        group_ids = group_ids[valid]
        positions = positions[valid]
        repeated = np.zeros(self.size, bool)
        repeated[positions[np.bincount(group_ids)[group_ids] > 1]] = True
        return repeated

    def shared_windows(self, other: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Look up another shard's windows in this suffix array by binary search.

        Returns two aligned arrays of positions: the first match in this shard (in suffix order),
        and every window in ``other`` that has a match.
        """
        own_starts = self.suffixes[self.starts_window[self.suffixes]]
        other_starts = np.flatnonzero(other.starts_window)
        sorted_windows = self._windows()[own_starts]
        queries = other._windows()[other_starts]
        slots = np.minimum(
            np.searchsorted(sorted_windows, queries), len(own_starts) - 1
        )
        found = sorted_windows[slots] == queries
        return own_starts[slots[found]], other_starts[found]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and count of each run of windows sharing an anchor.

        A window's anchor is its minimizer: the minimum hash of its ``length``-byte substrings.
        Identical windows always share an anchor, and adjacent windows usually do.
        """
        hashes = mix64(self._words[: self.size - _WORD_BYTES + 1].copy())
        covered = _WORD_BYTES
        while covered < length:
            step = min(covered, length - covered)
            hashes = mix64(hashes[:-step].copy()) + hashes[step:]
            covered = covered + step
        n_substrings, covered = self.width - length + 1, 1
        while covered < n_substrings:
            step = min(covered, n_substrings - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step

        valid = self.starts_window[: len(hashes)]
        changes = (hashes[1:] != hashes[:-1]) | (valid[1:] != valid[:-1])
        edges = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(hashes)]])
        starts = edges[:-1][valid[edges[:-1]]]
        ends = edges[1:][valid[edges[:-1]]]
        # The anchor never changes in periodic text, so split runs at the normal maximum length.
        n_chunks = -((starts - ends) // n_substrings)
        starts = np.repeat(starts, n_chunks) + n_substrings * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        counts = np.minimum(np.repeat(ends, n_chunks) - starts, n_substrings)
        return hashes[starts].view(np.int64), starts, counts

    def spans(self, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convert runs of windows to text indices, byte offsets in the text and byte lengths."""
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        local_starts = starts - self.offsets[text_indices]
        return text_indices, local_starts, counts + self.width - 1

    def _windows(self) -> np.ndarray:
        return np.ndarray(
            self.size - self.width + 1, f"S{self.width}", self._bytes, strides=1
        )

    def _match_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = self.size - np.maximum(left, right)
        lengths = self._equal_bytes(left, right).astype(np.int64)
        active = np.flatnonzero((lengths == _WORD_BYTES) & (max_lengths > _WORD_BYTES))
        while len(active) > 32:
            n_equal = self._equal_bytes(
                left[active] + lengths[active], right[active] + lengths[active]
            )
            lengths[active] += n_equal
            active = active[
                (n_equal == _WORD_BYTES) & (lengths[active] < max_lengths[active])
            ]
        for pair in active:
            left_bytes, right_bytes = (
                self._bytes[starts[pair] :][: max_lengths[pair]]
                for starts in (left, right)
            )
            lengths[pair] = np.argmax(np.append(left_bytes != right_bytes, True))
        return np.minimum(lengths, max_lengths)

    def _equal_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = self._words[left] ^ self._words[right]
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]
