"""Minimizer-based suffix selection, and detection of repeated windows from the sorted suffixes.

Every window of `length` bytes selects an anchor (its minimizer): the position in its first five
sixths whose following bytes have the smallest hash. Equal windows select the same relative offset,
and adjacent windows usually share an anchor. Only suffixes at anchors need sorting, about one in
170 for 400-byte windows. Each is truncated after its last window and stores its left context back
to its first window. Two equal windows therefore always produce two suffixes that match across the
window, on both sides of the anchor.

The *core* of a suffix is the prefix contained in every window that could have selected it. Only
suffixes with the same core need to be compared. A core is *hot* if many distinct suffixes share it,
for example at the boundary of a passage quoted by a third of all documents. To reduce skew, its
windows are split among more closely spaced anchors whose longer cores distinguish them,
recursively down to single windows.

Text with a short period, such as a long line of dashes, has an anchor in every period. These are
duplicates with identical bytes, so one per window length is enough to cover them all.
"""

from bisect import bisect_left
from collections.abc import Container, Iterable, Iterator
from operator import attrgetter

import numpy as np

from cupel.llm.sorted_runs import Entry, common_prefix
from cupel.llm.texts import PREFIX_BYTE_MASKS, Texts, sliding_uint64_windows

# (document row key, start, end) of a repeated byte range.
RepeatRange = tuple[bytes, int, int]

# A buffer position and the start offsets of the first and last windows that selected it.
Anchor = tuple[int, int, int]

# End offsets of the row key and document position in a suffix payload. The left context follows.
_ROW_KEY, _PLACE = 16, 20

# Minimum number of equally spaced anchors in a batch before that spacing is tested as a period.
_PERIODIC_ANCHORS = 16

_ANCHORS_PER_SPLIT = 4
_POSITION_BITS = 24
_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class SuffixExtractor:
    """Extracts suffixes for `length`-byte windows. A key is the split level followed by the text."""

    def __init__(self, length: int, hot_cores: Iterable[bytes] = ()):
        if not 1 <= length < 1 << (_POSITION_BITS - 1):
            raise ValueError(f"can't look for repeats of {length} bytes")
        self.length = length
        self.hot = frozenset(hot_cores)
        # Maximum number of consecutive windows that can share an anchor, per split level.
        self.reaches = [length - length // 6]
        while self.reaches[-1] > 1:
            self.reaches.append(-(-self.reaches[-1] // _ANCHORS_PER_SPLIT))
        self.core_sizes = [length - max_windows + 2 for max_windows in self.reaches]

    def core(self, key: bytes) -> bytes:
        """Return the key prefix that a suffix shares with all of its candidate matches."""
        return key[: self.core_sizes[key[0]]]

    def anchors(self, texts: Texts) -> Iterator[tuple[int, Anchor]]:
        """Yield (document index, anchor) for all windows, skipping redundant periodic anchors."""
        for offset in range(0, len(texts.raw) - self.length + 1, _WINDOWS_PER_BATCH):
            chunk = texts.raw[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
            minimizers = self._picks(chunk)
            low, high = np.searchsorted(
                texts.bounds, [offset, offset + len(minimizers)]
            )
            change_points = offset + np.flatnonzero(np.diff(minimizers, prepend=-1))
            first_windows = np.union1d(change_points, texts.bounds[low:high])
            doc_indices = np.searchsorted(texts.bounds, first_windows, "right") - 1
            last_windows = np.append(first_windows[1:], offset + len(minimizers)) - 1
            last_windows = np.minimum(
                last_windows, texts.bounds[doc_indices + 1] - self.length
            )
            candidates = np.column_stack(
                [
                    doc_indices,
                    offset + minimizers[first_windows - offset],
                    first_windows,
                    last_windows,
                ]
            )
            for doc_index, *anchor in self._thinned(
                texts.data, candidates[first_windows <= last_windows]
            ).tolist():
                yield doc_index, anchor

    def entries(
        self, texts: Texts, row_keys: list[bytes]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield (key, payload) for every suffix to be sorted."""
        raw, doc_starts = texts.raw, texts.bounds.tolist()
        for doc_index, anchor in self.anchors(texts):
            for key, position, first in self.split(raw, anchor):
                header = row_keys[doc_index] + (
                    position - doc_starts[doc_index]
                ).to_bytes(4, "big")
                yield key, header + raw[first:position]

    def split(
        self, raw: bytes, anchor: Anchor, level: int = 0
    ) -> list[tuple[bytes, int, int]]:
        """Return an anchor's suffixes as (key, position, first window), splitting hot cores."""
        position, first, last = anchor
        key = bytes((level,)) + raw[position : last + self.length]
        if not self.hot or key[: self.core_sizes[level]] not in self.hot:
            return [(key, position, first)]
        children = self._closer_anchors(anchor, level)
        return [
            suffix for child in children for suffix in self.split(raw, child, level + 1)
        ]

    def final(self, raw: bytes, anchor: Anchor) -> Iterator[tuple[bytes, bytes]]:
        """Yield (core, left context + key) for each suffix returned by `split`."""
        for key, position, first in self.split(raw, anchor):
            yield self.core(key), raw[first:position] + key

    def divisible(
        self,
        raw: bytes,
        anchor: Anchor,
        level: int = 0,
        among: Container[bytes] | None = None,
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield (core, window bytes) for every splittable core, starting at `level`.

        If `among` is given, yield nothing unless it contains the initial core.
        """
        position, first, last = anchor
        core = self.core(bytes((level,)) + raw[position : last + self.length])
        if self.reaches[level] > 1 and (among is None or core in among):
            yield core, raw[first : last + self.length]
            for child in self._closer_anchors(anchor, level):
                yield from self.divisible(raw, child, level + 1)

    def repeats(self, entries: Iterable[Entry]) -> Iterator[RepeatRange]:
        """Yield the repeat range, if any, around each anchor, given all suffixes in sorted order."""
        group: list[Entry] = []
        for entry in entries:
            if entry[0] < self.core_sizes[entry[1][0]]:
                if len(group) > 1:
                    yield from _find_repeats_in_group(group, self.length)
                group = []
            group.append(entry)
        yield from _find_repeats_in_group(group, self.length)

    def _closer_anchors(self, anchor: Anchor, level: int) -> Iterator[Anchor]:
        position, first, last = anchor
        stride = self.reaches[level + 1]
        for child_pos in range(position, first - 1, -stride):
            if child_pos - stride < last:
                yield child_pos, max(first, child_pos - stride + 1), min(
                    last, child_pos
                )

    def _thinned(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Drop redundant periodic anchors from (document index, *anchor) rows.

        Each chain of duplicates keeps its endpoints and enough interior anchors to cover it.
        """
        deltas = np.diff(anchors, axis=0)
        is_shifted = (deltas[:, 0] == 0) & (deltas[:, 1:] == deltas[:, 1:2]).all(axis=1)
        shifts = np.where(is_shifted, deltas[:, 1], 0)
        periods = np.flatnonzero(np.bincount(shifts[is_shifted]) >= _PERIODIC_ANCHORS)
        if not len(periods):
            return anchors
        starts = anchors[:, 2] - anchors[0, 2]
        ends = anchors[:, 3] - anchors[0, 2] + self.length
        chunk = data[anchors[0, 2] :][: ends[-1]]
        equals_next = np.zeros(len(shifts), bool)
        for period in periods:
            mismatches = np.flatnonzero(chunk[:-period] != chunk[period:])
            indices = np.flatnonzero(shifts == period)
            equals_next[indices] = mismatches.searchsorted(
                starts[indices]
            ) == mismatches.searchsorted(ends[indices])
        starts_new_interval = np.diff(starts // self.length)[:-1] > 0
        is_redundant = equals_next[:-1] & equals_next[1:] & ~starts_new_interval
        return np.delete(anchors, 1 + np.flatnonzero(is_redundant), axis=0)

    def _picks(self, raw: bytes) -> np.ndarray:
        """Return each window's minimizer: the leftmost position with the smallest hash."""
        num_candidates = self.reaches[0]
        max_hash_bytes = self.core_sizes[0] - 1
        hashed_bytes = min(max_hash_bytes, 8)
        hashes = (
            sliding_uint64_windows(raw) & PREFIX_BYTE_MASKS[hashed_bytes]
        ) * _HASH_MULTIPLIER
        while 2 * hashed_bytes <= max_hash_bytes:
            hashes = (
                (hashes[:-hashed_bytes] >> 29) + hashes[hashed_bytes:]
            ) * _HASH_MULTIPLIER
            hashed_bytes *= 2
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return minima[: len(raw) - self.length + 1].view(np.int64) & (
            (1 << _POSITION_BITS) - 1
        )


def deduplicate_suffixes(
    entries: Iterable[Entry], repeat_ranges: list[RepeatRange]
) -> Iterator[Entry]:
    """Deduplicate a run by key and left context.

    Every occurrence of a duplicated suffix, including the first, is appended to `repeat_ranges`.
    This prevents copies of a document or passage from skewing a single bucket.
    """
    pending: dict[bytes, bytes | None] = {}
    for entry in entries:
        lcp, key, payload = entry
        if lcp < len(key):
            pending = {}
        left_context = payload[_PLACE:]
        if left_context not in pending:
            pending[left_context] = payload
            yield entry
            continue
        for duplicate in filter(None, (pending[left_context], payload)):
            repeat_ranges.append(
                _to_repeat_range(duplicate, len(left_context), len(key) - 1)
            )
        pending[left_context] = None


def _to_repeat_range(payload: bytes, backward: int, forward: int) -> RepeatRange:
    position = int.from_bytes(payload[_ROW_KEY:_PLACE], "big")
    return payload[:_ROW_KEY], position - backward, position + forward


class _RepeatExtent:
    """The longest known match lengths of a suffix, backward and forward from its anchor."""

    __slots__ = ("payload", "leftwards", "backward", "forward")

    def __init__(self, payload: bytes):
        self.payload = payload
        self.leftwards = payload[: _PLACE - 1 : -1]
        self.backward = self.forward = 0


def _find_repeats_in_group(group: list[Entry], length: int) -> Iterator[RepeatRange]:
    """Find repeat ranges among suffixes sharing a core, in O(n log n) comparisons, not all pairs.

    Adjacent intervals of the group are merged in descending LCP order, so all their members match
    at least that far forward. Each interval stays sorted by reversed left context, so the best
    backward match is always a neighbour. The smaller interval is inserted into the larger one.
    """
    extents = [_RepeatExtent(payload) for _, _, payload in group]
    # Map both endpoints of each interval to (first index, last index, members).
    intervals = {
        index: (index, index, [extent]) for index, extent in enumerate(extents)
    }
    for boundary in sorted(range(1, len(group)), key=lambda index: -group[index][0]):
        forward = group[boundary][0] - 1
        (low, _, left), (_, high, right) = intervals.pop(boundary - 1), intervals.pop(
            boundary
        )
        smaller, larger = sorted((left, right), key=len)
        for extent in smaller:
            insert_index = bisect_left(
                larger, extent.leftwards, key=attrgetter("leftwards")
            )
            for neighbour in larger[max(insert_index - 1, 0) : insert_index + 1]:
                backward = common_prefix(extent.leftwards, neighbour.leftwards)
                if backward + forward >= length:
                    for matched in (extent, neighbour):
                        matched.backward = max(matched.backward, backward)
                        matched.forward = max(matched.forward, forward)
            larger.insert(insert_index, extent)
        intervals[low] = intervals[high] = (low, high, larger)
    return (
        _to_repeat_range(extent.payload, extent.backward, extent.forward)
        for extent in extents
        if extent.forward
    )
