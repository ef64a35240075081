"""Batches of texts in a flat buffer, for numpy operations vectorized over many documents."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Masks selecting the first 0 to 8 bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int], inverted: bool = False) -> bytes:
    """Build a lookup table for `Texts.matches` from a set of byte values."""
    members = set(byte_values)
    return bytes((value in members) != inverted for value in range(256))


NON_WHITESPACE_BYTE_CLASS = byte_class(WHITESPACE_BYTES, inverted=True)


class Spans(NamedTuple):
    """Byte ranges in a buffer. Spans `bounds[i]:bounds[i + 1]` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class Texts:
    """A batch of UTF-8 texts, where text i is `raw[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, raw: bytes, bounds: np.ndarray):
        self.raw = raw
        self.bounds = bounds
        self.data = np.frombuffer(raw, np.uint8)

    @classmethod
    def of(cls, column: pa.Array, before: bytes = b"", after: bytes = b"") -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty.

        Each value is prefixed with `before` and suffixed with `after`.
        """
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if before or after:
            prefix, suffix, separator = (
                pa.scalar(value, column.type) for value in (before, after, b"")
            )
            column = pc.binary_join_element_wise(prefix, column, suffix, separator)
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def matches(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return segment_sum(self.matches(lookup_table), self.bounds)

    def runs(self, mask: np.ndarray) -> Spans:
        """Find maximal runs of bytes selected by `mask`, such as words, within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy binary array of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def slices(self, spans: Spans, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the spans at `indices`, or of all spans by default."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.raw))
        span_indices = np.arange(len(spans.starts)) if indices is None else indices
        return self.between(offsets).take(2 * span_indices)

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack ranges of at most eight bytes into little-endian 64-bit integers."""
        return sliding_uint64_windows(self.raw)[starts] & PREFIX_BYTE_MASKS[lengths]


def sliding_uint64_windows(raw: bytes) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset as a little-endian integer."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning their integer codes and the distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The offsets must cover all values."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    texts = Texts(values.tobytes(), offsets * values.itemsize)
    return texts.between(texts.bounds)
