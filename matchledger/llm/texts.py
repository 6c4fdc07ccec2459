"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Word separators: either whitespace only, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one buffer. Each is followed by a line feed, so no word spans two texts."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.cast(pa.large_binary()).combine_chunks()
        texts = column.cast(pa.large_binary()).fill_null(b"")
        line_feed = pa.scalar(b"\n", texts.type)
        (joined,) = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(texts)], texts), line_feed
        )
        data = joined.as_py() + b"\n" if len(texts) else b""
        return cls(data, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1))

    @classmethod
    def joining(cls, texts: Iterable[bytes]) -> Texts:
        """Build from an iterable of byte strings."""
        return cls.of(pa.array(list(texts), pa.large_binary()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """Each text's length in bytes."""
        return np.diff(self.offsets) - 1

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def is_any_of(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        positions = np.flatnonzero(self.is_any_of(byte_values))
        return positions.searchsorted(self.offsets[1:] - 1) - positions.searchsorted(
            self.offsets[:-1]
        )

    def in_code_points(self, *positions: np.ndarray) -> list[np.ndarray]:
        """Convert byte offsets in the buffer to code point offsets."""
        continuation_offsets = np.flatnonzero(self.codes >> 6 == 2)
        return [
            offsets - continuation_offsets.searchsorted(offsets)
            for offsets in positions
        ]

    def split(self, separators: bytes) -> Words:
        """Split the texts into words on runs of ``separators``, which must include line feed."""
        boundaries = np.flatnonzero(np.diff(self.is_any_of(separators), prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            self.data, separators, starts, ends, starts.searchsorted(self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """The byte spans of words, with ``offsets`` giving the range of words in each text."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spelt(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets_buffer = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        data_buffer = pa.py_buffer(self.data.translate(None, self.separators))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.spelt().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window of ``width`` words.

        A text with at least one but fewer than ``width`` words yields a single window.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return concat_ranges(self.offsets[:-1], counts), parent_indices(
            lengths_to_offsets(counts)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at its text's end."""
        positions = np.arange(len(self)) + self.owners() * (width - 1)
        padded = np.zeros(len(self) + len(self.offsets) * (width - 1), np.uint64)
        padded[positions] = self.hashes()
        rolling_hashes = padded.copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes[:-offset] += padded[offset:]
        return mix64(rolling_hashes[positions])


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans may have any length."""
    windows = uint64_windows(data)
    lengths = ends - starts

    def hash_chunk(
        start: np.ndarray, remaining: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (windows[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + salt.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts, lengths, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunk(
        starts[span_indices] + chunk_offsets,
        lengths[span_indices] - chunk_offsets,
        -chunk_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def chunk_slices(
    column: pa.Array | pa.ChunkedArray, size_bytes: int
) -> Iterator[slice]:
    """Yield row slices that split a text column into chunks of about ``size_bytes`` each."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0)) + 1
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // size_bytes)):
        yield slice(int(start), int(start + length))
