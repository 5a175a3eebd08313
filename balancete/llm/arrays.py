"""Vectorised text processing within a Spark task: batch slicing, tokenisation and n-gram hashing.

A batch of texts is stored as one flat array with `offsets`: text `i` spans `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are about 20x the size of the input text, so this keeps a slice close to the CPU cache size.
SLICE_BYTES = 256 << 10

# The odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

SPACE = ord(" ")

# Tables for `bytes.translate` that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([code]).isspace() else code for code in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else SPACE for code in range(256)
).lower()


class Ragged(NamedTuple):
    """A ragged array with one variable-length row of values per text."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row (text) index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def runs(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.runs():
            row.sort()
        is_first_occurrence = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first_occurrence[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first_occurrence)

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit hashes to Arrow lists of signed integers, since Spark has no unsigned types."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, include_initial=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about `SLICE_BYTES` each. Even empty texts add a fixed overhead."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def flatten_to_bytes(texts: list[bytes], table: bytes) -> Ragged:
    """Concatenate the texts, each followed by a newline, and translate the bytes with `table`."""
    joined = b"\n".join([*texts, b""]).translate(table)
    return Ragged(
        np.frombuffer(joined, np.uint8),
        sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
    )


def hash_tokens(text_bytes: Ragged, separator: int = SPACE) -> Ragged:
    """Split the output of `flatten_to_bytes` on `separator` and hash each token to 64 bits, in 8-byte chunks."""
    boundaries = np.flatnonzero(np.diff(text_bytes.values != separator, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    padded = np.append(text_bytes.values, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(text_bytes.values), "<u8", padded, strides=(1,))[
        chunk_starts
    ]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return Ragged(
        Ragged(mix64(chunks + remaining_bytes * GOLDEN_GAMMA), chunk_offsets).sums(),
        np.searchsorted(starts, text_bytes.offsets),
    )


def hash_ngrams(words: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Hash each text's word n-grams. With `keep_short`, a non-empty text of fewer than `n` words gets one hash."""
    n_words = len(words.values)
    remaining_words = np.repeat(words.offsets[1:], words.sizes) - np.arange(n_words)
    padded = np.append(words.values, np.zeros(n, np.uint64))
    hashes = words.values
    for shift in range(1, n):
        hashes = mix64(hashes) + padded[shift : shift + n_words] * (
            remaining_words > shift
        )
    mask = remaining_words >= n
    if keep_short:
        mask[words.offsets[:-1][words.sizes > 0]] = True
    return Ragged(hashes, words.offsets).where(mask)


def map_texts(
    batch_func: Callable[[list[bytes]], list | pa.Array],
    text: Column | str,
    result_type: str,
) -> Column:
    """Apply `batch_func` as an Arrow UDF that returns one result per text.

    Only the text column is sent to Python, where it is processed in slices.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_func(encode_utf8(texts[batch_slice])), arrow_type)
            for batch_slice in iter_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_batch(text)
