"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1996).

A text is split into short phrases and each phrase is replaced by its content hash (its "name" in the literature).
This repeats on the hashes until a single root remains. Phrase boundaries are chosen by deterministic coin tossing
(Cole and Vishkin, 1986), which depends on only a few neighbouring symbols. Identical substrings therefore produce
the same phrases regardless of position, except for a few at either end on each level.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    map_texts,
    mix64,
    sizes_to_offsets,
)

FINGERPRINT_SIZE = 64

# Shorter phrases are common to all texts in a language, so they are only used for very short texts.
MIN_PHRASE_BYTES = 10
_MIN_PHRASES_PER_TEXT = 16

# Four rounds reduce 64-bit hashes to six labels, which limits a phrase to twelve symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(
    np.arange(1, 17, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)


class _ParseLevel(NamedTuple):
    """The phrases of one parse level, ordered by text. `names` holds their hashes and `starts` their positions
    in the concatenated bytes. `offsets` delimits the phrases of each text index in `texts`.
    """

    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def add_fingerprints(docs: DataFrame, n_names: int = FINGERPRINT_SIZE) -> DataFrame:
    """Add a `fingerprint` column, without a shuffle. Duplicate rows are preserved and get the same fingerprint."""
    return docs.withColumn("fingerprint", fingerprint("text", n_names))


def fingerprint(text: Column | str, n_names: int = FINGERPRINT_SIZE) -> Column:
    """Return the text's root hash, a colon and its `n_names` smallest phrase hashes (a bottom-k sketch), in hex.

    Texts are never truncated. Null and empty texts have a root hash of 0 and no phrases.
    """
    return map_texts(partial(_fingerprint_batch, n_names=n_names), text, "string")


def estimate_similarity(
    left: Column | str, right: Column | str, n_names: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Identical texts score 1, even if both are empty. An empty text scores 0 against any non-empty text.
    """
    sketches = [
        F.split(F.substring_index(side, ":", -1), " ") for side in (left, right)
    ]
    union_sketch = F.slice(F.sort_array(F.array_union(*sketches)), 1, n_names)
    return F.size(
        F.array_intersect(union_sketch, F.array_intersect(*sketches))
    ) / F.size(union_sketch)


def parse_phrases(text: Column | str) -> Column:
    """Return all phrases above the byte level as an array of (`level`, `start`, `n_bytes`, `name`), empty for null."""
    return map_texts(
        _parse_phrases_batch,
        text,
        "array<struct<level:int,start:long,n_bytes:long,name:long>>",
    )


def _compute_coin_toss_labels(
    hashes: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Compute labels below 6 such that adjacent labels differ.

    Each round encodes the position and value of the lowest bit that differs from the left neighbour.
    """
    labels = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[first_indices] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    return labels


def _build_grouped_level(
    level: _ParseLevel, hashes: np.ndarray, group_starts: np.ndarray
) -> _ParseLevel:
    return _ParseLevel(
        hashes,
        level.starts[group_starts],
        level.texts,
        np.searchsorted(group_starts, level.offsets),
    )


def _collapse_runs(level: _ParseLevel) -> _ParseLevel:
    """Run-length encode repeated symbols, since coin tossing requires adjacent symbols to differ."""
    is_run_start = level.names != np.roll(level.names, 1)
    is_run_start[level.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(is_run_start)).view(np.uint64)
    return _build_grouped_level(
        level, level.names[run_starts] + run_lengths * GOLDEN_GAMMA, run_starts
    )


def _merge_into_phrases(level: _ParseLevel) -> _ParseLevel:
    """Start a phrase at each local minimum of the labels and compute an order-sensitive hash of its symbols."""
    first_indices = level.offsets[:-1]
    last_indices = level.offsets[1:] - 1
    labels = _compute_coin_toss_labels(level.names, first_indices)
    is_phrase_start = (labels < np.roll(labels, 1)) & (labels < np.roll(labels, -1))
    is_phrase_start[last_indices] = is_phrase_start[
        np.minimum(first_indices + 1, last_indices)
    ] = False
    is_phrase_start[first_indices] = True
    phrase_offsets = np.append(np.flatnonzero(is_phrase_start), len(is_phrase_start))
    positions = np.arange(len(is_phrase_start)) - np.repeat(
        phrase_offsets[:-1], np.diff(phrase_offsets)
    )
    weighted = level.names * _POSITION_MULTIPLIERS.take(positions, mode="clip")
    return _build_grouped_level(
        level, mix64(Ragged(weighted, phrase_offsets).sums()), phrase_offsets[:-1]
    )


def _iter_parse_levels(
    texts: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, starts, lengths and hashes of each level's phrases, bottom-up.

    A text is excluded from further levels once it is reduced to a single root phrase.
    """
    byte_offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    non_empty_indices = np.flatnonzero(np.diff(byte_offsets))
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    level = _ParseLevel(
        symbols,
        np.arange(len(symbols)),
        non_empty_indices,
        np.append(byte_offsets[non_empty_indices], byte_offsets[-1]),
    )
    while len(level.names):
        level = _merge_into_phrases(_collapse_runs(level))
        sizes = np.diff(level.offsets)
        text_indices = np.repeat(level.texts, sizes)
        ends = np.roll(level.starts, -1)
        ends[level.offsets[1:] - 1] = byte_offsets[level.texts + 1]
        yield text_indices, level.starts - byte_offsets[
            text_indices
        ], ends - level.starts, level.names
        if not (is_active := sizes > 1).all():
            phrase_mask = np.repeat(is_active, sizes)
            level = _ParseLevel(
                level.names[phrase_mask],
                level.starts[phrase_mask],
                level.texts[is_active],
                sizes_to_offsets(sizes[is_active]),
            )


def _fingerprint_batch(texts: list[bytes], n_names: int) -> list[str]:
    min_lengths = np.minimum(
        [len(text) // _MIN_PHRASES_PER_TEXT for text in texts], MIN_PHRASE_BYTES
    )
    root_hashes = np.zeros(len(texts), np.uint64)
    keys = [np.zeros(0, np.int64)]
    for text_indices, _, lengths, hashes in _iter_parse_levels(texts):
        root_hashes[text_indices] = hashes
        is_long_enough = lengths >= min_lengths[text_indices]
        keys.append(
            text_indices[is_long_enough] << 32
            | (hashes[is_long_enough] >> np.uint64(32)).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    sorted_hashes = Ragged(
        keys.astype(">u4"), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )
    return [
        f"{root:016x}:{row[:n_names].tobytes().hex(' ', 4)}"
        for root, row in zip(root_hashes.tolist(), sorted_hashes.runs())
    ]


def _parse_phrases_batch(texts: list[bytes]) -> pa.Array | list:
    levels = [
        (np.full(len(phrases[0]), level, np.int32), *phrases)
        for level, phrases in enumerate(_iter_parse_levels(texts), 1)
    ]
    if not levels:
        return [[] for _ in texts]
    level_numbers, text_indices, starts, lengths, hashes = map(
        np.concatenate, zip(*levels)
    )
    order = np.argsort(text_indices, kind="stable")
    fields = [
        field[order]
        for field in (level_numbers, starts, lengths, hashes.view(np.int64))
    ]
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(fields, ["level", "start", "n_bytes", "name"]),
    )
