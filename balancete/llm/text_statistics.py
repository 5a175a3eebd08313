"""Language-agnostic, document-level statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from balancete.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    flatten_to_bytes,
    hash_ngrams,
    hash_tokens,
    map_texts,
)

STATISTIC_NAMES = (
    "n_words",
    "bytes_per_word",
    "words_per_line",
    "words_per_sentence",
    "upper_case_share",
    "digit_share",
    "comma_share",
    "exclamation_share",
    "symbol_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "closed_line_share",
)

# Character classes, numbered from 1 in this order. A byte gets the first class that contains it, or 0 if none does.
_CHAR_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "full_stop": ".?",
    "comma": ",;:",
    "exclamation": "!",
    "line_feed": "\n",
    "quote": "'\"()-",
    "symbol": string.punctuation,
}
_CHAR_CLASS_IDS = {name: class_id for class_id, name in enumerate(_CHAR_CLASSES, 1)}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            _CHAR_CLASS_IDS[name]
            for name in _CHAR_CLASSES
            if chr(code) in _CHAR_CLASSES[name]
        ),
        0,
    )
    for code in range(256)
)


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct with one double per name in `STATISTIC_NAMES`. All values are 0 for a null or empty text."""
    return map_texts(
        _statistics,
        text,
        f"struct<{','.join(f'{name}:double' for name in STATISTIC_NAMES)}>",
    )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repeated_token_ratio(tokens: Ragged) -> np.ndarray:
    return _ratio(tokens.sizes - tokens.distinct().sizes, tokens.sizes)


def _statistics(texts: list[bytes]) -> pa.StructArray:
    char_classes = flatten_to_bytes(texts, _BYTE_TO_CHAR_CLASS)
    words = hash_tokens(flatten_to_bytes(texts, WHITESPACE_SPLIT_TABLE))
    lines = hash_tokens(flatten_to_bytes(texts, bytes(range(256))), separator=ord("\n"))
    n_bytes = char_classes.sizes - 1
    n_words = words.sizes

    def count_chars(char_class: str) -> np.ndarray:
        return char_classes.where(
            char_classes.values == _CHAR_CLASS_IDS[char_class]
        ).sizes

    repeats_prev_word = words.values == np.roll(words.values, 1)
    repeats_prev_word[words.offsets[:-1][n_words > 0]] = False
    is_line_end_stop = (char_classes.values == _CHAR_CLASS_IDS["full_stop"]) & (
        np.roll(char_classes.values, -1) == _CHAR_CLASS_IDS["line_feed"]
    )
    stats = {
        "n_words": n_words.astype(float),
        "bytes_per_word": _ratio(n_bytes, n_words),
        "words_per_line": _ratio(n_words, lines.sizes),
        "words_per_sentence": _ratio(n_words, count_chars("full_stop")),
        "upper_case_share": _ratio(count_chars("upper_case"), n_bytes),
        "digit_share": _ratio(count_chars("digit"), n_bytes),
        "comma_share": _ratio(count_chars("comma"), n_bytes),
        "exclamation_share": _ratio(count_chars("exclamation"), n_bytes),
        "symbol_share": _ratio(count_chars("symbol"), n_bytes),
        "stutter_share": _ratio(words.where(repeats_prev_word).sizes, n_words),
        "repeated_word_share": _repeated_token_ratio(words),
        "repeated_trigram_share": _repeated_token_ratio(hash_ngrams(words, 3)),
        "repeated_line_share": _repeated_token_ratio(lines),
        "closed_line_share": _ratio(
            char_classes.where(is_line_end_stop).sizes, lines.sizes
        ),
    }
    return pa.StructArray.from_arrays(
        [stats[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )
