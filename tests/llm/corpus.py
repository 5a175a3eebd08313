"""Synthetic corpus builders and pure Python reference implementations of the operators."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "key",
    "row",
    "_row",
    "_salt",
    "_width",
    "_statistics",
    "place",
    "range",
    "words",
    "document",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    schema = pa.schema(
        {
            name: pa.type_for_alias(type_alias)
            for name, type_alias in column_types.items()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, *extra_columns]}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randrange(3, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, count, alphabet))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits, "uvwxyz")
    ):
        tokens[i] = word
    return " ".join(tokens)


def shingles(text: str | None, n: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1)}
        if tokens
        else set()
    )


def brute_force_duplicate_groups(texts: dict[int, str | None], n: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        is_similar = n_shared and n_shared >= Fraction(4, 5) * len(
            shingle_sets[left] | shingle_sets[right]
        )
        if is_similar and component[left] != component[right]:
            low, high = sorted([component[left], component[right]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            doc_id == component[doc_id],
        )
        for doc_id in texts
    ]


def remove_repeated_passages(
    texts: dict[int, str | None],
    min_lines: int,
    min_chars: int,
    min_words: int = 3,
    min_copies: int = 5,
) -> dict[int, str | None]:
    """Remove the leading lines that each suffix shares with an earlier suffix, if the match meets the thresholds."""
    line_counts = Counter(
        line.strip(" \t\r")
        for text in texts.values()
        for line in (text or "").split("\n")
    )
    seen_suffixes, result = defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        for i, (line_no, content) in enumerate(non_blank):
            line_nos, suffix = zip(*non_blank[i:])
            n_shared = max(
                (
                    len(commonprefix([suffix, other]))
                    for other in seen_suffixes[content]
                ),
                default=0,
            )
            is_long_line = (
                len(content) >= min_chars or len(content.split()) >= min_words
            )
            if n_shared >= min_lines:
                removed.update(line_nos[:n_shared])
            elif n_shared and (is_long_line or line_counts[content] >= min_copies):
                removed.add(line_no)
            seen_suffixes[content].append(suffix)
        for (line_no_a, _), (line_no_b, _) in pairwise(non_blank):
            if {line_no_a, line_no_b} <= removed:
                removed.update(range(line_no_a, line_no_b))
        result[doc_id] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return result
