"""Tests that phrase parsing partitions the text independently of offset, and that similarity tracks text overlap."""

import random
from itertools import accumulate, groupby

import pytest

from balancete.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_similarity,
    parse_phrases,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    table,
    with_colliding_columns,
)


def split_into_phrases(spark, texts: list[str | None]) -> list[list]:
    return [
        row[1]
        for row in sorted(
            documents(spark, enumerate(texts))
            .select("doc_id", parse_phrases("text"))
            .collect()
        )
    ]


def test_each_level_partitions_text_and_at_least_halves_phrase_count(spark):
    texts = [random_text(random.Random(0), 2000, "abé"), "ab" * 3000, "a" * 1000, "x"]
    *parses, empty_parse, null_parse = split_into_phrases(spark, [*texts, "", None])
    assert empty_parse == null_parse == []
    for text, parse in zip(texts, parses):
        prev_count = len(text.encode())
        for _, phrases in groupby(parse, lambda phrase: phrase.level):
            phrases = list(phrases)
            ends = list(accumulate(phrase.n_bytes for phrase in phrases))
            assert [phrase.start for phrase in phrases] == [0, *ends[:-1]] and ends[
                -1
            ] == len(text.encode())
            assert len(phrases) <= max(prev_count // 2, 1)
            prev_count = len(phrases)
        assert prev_count == 1


def test_substring_has_same_interior_phrases_at_any_offset(spark):
    rng = random.Random(1)
    shared_text = random_text(rng, 1500)
    offsets = [0, 1, 2, 77, 1000]
    parses = split_into_phrases(
        spark,
        [
            random_text(rng, 300)[:offset] + shared_text + random_text(rng, offset)
            for offset in offsets
        ],
    )
    interiors = [
        {
            (p.level, p.start - offset, p.name)
            for p in parse
            if p.level <= 4 and 800 < p.start - offset < len(shared_text) - 800
        }
        for offset, parse in zip(offsets, parses)
    ]
    assert len(interiors[0]) > 2000 and all(
        interior == interiors[0] for interior in interiors
    )


def test_similarity_approximates_fraction_of_shared_text(spark):
    rng = random.Random(2)
    first, second, third = (random_text(rng, 3000) for _ in range(3))
    cases = [
        (first, first, 1.0),
        (first + second, second + first, 0.98),
        (first + second, first, 0.5),
        (first + second, third + first, 1 / 3),
        (first, second, 0.0),
        ("", None, 1.0),
        ("", "a", 0.0),
    ]
    pairs_df = table(spark, cases, one="string", other="string", expected="double")
    for expected, actual in pairs_df.select(
        "expected", estimate_similarity(fingerprint("one"), fingerprint("other"))
    ).collect():
        assert actual == pytest.approx(expected, abs=0.15 if 0 < expected < 1 else 0.04)


def test_fingerprints_are_unique_per_text_and_independent_of_adjacent_rows(spark):
    long_text = random_text(random.Random(3), 200_000)
    texts = [
        "",
        "a",
        "aa",
        "ab",
        "ba",
        "\0",
        "é",
        "a" * 999,
        "a" * 1000,
        long_text,
        long_text + ".",
        long_text[:-1],
    ]
    rows = [*enumerate(texts), *enumerate(reversed(texts)), (None, None)]
    result = add_fingerprints(
        with_colliding_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert len(result) == len(rows)
    assert len({(row.text or "", row.fingerprint) for row in result}) == len(texts)
    assert len({row.fingerprint for row in result}) == len(texts)
    assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
