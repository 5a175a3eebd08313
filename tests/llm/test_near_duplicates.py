"""Tests for near-duplicate grouping against a brute-force reference, and for set sketch properties."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from balancete.llm import near_duplicates, set_sketch
from balancete.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    flatten_to_bytes,
    hash_ngrams,
    hash_tokens,
    mix64,
    sizes_to_offsets,
)
from balancete.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    brute_force_duplicate_groups,
    random_text,
    shingles,
    table,
    with_colliding_columns,
    words,
)
from tests.support.compare import assert_rows_equal


def sketches(*sets: range) -> np.ndarray:
    elements = mix64(
        np.array([element for members in sets for element in members], np.uint64)
    )
    return set_sketch.build_sketches(
        Ragged(
            elements, sizes_to_offsets(np.array([len(members) for members in sets]))
        ),
        288,
    )


@given(
    st.lists(st.text("aAbé\0\xa0 \t\n\v", max_size=40), min_size=1), st.integers(1, 5)
)
def test_hashed_shingle_counts_match_reference(texts, n):
    hashed = hash_ngrams(
        hash_tokens(
            flatten_to_bytes([text.encode() for text in texts], WHITESPACE_SPLIT_TABLE)
        ),
        n,
        keep_short=True,
    )
    assert hashed.distinct().sizes.tolist() == [
        len(shingles(text, n)) for text in texts
    ]
    assert len(set(hashed.values)) == len(
        set().union(*(shingles(text, n) for text in texts))
    )


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = sketches(
        range(3), range(2, 5000), range(5000), range(0)
    )
    assert (set_sketch.merge_sketches(small, large) == union).all()
    assert small.all() and not empty.any()


@pytest.mark.parametrize(
    ("n_shared", "similarity"), [(900, 1.0), (800, 0.8), (600, 0.5), (0, 0.0)]
)
def test_jaccard_estimate_is_unbiased_and_rejects_only_dissimilar_pairs(
    n_shared, similarity
):
    starts = range(0, 200_000, 2000)
    left, right = (
        sketches(*(range(start + shift, start + shift + 900) for start in starts))
        for shift in (0, 900 - n_shared)
    )
    estimates, rejection_scores = set_sketch.estimate_jaccard(
        left, right, np.full(100, 900), np.full(100, 900), 0.8
    )
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.035
    )
    assert ((rejection_scores < 14) == (similarity >= 0.8)).all()


def test_groups_match_brute_force_on_edge_cases_chains_and_ties(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 60_000)
    chain_words = words(rng, 400)
    boundary_words = words(rng, 11)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "Él",
        "él",
        "a\xa0b",
        "a b",
        "A\tB",
        "a b a b",
        long_text,
        replace_random_words(rng, long_text, 9),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:9]),
        " ".join(boundary_words[3:]),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    text_by_id = dict(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows = [*text_by_id.items(), *list(text_by_id.items())[4:6]]
    expected = {row[0]: row for row in brute_force_duplicate_groups(text_by_id, 2)}
    groups_df = find_near_duplicates(
        documents(spark, [*rows, (None, "one")]), SimilarityConfig(shingle_words=2)
    )
    assert_rows_equal(
        groups_df, [*(expected[doc_id] for doc_id, _ in rows), (None, 1, None, True)]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_buckets_match_brute_force_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_confirm = near_duplicates._CandidateVerifier.confirm

    def confirm_spy(verifier, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(verifier, pairs)

    base_text = random_text(rng, 100)
    passage = random_text(rng, 100)
    texts = [base_text] * 150 + [
        replace_random_words(rng, base_text, rng.randrange(1, 9)) for _ in range(150)
    ]
    texts_with_passage = [
        f"{passage} {random_text(rng, rng.randrange(15, 30))}" for _ in range(200)
    ]
    texts += texts_with_passage + [
        f"{text} {random_text(rng, 24)}" for text in texts_with_passage[:20]
    ]
    text_by_id = dict(enumerate(rng.sample(texts, len(texts))))
    monkeypatch.setattr(near_duplicates._CandidateVerifier, "confirm", confirm_spy)
    groups_df = find_near_duplicates(
        documents(spark, text_by_id.items()), SimilarityConfig(shingle_words=2)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(text_by_id, 2))
    assert len(pair_counts) == 2 and sum(pair_counts) < 6 * len(texts)


def test_drops_duplicates_that_do_not_match_bucket_representative(spark):
    rng = random.Random(2)
    passage = random_text(rng, 700)
    base_texts = [f"{passage} {random_text(rng, 100)}" for _ in range(12)]
    text_by_id = dict(
        enumerate(
            text for base_text in base_texts for text in (base_text, f"{base_text} end")
        )
    )
    docs_df = with_colliding_columns(
        documents(spark, text_by_id.items()), "kept", "component"
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(n_bands=2, band_registers=1)
    )
    assert deduplicated_df.columns == docs_df.columns
    result = deduplicated_df.collect()
    assert sorted(row.doc_id for row in result) == list(range(0, 24, 2))
    assert_colliding_columns_preserved(result)


def test_keeps_one_row_per_repeated_document(spark):
    unaffected_rows = [
        (1, "same id but other words", "web"),
        (None, "no id", "web"),
        (None, "no id", "web"),
    ]
    rows = [
        *[(1, "a text", "web"), (2, "a text", "web"), (3, None, None)] * 50,
        (1, "a text", "books"),
        *unaffected_rows,
    ]
    docs_df = with_colliding_columns(
        table(spark, rows, doc_id="int64", text="string", source="string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    result = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        [row[:2] for row in result],
        [(1, "a text"), (3, None), *(row[:2] for row in unaffected_rows)],
    )
    assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
