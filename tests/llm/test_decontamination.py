"""Tests that injected copies of synthetic benchmark items are detected and clean documents are not flagged."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from balancete.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    compute_score_upper_bound,
    smith_waterman,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    table,
    with_colliding_columns,
    words,
)
from tests.support.compare import assert_rows_equal


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def best_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, first, last = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[first : last + 1])
    )


@given(
    st.lists(st.integers(0, 5), max_size=12), st.lists(st.integers(0, 9), max_size=20)
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert compute_score_upper_bound(
        np.array(item), np.array(passage)
    ) >= best_alignment_score(item, passage)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_find_leaks_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [random_text(rng, 24) for _ in range(4)]
    texts = [
        f"{random_text(rng, 20)} {replace_random_words(rng, rng.choice(items), n % 7)} {random_text(rng, 9)}"
        for n in range(21)
    ]
    texts += [" ".join(items[0].split()[:n]) for n in (5, 11, 12)] + [
        random_text(rng, 50),
        f"{items[1]} and {items[2]}",
    ]
    scores = [
        (doc_id, item_id, best_alignment_score(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        MatchingConfig(filter_bytes=64),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "score"),
        [(*ids, int(score)) for *ids, score in scores if score >= 24],
    )


def test_flag_contaminated_handles_edge_cases_modified_copies_and_skew(spark):
    rng = random.Random(1)
    item = words(rng, 30, "abcdéf")
    hot_item = random_text(rng, 30)
    long_text = random_text(rng, 100_000)
    reworded = [word for i, word in enumerate(item) if i % 9] + ["extra"]
    leaks = {
        1: (" ".join(item), 7),
        2: ("“" + ",\xa0".join(item).upper() + "”", 7),
        3: (" ".join(reworded[:12] + ["put", "in"] + reworded[12:]), 7),
        4: (f"{long_text} {' '.join(item)} {long_text} {' '.join(item)}", 7),
        5: (replace_random_words(rng, hot_item, 4), 9),
        6: ("so Three Whole Words!", 10),
        **{
            doc_id: (f"{random_text(rng, 3)} {hot_item}", 9)
            for doc_id in range(100, 300)
        },
    }
    clean_rows = [
        (-1, None),
        (-2, ""),
        (-3, "too short"),
        (-4, " ".join(reversed(item))),
        (None, "nothing"),
    ]
    clean_rows += [(doc_id, random_text(rng, 40)) for doc_id in range(300, 700)]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in leaks.items()),
        (1, leaks[1][0]),
        *clean_rows,
    ]
    items = [
        *[(7, " ".join(item))] * 2,
        (8, " ".join(item)),
        (9, hot_item),
        (10, "three whole words"),
    ]
    items += [(11, "too short"), (12, None), (None, "")]

    docs_df = with_colliding_columns(documents(spark, rows), "score")
    result = flag_contaminated(
        docs_df, with_colliding_columns(make_benchmark_df(spark, items), "doc_id")
    ).collect()
    expected = [
        (doc_id, doc_id in leaks, leaks.get(doc_id, [None])[-1]) for doc_id, _ in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.contaminated, row.item_id) for row in result], expected
    )
    [long_doc] = [row for row in result if row.doc_id == 4]
    assert (
        long_doc.n_items,
        long_doc.similarity,
        long_doc.first_word,
        long_doc.last_word,
    ) == (2, 1.0, 100_000, 100_029)
    assert_colliding_columns_preserved(result)


def test_detects_copy_when_all_but_one_ngram_are_common(spark):
    rng = random.Random(2)
    short_item = words(rng, 16)
    long_item = words(rng, 40)
    copies = [short_item[:8], long_item[10:23]]
    common_phrases = [short_item[:7], long_item[10:17], long_item[16:23]]
    short_overlaps = [long_item[-3:]]
    texts = [
        " ".join(words(rng, 9) + snippet + words(rng, 9))
        for snippet in copies + common_phrases * 100 + short_overlaps
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, [short_item, long_item]))),
    )
    assert_rows_equal(
        leaks_df.drop("similarity"), [(0, 0, 16, 9, 16), (1, 1, 26, 9, 21)]
    )


@pytest.mark.parametrize("n_verbatim", [0, 1])
def test_detects_edited_copy_repeated_in_many_documents(spark, n_verbatim):
    rng = random.Random(3)
    item = words(rng, 30)
    # Synthetic edit: every fifth word is replaced, so at most four consecutive words are intact.
    edited_copy = ["edit" if i % 5 == 4 else word for i, word in enumerate(item)]
    snippets = [edited_copy] * 1000 + [item] * n_verbatim
    texts = [
        " ".join(words(rng, 9) + snippet + words(rng, 9))
        for snippet in snippets + [item[:4]] * 100
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(7, " ".join(item))]),
    )
    expected = [
        (doc_id, 7, 43, 9, 37) if snippet is edited_copy else (doc_id, 7, 60, 9, 38)
        for doc_id, snippet in enumerate(snippets)
    ]
    assert_rows_equal(leaks_df.drop("similarity"), expected)


def test_detects_every_item_in_document_containing_entire_benchmark(spark):
    items = [random_text(random.Random(seed), 20) for seed in range(3000)]
    leaks_df = find_leaks(
        documents(spark, [(0, " ".join(items))]),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert_rows_equal(
        leaks_df, [(0, i, 40, 1.0, 20 * i, 20 * i + 19) for i in range(len(items))]
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
    ).collect() == [(1, "a b c")]
