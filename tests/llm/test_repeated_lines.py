"""Test the suffix array against naive sorting and line deduplication against a sequential reference implementation."""

import random
import re
from os.path import commonprefix

import pytest

from balancete.llm.repeated_lines import remove_repeated_runs
from balancete.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    table,
    with_colliding_columns,
    remove_repeated_passages,
)
from tests.support.compare import assert_rows_equal, get_physical_plan


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices([1, 2], k=rng.randrange(1, 17)) for _ in range(30)] + [
        [1] * 16,
        [1, 2] * 7,
        [1, 2] * 7,
    ]
    suffixes = {
        100 * i + offset: sequence[offset:]
        for i, sequence in enumerate(sequences)
        for offset in range(len(sequence))
    }
    rows = [
        (position, suffix[0], len(sequences[position // 100]), len(suffix))
        for position, suffix in suffixes.items()
    ]
    symbols_df = table(
        spark, rows, position="int64", symbol="int64", length="int64", n_left="int64"
    )
    result = build_suffix_array(symbols_df).orderBy("place").collect()
    sorted_suffixes = sorted(suffixes.values())
    assert [(row.place, suffixes[row.position]) for row in result] == list(
        enumerate(sorted_suffixes, 1)
    )
    assert [row.lcp for row in result] == [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "options", [{}, {"min_copies": 1000}], ids=["frequent lines", "no frequent lines"]
)
def test_deduplication_matches_reference_implementation(spark, options):
    rng = random.Random(1)
    lines = [
        "a",
        "a",
        "a",
        " a\r",
        "b",
        "c",
        "",
        " ",
        "a long line",
        "another long line",
    ]
    texts = {
        doc_id: "\n".join(
            rng.choice([*lines, str(rng.random())[:7]]) for _ in range(doc_id % 9)
        )
        for doc_id in range(-40, 200)
    }
    result_df = remove_repeated_runs(
        documents(spark, texts.items()), min_lines=3, min_chars=10, **options
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        remove_repeated_passages(texts, 3, 10, **options).items(),
    )
    assert not re.search(
        "Python|Pandas|ArrowEval|MapInArrow", get_physical_plan(result_df)
    )


def test_removes_entire_run_ending_in_short_line_after_long_line(spark):
    long_line = "x" * 100
    rows = [
        (1, f"a\n{long_line}\nb", f"a\n{long_line}\nb", []),
        (2, f"a\n{long_line}\nb", "", [(0, 2, 1, 0)]),
        (3, f"c\n{long_line}\n\nb\nd", "c\nd", [(1, 3, 1, 1)]),
        (4, f"{long_line}\nd", "d", [(0, 0, 1, 1)]),
        (5, f"{long_line}\nd", "", [(0, 1, 4, 0)]),
    ]
    result = remove_repeated_runs(documents(spark, [row[:2] for row in rows])).collect()
    actual = [
        (row.doc_id, row.text, [tuple(run) for run in row.removed_runs])
        for row in result
    ]
    assert_rows_equal(actual, [(doc_id, text, runs) for doc_id, _, text, runs in rows])


def test_removes_isolated_short_duplicate_if_it_has_several_words_or_is_frequent(spark):
    cases = [
        ("all rights reserved", 2, True),
        ("Share", 5, True),
        ("of course", 4, False),
    ]
    rows = []
    for line, n_copies, is_removed in cases:
        for copy_index in range(n_copies):
            row_id = len(rows)
            text = f"above {row_id}\n{line}\nbelow {row_id}"
            rows.append(
                (
                    row_id,
                    text,
                    (
                        f"above {row_id}\nbelow {row_id}"
                        if is_removed and copy_index
                        else text
                    ),
                )
            )
    # A duplicate row counts as one document, so it must not push its line over the frequency threshold.
    rows.append(rows[-1])
    result_df = remove_repeated_runs(documents(spark, [row[:2] for row in rows]))
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(doc_id, text) for doc_id, _, text in rows]
    )


def test_handles_edge_cases_and_reports_removed_runs(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (None, "n\no", "n\no", []),
        *[(1, "x\na\nb\nc", "x\na\nb\nc", [])] * 2,
        (2, "y\na\n\nb\nc\nz\na\nn\no\n", "y\nz\na\n", [(1, 4, 1, 1), (7, 8, None, 0)]),
        (3, "b\nc", "", [(0, 1, 1, 2)]),
        (4, "s\ns\ns\ns", "s", [(1, 3, 4, 0)]),
        (5, None, None, []),
        (6, "", "", []),
        (7, "\n\n\n", "\n\n\n", []),
        (8, f"{long_text}\n7\n8", long_text, [(50_000, 50_001, 8, 7)]),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [row[:2] for row in rows]), "removed_runs", "line"
    )
    result = remove_repeated_runs(docs_df).collect()
    actual = [
        (row.doc_id, row.text, [tuple(run) for run in row.removed_runs])
        for row in result
    ]
    assert_rows_equal(actual, [(doc_id, text, runs) for doc_id, _, text, runs in rows])
    assert sum(row.n_lines_removed for row in result) == 13
    assert_colliding_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
