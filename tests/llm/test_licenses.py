"""Tests for license signatures, their keyword prefilters and overlap resolution. All notices are synthetic."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balancete.llm import queries
from balancete.llm.licenses import (
    parse_signatures,
    scan_licenses,
    get_default_signatures,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support.compare import assert_rows_equal

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Wir gehen mit dem Hund.": [],
    "The Apache helicopter flew over a public library.": [],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0-or-later",
    ],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General\n * Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 3 of the License,"
    " or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Dual: GPLv2 and MPL 2.0": ["gpl-2.0", "mpl-2.0"],
    "CC BY-NC-SA 4.0, images CC BY": ["cc-by", "cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "© 2020. Tous droits réservés.": ["copyright", "reserved"],
    "This text is not in the public domain, and GPL-compatible.": [],
    "This text is in the public domain.": ["public-domain"],
    "small rights reserved; acc by": [],
    "": [],
    None: [],
}


def test_default_signatures_have_hundreds_of_unique_patterns():
    assert (
        len({signature.pattern for signature in get_default_signatures()})
        == len(get_default_signatures())
        > 250
    )


@pytest.mark.parametrize(
    "signature", get_default_signatures(), ids=lambda signature: signature.label
)
@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_accepts_every_pattern_match(signature, data):
    matching_text = data.draw(
        st.from_regex(signature.pattern.pattern.removesuffix(b"(?= )"), fullmatch=True)
    )
    assert all(
        alternatives & set(matching_text.split(b" "))
        for alternatives in signature.keywords
    )


def test_assigns_most_specific_labels(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(None, text) for text in LICENSE_NOTICE_CASES] * 2),
        "detections",
        "score",
    )
    result = scan_licenses(docs_df).collect()
    assert {row.text: row.licenses for row in result} == LICENSE_NOTICE_CASES and len(
        result
    ) == 2 * len(LICENSE_NOTICE_CASES)
    assert all(0 < row.score <= 1 if row.licenses else row.score == 0 for row in result)
    assert_colliding_columns_preserved(result)


def test_resolves_overlapping_matches_by_containment_then_priority(spark):
    rules = "inner ; b ; b\nright ; c ; c d\nleft ; a ; a b c\ntwin ; d ; c d\n- ; no ; no b"
    expected_by_text = {
        "a b c": ["left"],
        "a b c d": ["right"],
        "c d b": ["inner", "right"],
        "no b": [],
    }
    result_df = scan_licenses(
        documents(spark, enumerate(expected_by_text)), parse_signatures(rules, 0.5)
    )
    assert dict(result_df.select("text", "licenses").collect()) == expected_by_text


def test_base_phrase_positions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(0)
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    fragments = [
        *phrases,
        "CC-BY",
        "cc",
        "by",
        "nc",
        "lesser",
        "All\nRights_Reserved",
        "é",
        "É",
        "\xa0",
        "x9",
        "\0",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice([" ", ", ", ""]) for _ in range(n))
        for n in [*range(60), 50_000]
    ]
    documents(spark, enumerate([*texts, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            position: label
            for position in range(len(tokens))
            for n in (2, 3)
            if (label := phrases.get(" ".join(tokens[position : position + n])))
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            doc_id,
            len(tokens),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    result = queries.document_licenses(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in result],
        [build_expected_row(*row) for row in enumerate([*texts, ""])],
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
