"""Detect licenses and rights notices in text using prioritised signature rules.

Rules are prefiltered with a keyword index, so most texts require no regex matching.
A match nested inside a longer one is suppressed, and remaining overlaps are resolved by
rule priority. For example, "GNU Lesser General Public License" is not also classified as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm import license_rules
from balancete.llm.arrays import PUNCTUATION_SPLIT_TABLE, map_texts

_DETECTIONS_SCHEMA = "array<struct<label:string,first_word:long,n_words:long,confidence:double,is_base:boolean,suppressed:boolean>>"


@dataclass(frozen=True)
class Signature:
    """A detection rule for texts containing a word from each `keywords` set. Unlabelled rules only suppress matches."""

    label: str | None
    keywords: tuple[frozenset[bytes], ...]
    pattern: re.Pattern[bytes]
    confidence: float
    is_base: bool = False


def parse_signatures(
    rules_text: str, confidence: float, is_base: bool = False
) -> list[Signature]:
    """Parse one signature per line, in the format described in `license_rules`."""
    macro_regex = re.compile("|".join(license_rules.MACROS))

    def parse_rule(label: str, keywords: str, pattern: str) -> Signature:
        expanded = macro_regex.sub(
            lambda match: license_rules.MACROS[match[0]], pattern
        )
        return Signature(
            None if label == "-" else label,
            tuple(frozenset(group.split(b"/")) for group in keywords.encode().split()),
            re.compile(f" (?:{expanded})(?= )".encode()),
            confidence,
            is_base,
        )

    return [parse_rule(*line.split(" ; ")) for line in rules_text.strip().splitlines()]


def get_default_signatures() -> list[Signature]:
    """Return the built-in signatures, highest priority first."""
    return [
        signature
        for rules_text, confidence in license_rules.RULE_GROUPS
        for signature in parse_signatures(
            rules_text, confidence, is_base=rules_text is license_rules.BASE_RULES
        )
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` (sorted distinct labels) and `score` (highest confidence) columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each detection has `label`,
    `first_word`, `n_words`, `confidence`, `is_base` and `suppressed`. Suppressed detections are included only for
    base rules, and do not count towards `licenses` or `score`.

    Each text is scanned in full, without a shuffle, so duplicate rows get identical results. If two rules match
    the same span, the earlier rule wins. A null or empty text has no words, no detections and a score of 0.
    """
    scanner = _LicenseScanner(
        get_default_signatures() if signatures is None else signatures
    )
    scanned_df = docs.withColumn(
        "detections",
        map_texts(scanner, "text", f"struct<n_words:long,found:{_DETECTIONS_SCHEMA}>"),
    )
    unsuppressed = F.filter(
        "detections.found", lambda detection: ~detection["suppressed"]
    )
    return scanned_df.withColumns(
        {
            "n_words": F.col("detections.n_words"),
            "detections": F.col("detections.found"),
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
        }
    )


class _SignatureMatch(NamedTuple):
    start: int
    end: int
    rank: int


class _LicenseScanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        self._ranks_by_keyword: dict[bytes, list[int]] = defaultdict(list)
        for rank, signature in enumerate(signatures):
            for keyword in signature.keywords[0]:
                self._ranks_by_keyword[keyword].append(rank)
        self._keywords = frozenset(
            word
            for signature in signatures
            for group in signature.keywords
            for word in group
        )

    def __call__(self, texts: list[bytes]) -> list[tuple[int, list[tuple]]]:
        return [
            self._scan(text.translate(PUNCTUATION_SPLIT_TABLE).split())
            for text in texts
        ]

    def _scan(self, words: list[bytes]) -> tuple[int, list[tuple]]:
        matches = sorted(
            self._hits(words), key=lambda match: (match.start, -match.end, match.rank)
        )
        selected = _resolve_overlaps(matches, len(words))
        detections = [
            (
                rule.label,
                match.start,
                match.end - match.start,
                rule.confidence,
                rule.is_base,
                match not in selected,
            )
            for match in matches
            if (rule := self._signatures[match.rank]).is_base
            or (rule.label and match in selected)
        ]
        return len(words), detections

    def _hits(self, words: list[bytes]) -> Iterator[_SignatureMatch]:
        found_keywords = self._keywords.intersection(words)
        candidates = {
            rank
            for keyword in found_keywords
            for rank in self._ranks_by_keyword.get(keyword, ())
        }
        ranks = [
            rank
            for rank in candidates
            if all(group & found_keywords for group in self._signatures[rank].keywords)
        ]
        padded_text = b" ".join([b"", *words, b""]) if ranks else b""
        for rank in ranks:
            word_index = prev_offset = 0
            for match in self._signatures[rank].pattern.finditer(padded_text):
                word_index += padded_text.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                yield _SignatureMatch(
                    word_index, word_index + match[0].count(b" "), rank
                )


def _resolve_overlaps(
    matches: list[_SignatureMatch], n_words: int
) -> set[_SignatureMatch]:
    """Drop nested matches, then resolve overlaps by priority. `matches` must be sorted by start, longest first."""
    outermost, max_end = [], 0
    for match in matches:
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered_mask = set(), bytearray(n_words)
    for match in sorted(outermost, key=lambda match: match.rank):
        if not any(covered_mask[match.start : match.end]):
            covered_mask[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.add(match)
    return selected
