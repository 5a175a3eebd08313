"""Brute-force reference implementations of the iterative and pairwise analyses, plus model evaluation metrics."""

import re
import statistics
import unicodedata
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd

from tests.support.builders import make_tax_id


def _parse_tax_id_root(tax_id: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", tax_id or "")
    is_valid = (
        len(digits) == 14
        and len(set(digits)) > 1
        and digits == make_tax_id(int(digits[:8]), int(digits[8:12]))
    )
    return digits[:8] if is_valid else None


def _compute_hop_distances(registry: list[dict]) -> dict[str, dict[str, int]]:
    match_keys = defaultdict(set)
    for row in (row for row in registry if row["registro_operadora"]):
        contacts = [
            (row[name] or "").strip(" ").lower()
            for name in ("representante", "endereco_eletronico")
        ]
        keys = enumerate([_parse_tax_id_root(row["cnpj"]), *contacts])
        match_keys[row["registro_operadora"]] |= {
            (key_type, value) for key_type, value in keys if value
        }
    adjacency = {
        a: {b for b in match_keys if match_keys[a] & match_keys[b]} for a in match_keys
    }
    distances = {}
    for start in match_keys:
        visited, frontier = {}, {start}
        while frontier:
            visited |= dict.fromkeys(frontier, max(visited.values(), default=-1) + 1)
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - set(visited)
        distances[start] = visited
    return distances


def business_groups(registry: list[dict], ledger: list[dict]) -> list[tuple]:
    expenses = defaultdict(int)
    for row in ledger:
        expenses[row["reg_ans"]] += row["valor_despesas"]
    groups = _compute_hop_distances(registry).items()
    return [
        (node, min(group), len(group), sum(expenses[member] for member in group))
        for node, group in groups
    ]


def invalid_tax_id_distances(registry: list[dict]) -> list[tuple]:
    sources = {
        row["registro_operadora"]
        for row in registry
        if not _parse_tax_id_root(row["cnpj"])
    }
    return [
        (
            node,
            *min(
                ((hops, member) for member, hops in group.items() if member in sources),
                default=(None, None),
            ),
        )
        for node, group in _compute_hop_distances(registry).items()
    ]


def clipped_means(totals: list[dict]) -> list[tuple]:
    totals_by_quarter, rows = defaultdict(list), []
    for row in totals:
        totals_by_quarter[row["ano"], row["trimestre"]].append(
            Fraction(row["total_trimestre"])
        )
    for quarter, values in totals_by_quarter.items():
        inliers, n_passes = values, 0
        while len(inliers) > 1:
            mean, max_squared_deviation = statistics.mean(
                inliers
            ), 9 * statistics.variance(inliers)
            next_inliers = [
                value
                for value in inliers
                if (value - mean) ** 2 <= max_squared_deviation
            ]
            if next_inliers == inliers:
                break
            inliers, n_passes = next_inliers, n_passes + 1
        mean = statistics.mean(inliers)
        rows.append(
            (
                *quarter,
                len(values),
                n_passes,
                len(inliers),
                float(mean),
                sum(value > mean for value in values),
            )
        )
    return rows


def _trigrams(name: str) -> set[str]:
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    normalized = " ".join(re.findall("[a-z0-9]+", unaccented.lower()))
    return {normalized[i : i + 3] for i in range(len(normalized) - 2)}


def find_similar_pairs(names: dict[str, str | None]) -> list[tuple]:
    trigrams = {
        key: _trigrams(name) for key, name in names.items() if name and _trigrams(name)
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.75]


def build_profile_matrix(profiles: list[dict]) -> pd.DataFrame:
    return (
        pd.DataFrame(profiles)
        .pivot(index="reg_ans", columns="account_group", values="share")
        .fillna(0.0)
    )


def pairwise_cosine_similarity(vectors: pd.DataFrame) -> pd.DataFrame:
    """Return the cosine similarity of every pair of rows, with NaN on the diagonal."""
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    return (unit_vectors @ unit_vectors.T).mask(np.eye(len(unit_vectors), dtype=bool))


def median_relative_error(forecasts: pd.DataFrame, column: str) -> float:
    labeled = (
        forecasts[[column, "actual_total"]].astype(float).query("actual_total > 0")
    )
    return (
        (labeled[column] - labeled.actual_total).abs() / labeled.actual_total
    ).median()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2
