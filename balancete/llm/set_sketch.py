"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and estimates similarity like MinHash.

Each element generates points with exponentially distributed spacing and assigns each to a random register. A
register stores its minimum point, quantised on a negative log scale. The sketch of a union is the element-wise
maximum of the registers, and the fraction of equal registers approximates the Jaccard similarity of two sets.
"""

import numpy as np

from balancete.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

# With these parameters, 16-bit registers cover set cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

_GRID_POINTS = 64


def build_sketches(sets: Ragged, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set produces all zeros.

    An element stops generating points once they exceed all of its set's register minima, so a large set costs
    about one point per element regardless of the number of registers.
    """
    minima = np.full((len(sets.sizes), n_registers), np.inf)
    elements = sets.values
    set_ids = sets.owners
    last_points = np.zeros(len(sets.values))
    n_generated = 0
    while len(elements):
        counters = np.arange(
            n_generated + 1, n_generated + 2 + n_generated // 2, dtype=np.uint64
        )
        random_bits = mix64(elements + GOLDEN_GAMMA * counters[:, None])
        gaps = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2.0**40)
        points = last_points + np.cumsum(gaps, axis=0)
        register_indices = (random_bits & np.uint64(0xFFFFFF)).view(
            np.int64
        ) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_indices).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_generated += len(counters)
    register_values = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(register_values, 0, np.iinfo(REGISTER_DTYPE).max).astype(
        REGISTER_DTYPE
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of row-aligned sketches of sets with known sizes.

    Returns the maximum likelihood estimate and its log-likelihood ratio against the most likely similarity at or
    above `threshold`. The likelihood uses the counts of higher and lower registers as well as equal ones.
    """
    n_higher = (left > right).sum(axis=1)
    n_lower = (left < right).sum(axis=1)
    n_equal = left.shape[1] - n_higher - n_lower
    left_share = left_sizes / (left_sizes + right_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        left_only = left_share - (1 - left_share) * similarity
        right_only = 1 - left_share - left_share * similarity
        p_higher, p_lower = (
            -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)
            for share in (left_only, right_only)
        )
        outcomes = (
            (n_higher, p_higher),
            (n_lower, p_lower),
            (n_equal, 1 - p_higher - p_lower),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    max_similarity = np.minimum(left_sizes, right_sizes) / np.maximum(
        left_sizes, right_sizes
    )
    unit_grid = np.linspace(0, 1, _GRID_POINTS)[:, None]
    split_point = np.minimum(threshold, max_similarity)
    grid = np.concatenate(
        [
            split_point * unit_grid,
            split_point + (max_similarity - split_point) * unit_grid,
        ]
    )
    log_likelihoods = log_likelihood(grid)
    log_ratio = np.where(
        max_similarity >= threshold,
        log_likelihoods.max(axis=0) - log_likelihoods[_GRID_POINTS:].max(axis=0),
        np.inf,
    )
    return (
        np.take_along_axis(grid, log_likelihoods.argmax(axis=0)[None], axis=0)[0],
        log_ratio,
    )
