"""Sigma-clipped quarterly means: outliers are removed until convergence, so very large insurers do not skew the mean."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.functions.evaluation import cached_expression
from balancete.functions.money import share
from balancete.schemas import QUARTER_KEY

_CENTS_TYPE = "decimal(27,0)"

# A squared total can overflow Spark's 38-digit precision, so totals are split into high and low parts at this base.
_SPLIT_BASE = 10**12


@dataclass(frozen=True)
class _Kept:
    """Summary statistics, in cents, of a quarter's retained totals, which always form a single interval."""

    count: int
    total: int
    squares: int
    lowest: int
    highest: int

    @classmethod
    def from_row(cls, row: Row) -> "_Kept":
        sum_of_squares = (
            int(row.high_high) * _SPLIT_BASE**2
            + 2 * int(row.high_low) * _SPLIT_BASE
            + int(row.low_low)
        )
        return cls(
            row.n, int(row.total), sum_of_squares, int(row.lowest), int(row.highest)
        )

    def within(self, n_stddevs: int) -> tuple[int, int]:
        """Return the bounds narrowed to `n_stddevs` sample standard deviations from the mean, using exact arithmetic."""
        n = self.count
        scaled_margin = math.isqrt(
            n_stddevs**2 * n * (n * self.squares - self.total**2) // max(n - 1, 1)
        )
        return max(self.lowest, -((scaled_margin - self.total) // n)), min(
            self.highest, (self.total + scaled_margin) // n
        )


def _lookup_by_quarter(values_by_period: dict[int, int]) -> Column:
    """Look up each row's `periodo` in a mapping of integer values, returning null for a missing key."""
    lookup_map = F.from_json(
        F.lit(json.dumps(values_by_period)), f"map<string,{_CENTS_TYPE}>"
    )
    return lookup_map[F.col("periodo").cast("string")]


@cached_expression
def _moment_aggregates() -> tuple[Column, ...]:
    high, low = F.col("high"), F.col("low")
    return (
        F.count("*").alias("n"),
        F.sum("cents").alias("total"),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
        F.sum(high * high).alias("high_high"),
        F.sum(high * low).alias("high_low"),
        F.sum(low * low).alias("low_low"),
    )


def _collect_quarter_stats(totals: DataFrame) -> dict[int, _Kept]:
    return {
        row.periodo: _Kept.from_row(row)
        for row in totals.groupBy("periodo").agg(*_moment_aggregates()).collect()
    }


def compute_clipped_means(totals: DataFrame, n_stddevs: int = 3) -> DataFrame:
    """Compute each quarter's mean after iteratively dropping totals over `n_stddevs` standard deviations from it.

    Each iteration runs one aggregation over the quarters that have not converged. Only a few statistics
    per quarter are collected to the driver, and the totals are never rewritten.
    """
    cents = F.col("cents")
    totals = materialize(
        totals.select(
            *QUARTER_KEY,
            "periodo",
            (F.col("total_trimestre") * 100).cast(_CENTS_TYPE).alias("cents"),
        )
        .withColumn("low", (cents % _SPLIT_BASE).cast("decimal(12,0)"))
        .withColumn(
            "high", ((cents - F.col("low")) / _SPLIT_BASE).cast("decimal(15,0)")
        )
    )
    quarter_stats = _collect_quarter_stats(totals)
    n_iterations = dict.fromkeys(quarter_stats, 0)
    while True:
        bounds = {
            period: stats.within(n_stddevs) for period, stats in quarter_stats.items()
        }
        unconverged = [
            period
            for period, stats in quarter_stats.items()
            if bounds[period] != (stats.lowest, stats.highest)
        ]
        if not unconverged:
            break
        lower_bound, upper_bound = (
            _lookup_by_quarter({period: bounds[period][i] for period in unconverged})
            for i in (0, 1)
        )
        quarter_stats |= _collect_quarter_stats(
            totals.where(cents.between(lower_bound, upper_bound))
        )
        n_iterations |= {period: n_iterations[period] + 1 for period in unconverged}

    n_retained = _lookup_by_quarter(
        {period: stats.count for period, stats in quarter_stats.items()}
    ).cast("long")
    retained_total = _lookup_by_quarter(
        {period: stats.total for period, stats in quarter_stats.items()}
    )
    counts = totals.groupBy(*QUARTER_KEY, "periodo").agg(
        F.count("*").alias("n_insurers"),
        F.count_if(cents * n_retained > retained_total).alias("n_above"),
    )
    return counts.select(
        *QUARTER_KEY,
        "n_insurers",
        _lookup_by_quarter(n_iterations).cast("int").alias("n_rounds"),
        n_retained.alias("n_kept"),
        share(retained_total, n_retained * 100).alias("clipped_mean"),
        "n_above",
    )
