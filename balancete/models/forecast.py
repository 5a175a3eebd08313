"""Forecast each insurer's total for the latest quarter from the preceding quarters.

A single insurer's history is too short and noisy to estimate seasonality, but insurers of the same type share it.
Seasonality and drift are therefore estimated per type, pooling all of its insurers. Each historical total is then
projected to the target quarter, and the insurer's forecast is the recency-weighted median of these projections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize
from balancete.functions.money import total
from balancete.functions.periods import quarter_index

# Clip log-scale effects so that an outlier (e.g. a misplaced separator) counts as at most about 2x or 0.5x.
_MAX_EFFECT = 0.7
# Number of zero-valued pseudo-observations, which shrink the effects of rare insurer types towards zero.
_PRIOR_OBSERVATIONS = 5
# Fraction of the trend that carries into the next quarter. Damping keeps the forecast bounded over any horizon.
_DAMPING = 0.98


def _shrunk_mean(effect: Column) -> Column:
    clipped = F.when(
        effect.isNotNull(),
        F.greatest(F.least(effect, F.lit(_MAX_EFFECT)), F.lit(-_MAX_EFFECT)),
    )
    return F.coalesce(F.sum(clipped), F.lit(0.0)) / (
        F.count(effect) + _PRIOR_OBSERVATIONS
    )


def _fit_seasonality_and_drift(history: DataFrame) -> DataFrame:
    """Estimate log-scale quarter-of-year effects (`seasons`) and quarterly `drift` for each insurer type."""
    time_window = Window.partitionBy("razao_social").orderBy("quarter")
    log_amount = F.log(F.when(F.col("amount") > 0, F.col("amount")))
    effects = history.select(
        "kind",
        "quarter",
        (
            log_amount - F.median(log_amount).over(Window.partitionBy("razao_social"))
        ).alias("above_usual"),
        (log_amount - F.max(log_amount).over(time_window.rangeBetween(-4, -4))).alias(
            "yearly_change"
        ),
    )
    seasonal_effects = (
        _shrunk_mean(F.when(F.col("quarter") % 4 == season, F.col("above_usual")))
        for season in range(4)
    )
    return effects.groupBy("kind").agg(
        F.array(*seasonal_effects).alias("seasons"),
        (_shrunk_mean(F.col("yearly_change")) / 4).alias("drift"),
    )


def forecast_latest_quarter(facts: DataFrame) -> DataFrame:
    """Return the previous total, actual total and out-of-sample forecast for each named insurer with history."""
    totals = materialize(
        facts.groupBy("razao_social", quarter_index().alias("quarter")).agg(
            total().alias("amount"),
            F.coalesce(F.min("modalidade"), F.lit("")).alias("kind"),
        )
    )
    target_quarter = F.lit(totals.agg(F.max("quarter")).first()[0]).cast("int")
    quarter = F.col("quarter")
    seasonal_effects = F.col("seasons")
    history = totals.where(
        F.col("razao_social").isNotNull() & (quarter < target_quarter)
    )
    actuals = totals.where(quarter == target_quarter).select(
        "razao_social", F.col("amount").alias("actual_total")
    )

    trend = (
        F.col("drift")
        * (1 - F.pow(_DAMPING, target_quarter - quarter))
        / (1 - _DAMPING)
    )
    projected = F.col("amount") * F.exp(
        seasonal_effects[target_quarter % 4] - seasonal_effects[quarter % 4] + trend
    )
    insurer_window = Window.partitionBy("razao_social")
    weight_below, weight_above = (
        F.sum("weight").over(insurer_window.orderBy(order("carried")))
        for order in (F.asc, F.desc)
    )
    forecasts = (
        lookup_join(
            history,
            _fit_seasonality_and_drift(history),
            ["kind"],
            spread_by=["razao_social"],
        )
        .withColumns(
            {
                "carried": projected,
                "weight": 1
                / F.sqrt(F.row_number().over(insurer_window.orderBy(quarter.desc()))),
            }
        )
        .withColumn("centrality", F.least(weight_below, weight_above))
        .groupBy("razao_social")
        .agg(
            F.max_by("amount", quarter).alias("previous_total"),
            F.max_by("carried", F.struct("centrality", quarter)).alias("forecast"),
        )
    )
    return forecasts.join(actuals, "razao_social", "left").select(
        "razao_social", "previous_total", "actual_total", "forecast"
    )
