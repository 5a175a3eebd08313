"""Predict the probability that a filing will later be refiled."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.functions.periods import quarter_index
from balancete.models.filings import ERROR_RATE_COLUMNS, build_filing_features
from balancete.schemas import FILING_KEY

HOLDOUT_QUARTERS = 2

# Pseudo-count that smooths each insurer's historical refiling rate towards the base rate.
_PRIOR_FILINGS = 4


def predict_refiling_risk(
    ledger: DataFrame, refilings: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return registered insurers' filings for the latest two quarters, with predicted `risk` and the `refiled` label.

    A logistic regression is trained on all earlier filings. Its features are the filing's error rates, the
    insurer's running average error rates, and the insurer's refiling rate over its prior training filings.
    """
    refiled_keys = (
        refilings.select(*FILING_KEY).distinct().withColumn("refiled", F.lit(True))
    )
    labelled = materialize(
        build_filing_features(ledger)
        .join(
            registry.select(F.col("reg_op").alias("reg_ans")).distinct(),
            "reg_ans",
            "semi",
        )
        .join(refiled_keys, FILING_KEY, "left")
        .select(
            *FILING_KEY,
            *ERROR_RATE_COLUMNS,
            F.col("refiled").isNotNull().alias("refiled"),
            quarter_index().alias("quarter")
        )
    )
    quarter_counts = sorted(
        labelled.groupBy("quarter").agg(F.count("*"), F.count_if("refiled")).collect()
    )
    train_counts = quarter_counts[:-HOLDOUT_QUARTERS]
    n_train, n_refiled = (sum(row[i] for row in train_counts) for i in (1, 2))
    is_train = F.col("quarter").isin([row.quarter for row in train_counts])
    base_rate = (n_refiled + 1) / (n_train + 2)
    if n_refiled in (0, n_train):
        return labelled.where(~is_train).select(
            *FILING_KEY, "refiled", F.lit(base_rate).alias("risk")
        )

    running_window = Window.partitionBy("reg_ans").orderBy("quarter")
    prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    refiling_rate = (
        F.count_if(is_train & F.col("refiled")).over(prior_window)
        + _PRIOR_FILINGS * base_rate
    ) / (F.count_if(is_train).over(prior_window) + _PRIOR_FILINGS)
    features = F.array(
        refiling_rate,
        *map(F.sqrt, ERROR_RATE_COLUMNS),
        *(F.sqrt(F.avg(name).over(running_window)) for name in ERROR_RATE_COLUMNS)
    )
    features_df = labelled.withColumn("traits", features)
    train_df = features_df.where(is_train).select(
        array_to_vector(F.col("traits")).alias("features"),
        F.col("refiled").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
    log_odds = sum(
        (F.col("traits")[i] * weight for i, weight in enumerate(model.coefficients)),
        model.intercept,
    )
    return features_df.where(~is_train).select(
        *FILING_KEY, "refiled", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
