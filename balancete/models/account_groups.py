"""Classify ledger lines into account groups using only their description."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize
from balancete.functions.periods import period_key
from balancete.functions.text import fold, trigrams
from balancete.schemas import LINE_KEY

_N_FEATURES = 1 << 15


def _add_text_features(df: DataFrame) -> DataFrame:
    """Add hashed word and character trigram features of the description. Trigrams add robustness to typos."""
    text = F.col("folded")
    terms = F.concat(
        F.split(text, " "), trigrams(F.concat(F.lit("^"), text, F.lit("$")))
    )
    tokenized_df = df.withColumn("folded", fold(F.col("descricao_gastos"))).withColumn(
        "terms", terms
    )
    return HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="terms", outputCol="features"
    ).transform(tokenized_df)


def _train_and_predict(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
    """Train a classifier and add `predicted` to `predict_df`: a group seen in training, or null if there were none.

    Groups have one or two digits, so at most 110 are collected to the driver.
    """
    groups = sorted(
        row.account_group
        for row in train_df.select("account_group").distinct().collect()
    )
    known_groups = F.lit(groups).cast("array<string>")
    if len(groups) < 2:
        return predict_df.withColumn("predicted", F.get(known_groups, 0))
    labelled_df = _add_text_features(train_df).withColumn(
        "label", F.array_position(known_groups, F.col("account_group")) - 1
    )
    model = NaiveBayes(smoothing=0.1, weightCol="n_lines").fit(labelled_df)
    return model.transform(_add_text_features(predict_df)).withColumn(
        "predicted", known_groups[F.col("prediction").cast("int")]
    )


def infer_groups(ledger: DataFrame) -> DataFrame:
    """Predict the account group for lines without a valid code and for the latest quarter, the holdout set.

    Naive Bayes is trained on all earlier lines that have a group. Each distinct description is
    featurised once and weighted by its line count.
    """
    account_code = F.col("cd_conta_contabil")
    lines = ledger.where(F.col("descricao_gastos").isNotNull()).select(
        *LINE_KEY,
        "descricao_gastos",
        F.when(account_code.rlike(r"\A[0-9]+\z"), account_code.substr(1, 2)).alias(
            "account_group"
        ),
        period_key().alias("periodo"),
    )
    counts = materialize(
        lines.groupBy("descricao_gastos", "account_group", "periodo").count()
    )
    latest_period = counts.agg(F.max("periodo")).first()[0]
    needs_prediction = F.col("account_group").isNull() | (
        F.col("periodo") == latest_period
    )

    train_df = (
        counts.where(~needs_prediction)
        .groupBy("descricao_gastos", "account_group")
        .agg(F.sum("count").alias("n_lines"))
    )
    descriptions = counts.where(needs_prediction).select("descricao_gastos").distinct()
    predictions = _train_and_predict(train_df, descriptions)
    return lookup_join(
        lines.where(needs_prediction),
        predictions.select("descricao_gastos", "predicted"),
        ["descricao_gastos"],
        spread_by=LINE_KEY,
    ).select(*LINE_KEY, "descricao_gastos", "account_group", "predicted")
