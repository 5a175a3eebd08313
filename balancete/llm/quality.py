"""Score document quality with a sparse rule ensemble over full-text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.frames import hash_to_uniform, unique_column_name
from balancete.llm.rule_ensemble import RuleEnsemble, fit_rules
from balancete.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

DEFAULT_QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) from text alone.

    The model is fitted on at most `max_examples` labelled documents, sampled by a hash of their id, and only their
    statistics are collected to the driver. A larger `penalty` keeps fewer rules. Null, conflicting and unmatched
    labels are ignored, and duplicate rows count once. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    # Prefilter to slightly more than `max_examples`, so that few rows reach the single task that applies the limit.
    sample_fraction = 1.1 * max_examples / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.where(hash_to_uniform("doc_id") < sample_fraction)
        .orderBy(hash_to_uniform("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", compute_text_statistics("text").alias("statistics")
        )
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy("doc_id", *STATISTIC_NAMES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: np.asarray(examples[name], float) for name in STATISTIC_NAMES}
    return fit_rules(
        features, np.asarray(examples["quality"], float), n_trees, depth, penalty
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`: 1 if `score` >= `threshold`, else 0.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows get the same score.
    A null text is scored as an empty string, whose statistics are all 0.
    """
    statistics_col = unique_column_name(docs, "_statistics")
    return (
        docs.withColumn(statistics_col, compute_text_statistics("text"))
        .withColumn("score", model.probability(F.col(statistics_col)))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .drop(statistics_col)
    )


def keep_good(
    docs: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.where(model.probability(compute_text_statistics("text")) >= threshold)
