"""Tests for quality scoring. The rule ensemble is evaluated on held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from balancete.llm import quality, queries
from balancete.llm.quality import keep_good, score_quality, train_quality_model
from balancete.llm.rule_ensemble import fit_rules
from balancete.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows_equal


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def test_computes_statistics_for_short_empty_and_null_texts(spark):
    texts = ["Ha ha, 12 #.\n\nok!\nok!", "", None]
    result = sorted(
        documents(spark, enumerate(texts))
        .select("doc_id", compute_text_statistics("text"))
        .collect()
    )
    expected = [
        6,
        21 / 6,
        2,
        6,
        1 / 21,
        2 / 21,
        1 / 21,
        2 / 21,
        1 / 21,
        1 / 6,
        1 / 6,
        0,
        1 / 3,
        1 / 3,
    ]
    assert list(result[0][1]) == pytest.approx(expected)
    assert list(result[1][1]) == list(result[2][1]) == [0] * len(STATISTIC_NAMES)


def test_sparse_ensemble_recovers_feature_interaction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    examples_pdf = pd.DataFrame(
        rng.random((4000, 4)), columns=["x", "y", "noise", "more_noise"]
    )
    examples_pdf["truth"] = (examples_pdf.x > 0.4) & (examples_pdf.y < 0.7)
    labels = (examples_pdf.truth ^ (rng.random(4000) < 0.05))[:3000].to_numpy(float)
    model = fit_rules(
        {
            name: examples_pdf[name][:3000].to_numpy()
            for name in examples_pdf.columns[:4]
        },
        labels,
        40,
        3,
        0.005,
    )
    assert 0 < len(model.weights) < 15 and "x > 0." in str(model)
    held_out_rows = (
        spark.createDataFrame(examples_pdf[3000:])
        .select("truth", model.probability(F.struct("*")) > 0.5)
        .collect()
    )
    assert np.mean([truth == predicted for truth, predicted in held_out_rows]) >= 0.98


def test_predicts_held_out_labels_without_label_leakage(spark, medium_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
        >= 0.9
    ).all()

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores_df)


def test_scores_edge_case_rows_and_caps_training_sample(spark, monkeypatch):
    rng, sample_sizes = random.Random(0), []

    def fit_rules_spy(features, labels, *args):
        sample_sizes.append(len(labels))
        return fit_rules(features, labels, *args)

    rows = [
        (
            doc_id,
            random_text(rng, 40) if doc_id % 2 else "SPAM!! " * rng.randrange(20, 60),
        )
        for doc_id in range(200)
    ]
    rows += [(200, None), (201, ""), (None, random_text(rng, 200_000)), rows[1]]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (1, 1),
        (200, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "quality", "score")
    monkeypatch.setattr(quality, "fit_rules", fit_rules_spy)
    model = train_quality_model(
        docs_df,
        with_colliding_columns(make_labels_df(spark, labels), "text"),
        max_examples=60,
    )
    result = score_quality(docs_df, model).collect()

    assert 40 < sample_sizes[0] <= 60 and len(result) == len(rows)
    assert all(
        row.predicted == row.doc_id % 2 for row in result if row.doc_id in range(200)
    )
    assert (
        all(0 <= row.score <= 1 for row in result)
        and len({row.score for row in result if not row.text}) == 1
    )
    assert_colliding_columns_preserved(result)
    assert_rows_equal(
        keep_good(docs_df, model).select("doc_id", "score"),
        [(row.doc_id, "mine") for row in result if row.predicted],
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "a")]), model).collect() == [
        (1, "a", 0.5, 1)
    ]
