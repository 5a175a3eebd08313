"""Tests for source mixing: per-source targets, block assignment to shards, and the output texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from balancete.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    apply_mix_plan,
    permute_index,
    plan_mix,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
)
from tests.support.compare import assert_rows_equal, get_physical_plan


def make_documents_with_source(spark, rows):
    return table(spark, rows, doc_id="int64", source="string", text="string")


def make_numbered_text(doc_id: int, count: int) -> str:
    return " ".join(f"{doc_id}-{i}" for i in range(count))


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases_df = table(
        spark,
        [(size, key) for size in (1, 2, 7, 1000) for key in (0, 1)],
        size="int64",
        key="int64",
    )
    permutation_col = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: permute_index(i, F.col("size"), F.col("key")),
    )
    result = cases_df.select("size", permutation_col).collect()
    assert all(sorted(indices) == list(range(size)) for size, indices in result)
    first, second = (indices for size, indices in result if size == 1000)
    assert sum(a == b or a == i for i, (a, b) in enumerate(zip(first, second))) < 10


@pytest.mark.usefixtures("as_on_a_cluster")
def test_targets_are_redistributed_and_met_with_full_blocks_across_shards(spark):
    rng = random.Random(0)
    sources = ["B"] * 10 + ["a"] * 100 + ["é"] * 30 + [None] * 60
    rows = [
        (doc_id, source, make_numbered_text(doc_id, 100 + (37 if doc_id % 2 else -37)))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_documents_with_source(spark, rows)
    config = MixConfig(block_words=16, blocks_per_shard=300)
    weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
    assert dict(weights_df.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}
    mix_plan = plan_mix(docs_df, weights_df, config)

    # Of the 30,000-word budget, B and then é and null are capped at twice their size, leaving 10,000 for a.
    targets = {"B": 2000, "a": 10_000, "é": 6000, "null": 12_000}
    usage_pdf = mix_plan.usage().fillna("null").toPandas()
    assert usage_pdf.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert usage_pdf.groupby("source").taken.sum().to_dict() == targets
    assert (
        len(usage_pdf) == len(rows) and (usage_pdf.taken <= 2 * usage_pdf["size"]).all()
    )

    pieces_pdf = mix_plan.pieces.withColumn(
        "document", F.col("document.doc_id")
    ).toPandas()
    slots_pdf = pieces_pdf.groupby(["shard", "slot"]).agg(
        n_words=("n_words", "sum"), doc_id=("document", "min")
    )
    assert slots_pdf.n_words.max() == 16 and (slots_pdf.n_words < 16).sum() <= 2 * len(
        targets
    )
    assert list(slots_pdf.index) == [divmod(i, 300) for i in range(len(slots_pdf))]
    source_a_block_counts = (
        slots_pdf.doc_id.between(10, 109).groupby("shard").sum()[:-1]
    )
    assert (
        source_a_block_counts.between(70, 130).all()
        and source_a_block_counts.nunique() > 1
    )

    replanned_df = plan_mix(
        make_documents_with_source(spark, rng.sample(rows, len(rows))),
        weights_df,
        config,
    ).pieces
    assert_rows_equal(
        replanned_df.withColumn("document", F.col("document.doc_id")),
        pieces_pdf.values.tolist(),
    )
    assert not re.search(
        "Python|Pandas|ArrowEval|MapInArrow", get_physical_plan(replanned_df)
    )


def test_mixed_documents_contain_exactly_the_sampled_words(spark):
    rows = [
        (doc_id, "large", make_numbered_text(doc_id, 50)) for doc_id in range(20)
    ] + [(20, "large", make_numbered_text(20, 30_000))]
    rows += [(21, "small", " kept\tas  it\nis "), *[(None, "small", "twice")] * 2]
    rows += [(22, "small", None), (23, "silent", " "), (24, "unweighted", "never")]
    weights_df = table(
        spark,
        [("large", 1), ("small", 1), ("small", 1), ("silent", 1)],
        source="string",
        weight="double",
    )
    docs_df = with_colliding_columns(
        make_documents_with_source(spark, rows), "size", "epoch"
    )
    mix_plan = plan_mix(docs_df, weights_df, MixConfig(volume=0.5, block_words=32))
    mixed_df = apply_mix_plan(docs_df, mix_plan)
    result = mixed_df.collect()

    word_counts = Counter(row.doc_id for row in result for _ in row.text.split())
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mix_plan.usage().collect()}
    )
    assert word_counts.total() == 31_006 // 2 and not word_counts.keys() & {22, 23, 24}
    assert Counter(row.text for row in result if row.source == "small") == {
        " kept\tas  it\nis ": 2,
        "twice": 2,
    }
    assert all(
        line in rows[row.doc_id][2]
        for row in result
        if row.source == "large"
        for line in row.text.split("\n")
    )
    assert mixed_df.columns == docs_df.columns
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    docs_df = make_documents_with_source(spark, rows)
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).usage().collect() == [
        (1, None, 0, 0, 0.0, 0)
    ] * len(rows)
