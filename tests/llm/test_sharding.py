"""Test shard balance, ordering and slot numbering."""

import random

import pytest
from pyspark.sql import functions as F

from balancete.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support.compare import assert_rows_equal


def assert_slots_are_contiguous(rows: list) -> None:
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_are_balanced_despite_skewed_text(spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, int(rng.lognormvariate(3, 0.8))) for _ in range(2000)
    ] * 2 + [random_text(rng, 30)] * 2000
    docs_df = documents(spark, enumerate(texts))
    sharded_df = assign_shards(docs_df, 8)
    sharded_pdf = sharded_df.toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(8))
        and (sizes / sizes.mean()).between(0.95, 1.05).all()
    )
    assert (sharded_pdf.groupby("text").shard.nunique() > 1).sum() == 1
    assert_slots_are_contiguous(list(sharded_pdf.itertuples()))
    assert_rows_equal(assign_shards(docs_df.repartition(3), 8), sharded_df)


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    texts = [random_text(random.Random(seed), 5, "aZé𝔸\uff21") for seed in range(300)]
    write_shards(
        assign_shards(documents(spark, enumerate(texts)), 5, key=F.col("text")),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert [row.text for row in written_df.collect()] == sorted(texts)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (2**63 - 1, "x" * 3_000_000),
        *[(4, "same")] * 500,
    ]
    result = assign_shards(
        with_colliding_columns(documents(spark, rows), "shard", "size"), 24
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.size) for row in result],
        [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows],
    )
    assert {row.shard for row in result} <= set(range(24))
    assert_slots_are_contiguous(result)
    assert_colliding_columns_preserved(result)


def test_colocates_duplicate_rows_and_separates_distinct_ids(spark):
    sharded_df = assign_shards(documents(spark, [(1, "a"), (2, "a")] * 3000), 2)
    assert_rows_equal(
        sharded_df.groupBy("doc_id", "shard").count(), [(1, 0, 3000), (2, 1, 3000)]
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)
