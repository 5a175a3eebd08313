"""Tests for the skew-tolerant distributed primitives, checked against brute-force results."""

import random
import statistics
import string
import subprocess
import sys
from fractions import Fraction
from functools import partial
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from balancete.distributed import graphs, ranking, similarity
from balancete.distributed.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    materialize_lookup,
)
from balancete.distributed.neighbours import find_nearest_neighbours
from balancete.distributed.scratch import new_scratch_path
from balancete.distributed.similarity import find_similar_texts
from balancete.sources.cutting import cut_into_blocks
from tests.support import plain_analyses
from tests.support.builders import make_zip_archive
from tests.support.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows where a third share one hot key and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id"))
    return spark.range(9000).select(key.alias("key"), "id")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")], "key long, value string"
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"]),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join_when_lookup_is_skewed(spark, skewed, how):
    df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")], "key long, value string"
    )
    # Duplicate rows hash to the same salt, which leaves most of their key's salt buckets empty.
    duplicates_df = skewed.select("key", F.lit("x").alias("copy"))
    assert_rows_equal(
        lookup_join(df, duplicates_df, ["key"], how, spread_by=["value"]),
        df.join(duplicates_df, "key", how),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_spreads_hot_key_from_either_side_across_partitions(spark, skewed):
    uniform_df = spark.range(9000).toDF("key")
    for df, lookup_df in [(skewed, uniform_df), (uniform_df, skewed)]:
        joined_df = lookup_join(df, lookup_df, ["key"], "left", spread_by=df.columns)
        partition_ids = {
            row[1]
            for row in joined_df.select("key", F.spark_partition_id()).collect()
            if row.key == 0
        }
        assert len(partition_ids) > 1


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("how", "heavy"), [("left", None), ("anti", None), ("left", -1)]
)
def test_salted_join_keeps_partitions_below_twice_the_mean_size(spark, how, heavy):
    key = F.when(F.col("id") % 3 == 0, F.lit(heavy).cast("long")).otherwise(F.col("id"))
    df = spark.range(90_000).select(F.lit("a").alias("kind"), key.alias("key"), "id")
    lookup_df = spark.range(-1, 1000).select(
        F.lit("a").alias("kind"), F.col("id").alias("key")
    )
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    try:
        joined_df = lookup_join(
            df,
            lookup_df,
            ["kind", "key"],
            how,
            spread_by=["id"],
            keys_like=df.drop("id"),
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert sum(partition_sizes) == df.join(lookup_df, ["kind", "key"], how).count()
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 32


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark, skewed):
    lookup = materialize_lookup(
        spark.range(10).select(
            F.col("id").alias("key"), F.repeat(F.lit("é"), 1000).alias("text")
        )
    )
    assert lookup.n_rows == 10 and lookup.n_bytes > 20_000
    for limit, expect_shuffle in [(lookup.n_bytes, False), (lookup.n_bytes - 1, True)]:
        spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
        assert (
            "SortMergeJoin"
            in get_physical_plan(lookup_join(skewed, lookup, ["key"], spread_by=["id"]))
        ) == expect_shuffle


def test_pickled_task_runs_without_package_installed(tmp_path):
    file = {
        "file_path": "Trimestres/2024/1T/a.zip",
        "start": None,
        "file_bytes": make_zip_archive({"a.xlsx": "damaged"}),
    }
    pickled_task = cloudpickle.dumps(partial(cut_into_blocks, file, ".*", True, 100))
    script = "import pickle, sys; print(*pickle.load(sys.stdin.buffer)()); assert 'balancete' not in sys.modules"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"damaged workbook" in result.stdout


def test_scratch_path_uses_checkpoint_dir_and_requires_one_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        fake_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(fake_session, "x")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_sums_and_medians_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        key: sorted(rng.choices(range(-40, 40), k=size))
        for key, size in [("a", 400), ("b", 1), (None, 51)]
    }
    rows = [(key, value) for key in groups for value in groups[key]]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, value long")

    running_sums_df = ranking.add_running_sums(
        df, ["key"], ["value"], value=F.col("value")
    )
    expected = [
        (key, *pair, sum(groups[key]))
        for key in groups
        for pair in zip(groups[key], accumulate(groups[key]))
    ]
    assert_rows_equal(running_sums_df, expected)
    medians_df = ranking.compute_exact_medians(df, ["key"], F.col("value"), "median")
    assert_rows_equal(
        medians_df, [(key, float(statistics.median(groups[key]))) for key in groups]
    )


def make_links_df(spark, groups: list[list[str]]):
    links = [(node, str(key)) for key, group in enumerate(groups) for node in group]
    return graphs.find_shared_links(
        spark.createDataFrame(links + links[:3], "node string, key string")
    )


def test_connected_components_of_chain_and_hub_spanning_arrow_batches(spark):
    chain = [f"c{i:03d}" for i in range(200)]
    hub = [f"h{i}" for i in range(100)]
    links_df = make_links_df(spark, [*map(list, zip(chain, chain[1:])), hub, ["alone"]])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    try:
        components = (
            graphs.find_connected_components(links_df)
            .groupBy("component")
            .agg(F.sort_array(F.collect_list("node")))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(row[1] for row in components) == [chain, sorted(hub)]


@pytest.mark.parametrize(
    "links_per_task", [1000, 9, 1], ids=["in tasks", "finished in a task", "hop by hop"]
)
def test_nearest_source_breaks_distance_ties_by_lowest_id(spark, links_per_task):
    links_df = make_links_df(
        spark,
        [
            ["z", "b"],
            ["b", "c"],
            ["c", "d", "e"],
            ["d", "a"],
            ["c", "f"],
            ["s", "t"],
            ["x", "y"],
        ],
    )
    sources_df = spark.createDataFrame([("z",), ("a",), ("s",)], "node string")
    expected = [
        ("b", 1, "z"),
        ("d", 1, "a"),
        ("c", 2, "a"),
        ("e", 2, "a"),
        ("f", 3, "a"),
        ("t", 1, "s"),
    ]
    assert_rows_equal(
        graphs.find_nearest_sources(links_df, sources_df, links_per_task), expected
    )


@pytest.mark.parametrize("signature_size", [2, 3, 4])
def test_find_similar_texts_returns_all_matching_pairs(spark, signature_size):
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices("abc", k=rng.randrange(3, 30))) for _ in range(60)
    ]
    texts = sorted(
        {
            base[: rng.randrange(len(base))] + base[rng.randrange(len(base)) :]
            for base in base_texts * 4
        }
    )
    df = spark.createDataFrame([(text,) for text in texts * 2], "text string")
    actual = find_similar_texts(df, Fraction(3, 4), signature_size).collect()
    expected = plain_analyses.find_similar_pairs(dict(zip(texts, texts)))
    assert len(expected) > 50
    assert_rows_equal([(*sorted(row[:2]), row.similarity) for row in actual], expected)


def test_long_text_has_fixed_signature_count_and_still_matches(spark, monkeypatch):
    rng = random.Random(0)
    base_texts = [
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in [5000, *range(66, 90)]
    ]
    texts = [text for base in base_texts for text in (base, base[: len(base) * 5 // 6])]
    max_signature_counts = []

    def spy_lookup_join(df, lookup, on, **kwargs):
        if on == ["signature"]:
            max_signature_counts.append(
                df.where("size_a > 1000")
                .groupBy("id_a")
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
        return lookup_join(df, lookup, on, **kwargs)

    monkeypatch.setattr(similarity, "lookup_join", spy_lookup_join)
    actual = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        Fraction(3, 4),
    ).collect()
    assert_rows_equal(
        [(*sorted(row[:2]), row.similarity) for row in actual],
        plain_analyses.find_similar_pairs(dict(zip(texts, texts))),
    )
    assert max_signature_counts == [32]


def test_nearest_neighbours_reach_90_percent_recall_with_few_probes_in_60_dimensions(
    spark,
):
    rng = np.random.default_rng(0)
    cluster_centres = rng.dirichlet([0.5] * 60, 30)
    vectors = rng.gamma(40 * cluster_centres[rng.integers(30, size=3000)] + 0.05)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    points_df = spark.createDataFrame(
        pd.DataFrame(
            {"id": map(str, range(len(unit_vectors))), "vector": unit_vectors.tolist()}
        )
    )
    neighbours_pdf = find_nearest_neighbours(
        points_df, 5, cell_size=40, n_probes=8
    ).toPandas()
    fifth_best_similarity = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6]
    assert len(neighbours_pdf) == 5 * len(unit_vectors)
    assert (
        neighbours_pdf.similarity
        >= fifth_best_similarity[neighbours_pdf.id.astype(int)] - 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize(("n_points", "cell_size"), [(300, 12), (4, 1)])
def test_nearest_neighbours_are_exact_with_duplicate_vectors(
    spark, n_points, cell_size
):
    vectors = np.random.default_rng(0).dirichlet([0.5] * 5, n_points)
    vectors[: n_points // 3] = vectors[0]
    unit_vectors = pd.DataFrame(
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
        index=map(str, range(n_points)),
    )
    points_df = spark.createDataFrame(
        list(zip(unit_vectors.index, unit_vectors.values.tolist())),
        "id string, vector array<double>",
    )
    neighbours_pdf = (
        find_nearest_neighbours(points_df, 5, cell_size).toPandas().sort_values("place")
    )

    similarities = plain_analyses.pairwise_cosine_similarity(unit_vectors)
    assert set(neighbours_pdf.id) == set(unit_vectors.index)
    for point_id, group in neighbours_pdf.groupby("id"):
        assert group.neighbour.is_unique
        assert list(group.similarity) == pytest.approx(
            list(similarities[point_id][group.neighbour]), abs=1e-12
        )
        assert list(group.similarity) == pytest.approx(
            list(similarities[point_id].dropna().nlargest(5)), abs=1e-12
        )
