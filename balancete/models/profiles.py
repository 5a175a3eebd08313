"""Insurer expense profiles by account group, used for peer search, clustering and insurer type classification."""

from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.neighbours import find_nearest_neighbours
from balancete.distributed.scratch import materialize
from balancete.functions.money import share, total


def build_expense_profiles(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the absolute expense and its share per registered insurer and two-digit account group."""
    account_code = F.col("cd_conta_contabil")
    volumes = (
        ledger.where(account_code.rlike(r"\A[0-9]{2,}\z"))
        .groupBy("reg_ans", account_code.substr(1, 2).alias("account_group"))
        .agg(total(F.abs("valor_despesas")).alias("volume"))
        .where(F.col("volume") > 0)
        .join(
            registry.select(F.col("reg_op").alias("reg_ans")).distinct(),
            "reg_ans",
            "semi",
        )
    )
    # An insurer has at most 100 account groups, which bounds the window partition size.
    return volumes.withColumn(
        "share",
        share(F.col("volume"), F.sum("volume").over(Window.partitionBy("reg_ans"))),
    )


def build_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Return one row per insurer with a dense `shares` vector over all observed account groups."""
    profiles = materialize(profiles)
    groups = sorted(
        row.account_group
        for row in profiles.select("account_group").distinct().collect()
    )
    share_by_group = F.map_from_entries(
        F.collect_list(F.struct("account_group", "share"))
    ).alias("by_group")
    shares = F.transform(
        F.lit(groups).cast("array<string>"),
        lambda g: F.coalesce(F.col("by_group")[g], F.lit(0.0)),
    )
    return materialize(
        profiles.groupBy("reg_ans")
        .agg(share_by_group)
        .select("reg_ans", shares.alias("shares"))
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(vector, lambda x: x * x), F.lit(0.0), add))


def find_nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each insurer's `k` nearest neighbours by cosine similarity of their expense profiles."""
    vectors = build_profile_vectors(profiles).withColumn(
        "length", _l2_norm(F.col("shares"))
    )
    unit_vector = F.transform("shares", lambda x: x / F.col("length"))
    peers = find_nearest_neighbours(
        vectors.select(F.col("reg_ans").alias("id"), unit_vector.alias("vector")), k
    )
    return peers.select(
        F.col("id").alias("reg_ans"),
        F.col("neighbour").alias("peer_reg_ans"),
        "place",
        "similarity",
    )


def cluster_insurers(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster insurers with k-means and return each one's segment and distance to its centroid."""
    vectors = build_profile_vectors(profiles)
    first_row = vectors.first()
    if first_row is None:
        return vectors.select(
            "reg_ans", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    points = vectors.withColumn("features", array_to_vector(F.col("shares")))
    clustered = (
        KMeans(k=k, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment")
        .fit(points)
        .transform(points)
    )
    mean_vector = F.array(
        *(F.avg(F.col("shares")[i]) for i in range(len(first_row.shares)))
    )
    # Safe to broadcast: one row per segment.
    centroids = F.broadcast(
        clustered.groupBy("segment").agg(mean_vector.alias("centre"))
    )
    distance = _l2_norm(F.zip_with("shares", "centre", lambda x, y: x - y))
    return clustered.join(centroids, "segment").select(
        "reg_ans", "segment", distance.alias("distance")
    )


def classify_insurer_types(
    profiles: DataFrame, registry: DataFrame, n_neighbours: int = 9
) -> DataFrame:
    """Predict the insurer type of every profiled registry entry by a weighted k-nearest-neighbours vote.

    Registration numbers ending in 0 or 5 form a holdout set for measuring accuracy and do not vote. Votes are
    stored as rows, so any number of classes is supported. Ties go to the lowest label by code point.
    """
    # The square roots of the shares form a unit vector and have similar variance in large and small account groups.
    sqrt_shares = F.transform("shares", lambda x: F.sqrt(x))
    points = build_profile_vectors(profiles).select(
        F.col("reg_ans").alias("id"), sqrt_shares.alias("vector")
    )
    registered = registry.select("cnpj", F.col("reg_op").alias("id"), "modalidade")
    entries = materialize(
        lookup_join(
            registered, points.select("id"), ["id"], "semi", spread_by=["cnpj"]
        ).withColumn("held_out", F.col("id").substr(-1, 1).isin("0", "5"))
    )
    train_labels = (
        entries.where(~F.col("held_out") & F.col("modalidade").isNotNull())
        .select("id", "modalidade")
        .distinct()
    )

    neighbours = find_nearest_neighbours(
        points, n_neighbours, among=points.join(train_labels, "id", "semi")
    )
    # An insurer's own label has zero weight, so it is only a fallback when there are no labelled neighbours.
    votes = neighbours.select(
        "id", "neighbour", (1 / F.sqrt("place")).alias("weight")
    ).union(train_labels.select("id", "id", F.lit(0.0)).distinct())
    predictions = (
        lookup_join(
            materialize(votes),
            train_labels.toDF("neighbour", "kind"),
            ["neighbour"],
            spread_by=["id"],
        )
        .groupBy("id", "kind")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .groupBy("id")
        .agg(F.min_by("kind", F.struct(-F.col("weight"), "kind")).alias("predicted"))
    )
    return lookup_join(entries, predictions, ["id"], "left", spread_by=["cnpj"]).select(
        "cnpj", F.col("id").alias("reg_op"), "modalidade", "held_out", "predicted"
    )
