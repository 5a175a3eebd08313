"""The reports identify insurers by legal name. These checks show where that merges or splits companies."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize
from balancete.distributed.similarity import find_similar_texts
from balancete.distributed.tasks import repartition_to_cores
from balancete.functions.money import total
from balancete.functions.text import fold


def find_ambiguous_names(facts: DataFrame) -> DataFrame:
    """Find names shared by multiple tax ids, with each tax id's expense and the combined total shown in reports."""
    insurer_totals = materialize(
        facts.where(F.col("razao_social").isNotNull())
        .groupBy("razao_social", "cnpj", "reg_ans", "uf")
        .agg(total().alias("total_despesas"))
    )
    name_totals = insurer_totals.groupBy("razao_social").agg(
        F.count("*").alias("n_tax_ids"), total("total_despesas").alias("name_total")
    )
    return lookup_join(
        insurer_totals,
        name_totals.where(F.col("n_tax_ids") > 1),
        ["razao_social"],
        spread_by=["cnpj"],
    )


def find_similar_names(
    registry: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Find pairs of registry entries by trigram similarity of their names, ignoring case, accents and punctuation.

    Each distinct name is compared once, regardless of how many entries share it.
    """
    entries = materialize_lookup(
        registry.where(F.col("razao_social").isNotNull())
        .select("cnpj", fold(F.col("razao_social")).alias("text"))
        .where(F.length("text") >= 3)
    )
    duplicate_names = entries.rows.groupBy("text").count().where(F.col("count") > 1)
    name_pairs = find_similar_texts(entries.rows, threshold).union(
        duplicate_names.select("text", "text", F.lit(1.0))
    )

    left_entries = repartition_to_cores(entries.rows, "cnpj").toDF("holder", "text_a")
    left_matches = lookup_join(
        left_entries, name_pairs, ["text_a"], spread_by=["holder"]
    ).withColumnRenamed("text_b", "text")
    entry_pairs = lookup_join(left_matches, entries, ["text"], spread_by=["holder"])
    return entry_pairs.where(
        (F.col("text_a") != F.col("text")) | (F.col("holder") < F.col("cnpj"))
    ).select(
        F.least("holder", "cnpj").alias("cnpj_a"),
        F.greatest("holder", "cnpj").alias("cnpj_b"),
        "similarity",
    )
