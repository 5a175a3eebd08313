"""Entity resolution: assign a stable id to each company across all registry snapshots.

A record is a distinct combination of registration number, tax id and legal name in any snapshot. Two
records match if they share a valid tax id, or agree on two of those three fields. Name matching ignores
case, accents and punctuation. Tax id matching tolerates one wrong digit, one missing digit or one adjacent
transposition. A name or registration number alone is never enough, because both get reused.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed import graphs
from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize
from balancete.functions import tax_ids
from balancete.functions.text import fold, null_if_empty
from balancete.operators.registry import normalize

_RECORD_COLUMNS = ["reg_op", "cnpj", "razao_social"]


def _records(raw_registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    normalized = normalize(
        snapshots.unionByName(raw_registry, allowMissingColumns=True),
        keep=["downloaded_on"],
    )
    return (
        normalized.groupBy(*_RECORD_COLUMNS)
        .agg(
            F.min("downloaded_on").alias("first_seen"),
            F.max("downloaded_on").alias("last_seen"),
            F.bool_or(F.col("downloaded_on").isNull()).alias("is_current"),
            F.max("data_registro_ans").alias("registered_on"),
        )
        .withColumns(
            {
                "node": F.to_json(F.array(*_RECORD_COLUMNS)),
                "name": null_if_empty(fold(F.col("razao_social"))),
                "root": tax_ids.extract_company_root(F.col("cnpj")),
            }
        )
    )


def _matching_keys() -> Column:
    """Build a record's match keys. Single-digit deletion variants let tax ids one edit apart share a key."""

    def build_key(key_type: str, *parts: Column | str) -> Column:
        return F.concat(
            F.lit(key_type), *(F.concat(F.lit("|"), part) for part in parts)
        )

    cnpj = F.col("cnpj")
    is_plausible = (F.abs(F.length(cnpj) - tax_ids.CNPJ_LENGTH) <= 2) & ~cnpj.rlike(
        r"\A(.)\1*\z"
    )
    deletion_variants = F.transform(
        F.sequence(F.lit(1), F.length(cnpj) + 1),
        lambda pos: F.overlay(cnpj, F.lit(""), pos, 1),
    )
    variants = F.when(is_plausible, deletion_variants).otherwise(F.array())
    return F.concat(
        F.array(
            build_key("tax_id", F.when(F.col("root").isNotNull(), cnpj)),
            build_key("name_and_root", "name", "root"),
            build_key("name_and_number", "name", "reg_op"),
            build_key("tax_id_and_number", cnpj, "reg_op"),
        ),
        F.transform(
            variants, lambda variant: build_key("tax_id_and_number", variant, "reg_op")
        ),
        F.transform(
            variants, lambda variant: build_key("tax_id_and_name", variant, "name")
        ),
    )


def resolve_identities(raw_registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every record with its `company_id` and the company's canonical registration number, tax id and name.

    The id is a hash of the company's earliest record, so it stays stable across later snapshots unless
    they cause two companies to be merged.
    """
    records = materialize(_records(raw_registry, snapshots))
    edges = graphs.find_shared_links(
        records.select("node", F.explode(_matching_keys()).alias("key"))
    )
    clustered = materialize(
        records.join(
            graphs.find_connected_components(edges), "node", "left"
        ).withColumn("component", F.coalesce("component", "node"))
    )

    def pick_canonical(name: str, is_valid: Column) -> Column:
        return F.max(
            F.struct(is_valid, "is_current", "last_seen", "registered_on", name)
        )[name].alias(f"company_{name}")

    earliest_node = F.min(F.struct(F.col("first_seen").isNull(), "first_seen", "node"))[
        "node"
    ]
    companies = clustered.groupBy("component").agg(
        F.substring(F.sha2(earliest_node, 256), 1, 32).alias("company_id"),
        F.count("*").alias("n_records"),
        pick_canonical("reg_op", F.col("reg_op").isNotNull()),
        pick_canonical("cnpj", F.col("root").isNotNull()),
        pick_canonical("razao_social", F.col("name").isNotNull()),
    )
    return lookup_join(clustered, companies, ["component"], spread_by=["node"]).select(
        *_RECORD_COLUMNS,
        "first_seen",
        "last_seen",
        "is_current",
        *companies.columns[1:],
    )
