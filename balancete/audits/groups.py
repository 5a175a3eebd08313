"""Business groups: registrations linked by a company root, a representative or an e-mail address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed import graphs
from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize
from balancete.functions.money import zero_if_null, total
from balancete.functions.tax_ids import extract_company_root, extract_digits
from balancete.functions.text import null_if_empty


def _extract_link_attributes(raw_registry: DataFrame) -> DataFrame:
    """Extract the link attributes of each raw row, including superseded rows. Invalid tax ids get a null root."""
    return materialize(
        raw_registry.where(F.col("registro_operadora") != "")
        .withColumn("cnpj", extract_digits(F.col("cnpj")))
        .select(
            F.col("registro_operadora").alias("node"),
            extract_company_root(F.col("cnpj")).alias("root"),
            *(
                null_if_empty(F.lower(F.trim(name))).alias(name)
                for name in ("representante", "endereco_eletronico")
            ),
        )
    )


def _build_shared_links(attributes: DataFrame) -> DataFrame:
    links = attributes.unpivot("node", None, "kind", "value")
    return graphs.find_shared_links(
        links.withColumn("key", F.concat("kind", F.lit(":"), "value"))
    )


def find_business_groups(raw_registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each registration with its group's id (the lowest member registration), size and total expense."""
    attributes = _extract_link_attributes(raw_registry)
    expenses = ledger.groupBy(F.col("reg_ans").alias("node")).agg(
        total().alias("valor_despesas")
    )
    members = materialize(
        attributes.select("node")
        .distinct()
        .join(
            graphs.find_connected_components(_build_shared_links(attributes)),
            "node",
            "left",
        )
        .join(expenses, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("n_members"),
        zero_if_null(total()).alias("group_total"),
    )
    return lookup_join(members, groups, ["component"], spread_by=["node"]).select(
        F.col("node").alias("reg_op"), "group_id", "n_members", "group_total"
    )


def compute_distance_to_invalid_tax_id(
    raw_registry: DataFrame, links_per_task: int = graphs.LINKS_PER_TASK
) -> DataFrame:
    """Find the nearest registration with an invalid tax id and its hop count; ties go to the lowest registration."""
    attributes = _extract_link_attributes(raw_registry)
    nodes = attributes.groupBy("node").agg(
        F.bool_or(F.col("root").isNull()).alias("is_source")
    )
    nearest_sources = graphs.find_nearest_sources(
        _build_shared_links(attributes), nodes.where("is_source"), links_per_task
    )
    is_source = F.col("is_source")
    return nodes.join(nearest_sources, "node", "left").select(
        F.col("node").alias("reg_op"),
        F.when(is_source, 0).otherwise(F.col("hops")).alias("hops"),
        F.when(is_source, F.col("node"))
        .otherwise(F.col("source"))
        .alias("nearest_source"),
    )
