"""Claims expenses per insurer. The file-level filter matches the same phrase, but keeps all accounts in a matching file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.money import zero_if_null, share, total
from balancete.functions.text import mentions_claims
from balancete.schemas import FILING_KEY


def claims_by_insurer(ledger: DataFrame) -> DataFrame:
    """Sum claims accounts at all levels per registration number and quarter, with their share of total expenses."""
    is_claim = F.col("is_claim")
    return (
        ledger.withColumn("is_claim", mentions_claims(F.col("descricao_gastos")))
        .groupBy(*FILING_KEY)
        .agg(
            F.count_if(is_claim).alias("n_claims_rows"),
            zero_if_null(total(where=is_claim)).alias("claims_total"),
            total().alias("total_despesas"),
        )
        .withColumn(
            "claims_share", share(F.col("claims_total"), F.col("total_despesas"))
        )
    )
