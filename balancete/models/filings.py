"""Feature engineering and anomaly detection for quarterly filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.ranking import add_running_sums
from balancete.distributed.scratch import materialize
from balancete.functions.money import zero_if_null, share, total
from balancete.functions.periods import quarter_index, date_to_quarter_index
from balancete.functions.text import mentions_claims
from balancete.schemas import FILING_KEY

ERROR_RATE_COLUMNS = [
    "negative_lines",
    "misdated_lines",
    "zero_balances",
    "malformed_codes",
    "missing_descriptions",
]

# Lower bound on a feature's spread, so that features that are nearly always zero do not produce extreme z-scores.
_MIN_SPREAD = 0.05
# Scores based on few lines are unreliable. At this line count, a filing's squared distance is halved.
_SHRINKAGE_LINES = 10


def build_filing_features(ledger: DataFrame) -> DataFrame:
    """Return one row per registration number and quarter with its size, composition and data quality error rates."""
    abs_amount = F.abs("valor_despesas").cast("double")
    is_claim = mentions_claims(F.col("descricao_gastos"))
    error_flags = [
        F.col("valor_suspeito"),
        ~date_to_quarter_index(F.col("data")).eqNullSafe(quarter_index()),
        (F.col("vl_saldo_inicial") == 0) | (F.col("vl_saldo_final") == 0),
        ~F.coalesce("cd_conta_contabil", F.lit("")).rlike(r"\A[0-9]+\z"),
        F.col("descricao_gastos").isNull(),
    ]
    return (
        ledger.where(F.col("reg_ans").isNotNull())
        .groupBy(*FILING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            total().alias("total_despesas"),
            F.sum(abs_amount).alias("volume"),
            zero_if_null(share(F.max(abs_amount), F.sum(abs_amount))).alias(
                "largest_line"
            ),
            zero_if_null(
                share(F.sum(F.when(is_claim, abs_amount)), F.sum(abs_amount))
            ).alias("claims"),
            *(
                F.avg(flag.cast("int")).alias(name)
                for name, flag in zip(ERROR_RATE_COLUMNS, error_flags)
            ),
        )
    )


def _anomaly_features() -> dict[str, Column]:
    """Return the anomaly feature expressions by name.

    Size and composition are centred on the insurer's own median, so an insurer is not flagged just for being large.
    """
    insurer_window = Window.partitionBy("reg_ans")
    raw_features = {
        "volume": F.log1p("volume"),
        "line_count": F.log("n_rows"),
        "largest_line": F.col("largest_line"),
        "claims_share": F.col("claims"),
    }
    centred_features = {
        f"{name}_shift": value - F.median(value).over(insurer_window)
        for name, value in raw_features.items()
    }
    return centred_features | {name: F.col(name) for name in ERROR_RATE_COLUMNS}


def score_anomalies(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each filing's anomaly `score`, descending rank (`place`) and most anomalous feature (`reason`).

    Baselines are computed per insurer type and quarter of the year from each feature's median and percentile
    spread, which are robust to outliers. The score is the Euclidean norm of the robust z-scores, shrunk towards
    zero when both the filing and the insurer's median filing have few lines.
    """
    features = _anomaly_features()
    sample_size = F.greatest(
        "n_rows", F.median("n_rows").over(Window.partitionBy("reg_ans"))
    )
    insurer_types = registry.groupBy(F.col("reg_op").alias("reg_ans")).agg(
        F.min("modalidade").alias("modalidade")
    )
    filings = materialize(
        build_filing_features(ledger)
        .withColumns(
            features | {"weight": sample_size / (sample_size + _SHRINKAGE_LINES)}
        )
        .join(insurer_types, "reg_ans", "left")
        .withColumn("peers", F.struct("modalidade", "trimestre"))
    )
    # In a normal distribution, the 16th and 84th percentiles are one standard deviation from the median.
    baselines = filings.groupBy("peers").agg(
        *(
            F.percentile_approx(name, [0.16, 0.5, 0.84]).alias(f"normal_{name}")
            for name in features
        )
    )

    def abs_z_score(name: str) -> Column:
        p16, median, p84 = (F.col(f"normal_{name}")[i] for i in range(3))
        return F.abs(F.col(name) - median) / F.greatest(
            (p84 - p16) / 2, F.lit(_MIN_SPREAD)
        )

    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in features
        )
    )
    scored_df = (
        lookup_join(filings, baselines, ["peers"], spread_by=FILING_KEY)
        .withColumns({name: abs_z_score(name) for name in features})
        .select(
            *FILING_KEY,
            "modalidade",
            "n_rows",
            "total_despesas",
            F.sqrt(F.col("weight") * sum(F.col(name) ** 2 for name in features)).alias(
                "score"
            ),
            top_feature["name"].alias("reason"),
        )
    )
    ranked_df = add_running_sums(
        scored_df, [], [F.desc("score"), *FILING_KEY], filings=F.lit(1)
    )
    return ranked_df.select(*scored_df.columns, F.col("running_filings").alias("place"))
