"""Streaming jobs over corrected filings, whose lines may be duplicated, out of order or split across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize
from balancete.functions.money import zero_if_null, total
from balancete.operators import enrichment, ledger
from balancete.plans import corrections
from balancete.schemas import FILING_KEY, REFILING_KEY
from balancete.sinks.store import Publication, Snapshot, Store
from balancete.streaming.batches import deduplicate_refilings, publish_batches

LATE_LINES = "late_lines"
COUNTED_FILINGS = "counted_filings"
DAILY_ACTIVITY = "daily_activity"
LATEST_FILING_LINES = "winning_lines"
ALERTS = "alerts"

LATE_AFTER_HOURS = 168


def maintain_daily_activity(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain filing counts, line counts and total expense per filing date, routing late lines to a separate table.

    Lateness is computed from a line's own `filed_at` and `received_at`, so it does not depend on the stream's
    progress, and daily metrics are published immediately instead of waiting for a watermark.
    """
    return publish_batches(
        deduplicate_refilings(lines), store, _update_daily_activity, interval
    )


def _update_daily_activity(batch: DataFrame, publication: Publication) -> None:
    batch = materialize(batch)
    if batch.isEmpty() and DAILY_ACTIVITY in publication.tables:
        return
    is_late = F.col("received_at") > F.col("filed_at") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    filed_on = F.col("filed_at").cast("date").alias("filed_on")

    filings = batch.where(~is_late).select(filed_on, "filing_id").distinct()
    new_filings = publication.unseen(COUNTED_FILINGS, filings, filings.columns)
    new_lines = ledger.parse_values(batch).select(
        filed_on,
        (~is_late).cast("long").alias("n_lines"),
        is_late.cast("long").alias("n_late"),
        F.when(~is_late, F.col("valor_despesas")).alias("total_despesas"),
    )
    increments = new_filings.select(
        "filed_on", F.lit(1).alias("n_filings")
    ).unionByName(new_lines, allowMissingColumns=True)
    counts = (
        zero_if_null(F.sum(name)).alias(name)
        for name in ("n_filings", "n_lines", "n_late")
    )
    by_day = publication.read_with(DAILY_ACTIVITY, increments).groupBy("filed_on")
    publication.replace(
        DAILY_ACTIVITY,
        by_day.agg(
            *counts, zero_if_null(total("total_despesas")).alias("total_despesas")
        ),
    )
    publication.append(COUNTED_FILINGS, new_filings)
    publication.append(LATE_LINES, batch.where(is_late))


def maintain_latest_filings(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the lines of the latest filing per registration number and quarter, typed and with a `problem` column."""

    def upsert(batch: DataFrame, publication: Publication) -> None:
        ingested = corrections.ingest_batch(publication, batch)
        ingested.update.replace(
            LATEST_FILING_LINES, ledger.parse_values(ingested.lines)
        )

    return publish_batches(lines, store, upsert, interval)


def summarize_latest_filings(snapshot: Snapshot) -> DataFrame:
    """Return the count and total expense of valid lines for each filing stored by `maintain_latest_filings`."""
    return (
        snapshot.read(LATEST_FILING_LINES)
        .groupBy(*FILING_KEY, "filing_id")
        .agg(
            F.max("filed_at").alias("filed_at"),
            F.count("valor_despesas").alias("n_lines"),
            zero_if_null(total()).alias("total_despesas"),
        )
    )


def emit_alerts(
    lines: DataFrame, registry: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per line that has a negative expense or whose registration number has no valid tax ID."""
    tax_id_lookup = materialize_lookup(
        enrichment.select_insurer_details(registry, ["cnpj_invalido"])
        .groupBy("reg_ans")
        .agg(F.bool_and("cnpj_invalido").alias("cnpj_invalido"))
    )

    def append_alerts(batch: DataFrame, publication: Publication) -> None:
        batch = materialize(batch)
        valid_lines = ledger.parse_values(batch).where(F.col("problem").isNull())
        flagged_lines = lookup_join(
            valid_lines, tax_id_lookup, ["reg_ans"], "left", spread_by=REFILING_KEY
        ).select(
            *REFILING_KEY,
            "filed_at",
            "reg_ans",
            "cd_conta_contabil",
            "valor_despesas",
            (F.col("valor_despesas") < 0).alias("valor_suspeito"),
            F.coalesce("cnpj_invalido", F.lit(True)).alias("cnpj_invalido"),
        )
        publication.append(
            ALERTS,
            flagged_lines.where(F.col("valor_suspeito") | F.col("cnpj_invalido")),
        )
        publication.append(corrections.INVALID_LINES, ledger.get_invalid_lines(batch))

    return publish_batches(deduplicate_refilings(lines), store, append_alerts, interval)
