"""End-to-end pipeline from a landing folder to the published tables and the three reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.plans import quarterly, warehouse
from balancete.plans.exports import FACT_EXPORT, SUMMARY_EXPORT
from balancete.plans.warehouse import FACT_TABLE, REGISTRY_TABLE, SUMMARY_TABLE
from balancete.reports.windows import build_headline_reports
from balancete.sinks.store import Store


def run_end_to_end(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    n_quarters: int = 3,
    allow_empty: bool = False,
) -> DataFrame:
    """Run the quarterly pipeline with the landing folder's registry, then load the tables from its exports.

    Returns (`report`, `place`, `subject`, `measure`): the headline reports over the published facts, plus each
    table's `stored` and `refused` row counts. A rerun skips stages whose input has not changed.
    """
    quarterly.run(spark, landing_dir, None, out_dir, n_quarters, allow_empty)
    store = Store(spark, out_dir)
    snapshot = store.latest()
    if snapshot.notes.get("published") == snapshot.notes["exported"]:
        warehouse.register_tables(snapshot)
    else:
        staged = {
            REGISTRY_TABLE: snapshot.read(quarterly.LANDED_REGISTRY).drop("file_path"),
            FACT_TABLE: warehouse.read_export(
                spark, FACT_TABLE, snapshot.export_path(FACT_EXPORT)
            ),
            SUMMARY_TABLE: warehouse.read_export(
                spark, SUMMARY_TABLE, snapshot.export_path(SUMMARY_EXPORT)
            ),
        }
        snapshot = warehouse.publish_staged(
            store, staged, published=snapshot.notes["exported"]
        )

    table_position = F.array_position(
        F.lit([REGISTRY_TABLE, FACT_TABLE, SUMMARY_TABLE]), F.col("table_name")
    )
    row_counts = snapshot.read(warehouse.CONTROL_TOTALS).select(
        table_position.cast("int").alias("place"),
        F.col("table_name").alias("subject"),
        *(
            F.col(f"n_{status}").cast("double").alias(status)
            for status in ("stored", "refused")
        ),
    )
    return build_headline_reports(snapshot.read(FACT_TABLE)).unionByName(
        row_counts.unpivot(["place", "subject"], None, "report", "measure")
    )
