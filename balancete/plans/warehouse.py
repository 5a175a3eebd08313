"""Load CSV files through typed staging into the registry, fact and summary tables.

A value that cannot be cast to its type fails the load. A row that violates a table constraint goes to
that table's quarantine table, `<table>_refused`. All tables in a load are published atomically.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from balancete.distributed.scratch import materialize, scratch_scope
from balancete.distributed.sizing import scan_parallelism
from balancete.functions.money import total
from balancete.operators import constraints
from balancete.operators import registry as registry_ops
from balancete.operators.constraints import VIOLATED_RULE
from balancete.schemas import FACT, INSURER_REGISTRY, MONEY, SUMMARY, TOTAL
from balancete.sinks.csv_files import LINE_END, write_csv
from balancete.sinks.layout import LOOKUP_OPTIMIZED, Layout
from balancete.sinks.names import publish_views
from balancete.sinks.store import Publication, Snapshot, Store
from balancete.sources.csv_files import read_registry_csv, read_typed_csv

REGISTRY_TABLE = "dados_cadastrais"
FACT_TABLE = "consolidado_despesas"
SUMMARY_TABLE = "despesas_agregadas"
CONTROL_TOTALS = "control_totals"

# The summary is staged with wider decimals, so an overflowing amount is quarantined instead of failing the load.
STAGING_SCHEMAS = {
    REGISTRY_TABLE: INSURER_REGISTRY,
    FACT_TABLE: FACT,
    SUMMARY_TABLE: StructType(
        [
            StructField(f.name, TOTAL if f.dataType == MONEY else f.dataType)
            for f in SUMMARY
        ]
    ),
}
_CONTROL_AMOUNT_COLUMNS = {
    REGISTRY_TABLE: None,
    FACT_TABLE: "valor_despesas",
    SUMMARY_TABLE: "total_despesas",
}


def refused(table: str) -> str:
    """Return the name of the quarantine table for `table`."""
    return f"{table}_refused"


def _load_registry(publication: Publication, staged: DataFrame) -> None:
    validated_df = constraints.add_surrogate_ids(
        constraints.validate_registry(materialize(registry_ops.clean_registry(staged)))
    )
    layout = Layout(sort_by=["reg_op"], bloom_filters=["cnpj"])
    publication.replace_with_quarantine(
        REGISTRY_TABLE, refused(REGISTRY_TABLE), validated_df, VIOLATED_RULE, layout
    )


def _load_facts(publication: Publication, staged: DataFrame) -> None:
    validated_df = constraints.add_surrogate_ids(constraints.validate_facts(staged))
    publication.replace_with_quarantine(
        FACT_TABLE, refused(FACT_TABLE), validated_df, VIOLATED_RULE, LOOKUP_OPTIMIZED
    )


def _load_summary(publication: Publication, staged: DataFrame) -> None:
    validated_df = materialize(constraints.validate_summary(staged))
    accepted_df = validated_df.where(F.col(VIOLATED_RULE).isNull()).to(SUMMARY)
    publication.replace(
        SUMMARY_TABLE,
        constraints.add_surrogate_ids(accepted_df),
        Layout(sort_by=["uf", "razao_social"]),
    )
    publication.replace(
        refused(SUMMARY_TABLE), validated_df.where(F.col(VIOLATED_RULE).isNotNull())
    )


_LOADERS = {
    REGISTRY_TABLE: _load_registry,
    FACT_TABLE: _load_facts,
    SUMMARY_TABLE: _load_summary,
}


def _reconcile_row_counts(
    snapshot: Snapshot, table: str, input_count: int
) -> DataFrame:
    """Return a table's control totals as one row. Evaluation fails unless input rows equal stored plus quarantined."""
    amount = (
        F.col(_CONTROL_AMOUNT_COLUMNS[table])
        if _CONTROL_AMOUNT_COLUMNS[table]
        else F.lit(None)
    )
    output_df = (
        snapshot.read(table)
        .select(F.lit("stored").alias("side"), amount.cast(TOTAL).alias("amount"))
        .union(snapshot.read(refused(table)).select(F.lit("refused"), F.lit(None)))
    )
    counts_match = F.col("n_offered") == F.col("n_stored") + F.col("n_refused")
    return output_df.agg(
        F.lit(table).alias("table_name"),
        F.lit(input_count).cast("long").alias("n_offered"),
        *(
            F.count_if(F.col("side") == side).alias(f"n_{side}")
            for side in ("stored", "refused")
        ),
        total("amount").alias("stored_total"),
    ).where(
        F.assert_true(
            counts_match, f"Rows were lost or gained on the way into {table}."
        ).isNull()
    )


def _track_row_counts(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], Callable[[str], int]]:
    """Return the tables with row count observations, and a function to get a table's count after an action has run."""
    observations = {table: Observation() for table in tables if table != REGISTRY_TABLE}
    observed_dfs = {
        table: tables[table].observe(obs, F.count("*").alias("n"))
        for table, obs in observations.items()
    }

    def get_input_count(table: str) -> int:
        return (
            observations[table].get["n"]
            if table in observations
            else registry_ops.clean_registry(tables[table]).count()
        )

    return {**tables, **observed_dfs}, get_input_count


def _load_and_publish(
    store: Store,
    staged: Mapping[str, DataFrame],
    get_input_count: Callable[[str], int],
    **notes: str,
) -> Snapshot:
    """Load the `staged` tables and publish them only if stored plus quarantined rows match the input counts."""
    # Spark packs files into tasks by their compressed size, which would give a task more rows than it can sort.
    n_files = max((len(df.inputFiles()) for df in staged.values()), default=0)
    with scratch_scope(store.spark), scan_parallelism(
        store.spark, n_files
    ), store.publication() as publication:
        for table, df in staged.items():
            _LOADERS[table](publication, df)
        publication.wait()
        control_totals = (
            _reconcile_row_counts(publication, table, get_input_count(table))
            for table in staged
        )
        publication.replace(
            CONTROL_TOTALS, reduce(DataFrame.unionByName, control_totals)
        )
        publication.notes.update(notes)
    register_tables(publication)
    return publication


def register_tables(snapshot: Snapshot) -> None:
    """Register the warehouse tables and their quarantine tables as views visible to every SQL session."""
    table_names = [
        name
        for table in _LOADERS
        for name in (table, refused(table))
        if name in snapshot.tables
    ]
    publish_views(snapshot, table_names)


def read_export(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table's CSV export using its staging schema."""
    return read_typed_csv(spark, path, STAGING_SCHEMAS[table], LINE_END)


def publish_staged(
    store: Store, staged: Mapping[str, DataFrame], **notes: str
) -> Snapshot:
    """Load, publish and register tables from DataFrames in their staging schemas, with `notes` as metadata."""
    return _load_and_publish(store, *_track_row_counts(staged), **notes)


def publish_files(store: Store, paths: Mapping[str, str]) -> Snapshot:
    """Load the given tables from CSV files or directories and register them as SQL views.

    The registry is a raw download, read by header name. The other two are exports, read by position.
    """
    spark = store.spark
    staged = {
        table: (
            read_registry_csv(spark, path)
            if table == REGISTRY_TABLE
            else read_export(spark, table, path)
        )
        for table, path in paths.items()
    }
    return publish_staged(store, staged)


def publish(store: Store, sources: Mapping[str, DataFrame]) -> Snapshot:
    """Export the given tables to a temporary staging directory, load them from there, and delete the directory.

    Rows are counted during the export, so the control totals also cover the staging step.
    The files are compressed because most of a fact row is repeated insurer attributes.
    """
    sources, get_input_count = _track_row_counts(sources)
    with store.root.temporary("staging") as staging_dir:
        for table, df in sources.items():
            write_csv(
                df.select(*STAGING_SCHEMAS[table].names),
                staging_dir / table,
                compressed=True,
                compact=True,
            )
        return _load_and_publish(
            store,
            {
                table: read_export(store.spark, table, staging_dir / table)
                for table in sources
            },
            get_input_count,
        )


def compare_tables(spark: SparkSession) -> DataFrame:
    """Reconcile the three published tables by legal name and state, returning counts, totals and their difference.

    The session only needs to be able to resolve the table names.
    """
    return spark.sql(f"""
        SELECT razao_social, uf, sum(n_registrations) AS n_registrations, sum(n_rows) AS n_rows,
            CAST(sum(expense) AS DECIMAL(25, 2)) AS fact_total,
            CAST(sum(summed) AS DECIMAL(25, 2)) AS summary_total,
            CAST(coalesce(sum(summed), 0) - coalesce(sum(expense), 0) AS DECIMAL(25, 2)) AS difference
        FROM (
            SELECT razao_social, uf, 1, 0, NULL, NULL FROM {REGISTRY_TABLE}
            UNION ALL SELECT razao_social, uf, 0, 1, valor_despesas, NULL FROM {FACT_TABLE}
            UNION ALL SELECT razao_social, uf, 0, 0, NULL, total_despesas FROM {SUMMARY_TABLE}
        ) AS entries (razao_social, uf, n_registrations, n_rows, expense, summed)
        GROUP BY razao_social, uf
        """)
