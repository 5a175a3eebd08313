"""Clean and merge insurer registry snapshots, and build their SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.ranking import get_first_per_group
from balancete.functions.dates import parse_date
from balancete.functions.evaluation import cached_expression, pushdown_barrier
from balancete.functions.tax_ids import extract_digits, tax_id_verdict
from balancete.functions.text import null_if_empty
from balancete.schemas import (
    RAW_REGISTRY_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_MAX_LENGTHS,
)

TRACKED_COLUMNS = ["reg_op", "razao_social", "modalidade", "uf"]


@cached_expression
def _normalized_columns() -> tuple[Column, ...]:
    columns = {
        name: null_if_empty(source)
        for name, source in zip(REGISTRY_COLUMNS, RAW_REGISTRY_COLUMNS)
    }
    columns["cnpj"] = extract_digits(F.col("cnpj"))
    columns["data_registro_ans"] = parse_date(F.col("data_registro_ans"))
    return tuple(column.alias(name) for name, column in columns.items())


def normalize(raw_registry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the published column names, strip non-digits from the tax id, parse the date and null out other empty strings."""
    return raw_registry.select(*keep, *_normalized_columns())


@cached_expression
def most_recent_first() -> tuple[Column, ...]:
    """Return the sort order within a tax id, latest first. All other columns break ties, so it is deterministic."""
    tie_breakers = (
        F.asc_nulls_last(name) for name in REGISTRY_MAX_LENGTHS if name != "cnpj"
    )
    return F.desc_nulls_last("data_registro_ans"), *tie_breakers


def clean_registry(raw_registry: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Normalize and deduplicate the registry, keeping the most recent registration per tax id and `per` columns.

    Invalid tax ids are retained, and all missing tax ids are treated as a single key.
    """
    return get_first_per_group(
        normalize(raw_registry, keep=per), [*per, "cnpj"], most_recent_first()
    )


def tax_id_verdicts(raw_registry: DataFrame) -> DataFrame:
    """Validate the tax id of every raw row, giving the reason if it is invalid."""
    return (
        raw_registry.select(
            F.col("registro_operadora").alias("reg_op"),
            F.col("cnpj").alias("cnpj_raw"),
            pushdown_barrier(cnpj=extract_digits(F.col("cnpj"))),
        )
        .withColumn("verdict", tax_id_verdict(F.col("cnpj")))
        .withColumn("cnpj_invalido", F.col("verdict") != "valid")
    )


def merge_registries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one cleaned registry into another by tax id, adding each row's `outcome` and changed column count.

    Incoming values overwrite existing ones, even when null. Companies missing from `incoming` are kept as `absent`.
    """
    old, new = F.col("old"), F.col("new")
    joined = existing.select("cnpj", F.struct(*REGISTRY_COLUMNS).alias("old")).join(
        incoming.select("cnpj", F.struct(*REGISTRY_COLUMNS).alias("new")),
        "cnpj",
        "full",
    )
    n_changed = sum(
        (~old[name].eqNullSafe(new[name])).cast("int") for name in REGISTRY_COLUMNS
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        F.coalesce(new, old).alias("row"),
        outcome.alias("outcome"),
        F.when(old.isNotNull() & new.isNotNull(), n_changed).alias("n_changed"),
    ).select("row.*", "outcome", "n_changed")


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return all snapshot dates in ascending order. There is at most one snapshot per day."""
    return sorted(
        row.downloaded_on
        for row in snapshots.select("downloaded_on").distinct().collect()
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the raw rows of the latest historical snapshot."""
    return snapshots.where(
        F.col("downloaded_on").isin(list_snapshot_dates(snapshots)[-1:])
    ).drop("downloaded_on")


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each company's registration number, name, insurer type and state.

    A version spans consecutive snapshots in which the company appears unchanged. `valid_to` is
    exclusive, and null for versions present in the latest snapshot.
    """
    snapshot_dates = F.lit(list_snapshot_dates(snapshots)).cast("array<date>")
    entries = (
        clean_registry(snapshots, per=["downloaded_on"])
        .where(F.col("cnpj") != "")
        .select(
            "cnpj",
            *TRACKED_COLUMNS,
            F.array_position(snapshot_dates, F.col("downloaded_on"))
            .cast("int")
            .alias("download"),
        )
    )
    # After deduplication, a company has one row per snapshot, which bounds the window partition size.
    window = Window.partitionBy("cnpj").orderBy("download")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_same_version = (F.lag("download").over(window) == F.col("download") - 1) & (
        F.lag(tracked_values).over(window) == tracked_values
    )
    return (
        entries.withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(window).cast("int"))
        .groupBy("cnpj", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.try_element_at(snapshot_dates, F.min("download")).alias("valid_from"),
            F.try_element_at(snapshot_dates, F.max("download") + 1).alias("valid_to"),
        )
    )
