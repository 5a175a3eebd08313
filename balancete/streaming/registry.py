"""Maintain the latest registry entry per tax ID from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.distributed.ranking import get_first_per_group
from balancete.operators import registry
from balancete.plans.registry_updates import REGISTRY
from balancete.schemas import REGISTRY_COLUMNS
from balancete.sinks.buckets import KeyedUpdate, drop_bucket_column
from balancete.sinks.store import Publication, Snapshot, Store
from balancete.streaming.batches import publish_batches


def _upsert(batch: DataFrame, publication: Publication) -> None:
    update = KeyedUpdate(publication, batch, ["cnpj"])
    combined = update.stored_with(REGISTRY, batch)
    latest_entries = get_first_per_group(
        combined.drop("first_seen"),
        ["cnpj"],
        [F.desc("last_seen"), *registry.most_recent_first()],
    )
    first_seen_dates = combined.groupBy("cnpj").agg(
        F.min("first_seen").alias("first_seen")
    )
    update.replace(
        REGISTRY, latest_entries.join(first_seen_dates, "cnpj").select(*batch.columns)
    )


def maintain_registry(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each tax ID's entry from its latest snapshot, with the dates it was first and last seen."""
    downloaded_on = F.col("downloaded_on")
    entries = registry.normalize(snapshots, keep=["downloaded_on"]).select(
        *REGISTRY_COLUMNS,
        downloaded_on.alias("first_seen"),
        downloaded_on.alias("last_seen")
    )
    return publish_batches(entries, store, _upsert, interval)


def read_current_registry(snapshot: Snapshot) -> DataFrame:
    """Return the registry entries stored by `maintain_registry`."""
    return drop_bucket_column(snapshot.read(REGISTRY))
