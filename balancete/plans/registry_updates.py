"""Update the stored registry and its history from new snapshots."""

from pyspark.sql import DataFrame

from balancete.operators import registry
from balancete.sinks.store import Store

REGISTRY = "registry"
HISTORY = "registry_history"


def upsert(store: Store, raw_snapshot: DataFrame) -> DataFrame:
    """Upsert a raw snapshot into the stored registry, creating the table if needed, and return the result.

    The `outcome` and `n_changed` columns record how the latest merge affected each row.
    """
    incoming = registry.clean_registry(raw_snapshot)
    with store.publication() as publication:
        stored = (
            publication.read(REGISTRY)
            if REGISTRY in publication.tables
            else incoming.limit(0)
        )
        publication.replace(REGISTRY, registry.merge_registries(stored, incoming))
    return publication.read(REGISTRY)


def rebuild_history(store: Store, snapshots: DataFrame) -> DataFrame:
    """Rebuild, save and return the SCD Type 2 history of every company from all snapshots."""
    return store.save(HISTORY, registry.build_scd2_history(snapshots))
