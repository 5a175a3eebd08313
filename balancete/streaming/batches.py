"""Shared streaming utilities: a file source, deduplication, and an idempotent micro-batch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from balancete.distributed.scratch import scratch_scope
from balancete.schemas import REFILING_KEY
from balancete.session import defaults
from balancete.sinks.store import Publication, Store

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, including those copied in with an old modification time."""
    return (
        spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        .schema(schema)
        .parquet(path)
    )


def deduplicate_refilings(refilings: DataFrame) -> DataFrame:
    """Drop duplicate deliveries from a stream of filing lines.

    A line or its duplicate may arrive arbitrarily late, so there is no watermark and every key stays in state.
    The state store is on disk, and each micro-batch looks up only its own keys.
    """
    return refilings.dropDuplicates(REFILING_KEY)


def publish_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Publication], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch as one publication, unless `process_batch` writes nothing.

    Each publication records its batch ID, so a batch that Spark replays after a failure is not applied twice.
    The store also holds the query's checkpoint, so each streaming job needs its own store.
    The query triggers every `interval`, such as `5 minutes`. Without one, it processes the available data and stops.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().notes.get("batch_id", -1):
            # Consume the replayed batch anyway: stateful operators commit their state only when it is read.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.publication() as publication:
            process_batch(batch, publication)
            publication.notes["batch_id"] = batch_id

    writer = stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", store.root / "progress"
    )
    with defaults(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
