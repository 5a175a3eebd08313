"""A versioned output store that commits tables and exports atomically.

Plain Parquet has no transactions, and an interrupted overwrite leaves a directory corrupt. Every
write therefore goes to a new directory, and a publication commits by adding one small manifest that
lists the current directories::

    <root>/manifests/00000007.json
    <root>/data/load=<id>/table=<name>/[ano=<year>/trimestre=<quarter>/]part-*.parquet
    <root>/exports/<name>/<id>/part-*.csv[.gz]

Readers use the latest manifest. Published directories are never modified or deleted. A store supports
one writer at a time: a publication fails if another one commits while it is in progress.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.distributed.scratch import new_scratch_path
from balancete.filesystem import Folder
from balancete.sinks.csv_files import write_csv
from balancete.sinks.layout import BY_QUARTER, UNPARTITIONED, Layout

_MAX_CONCURRENT_WRITES = 4

# The values that identify one partition of a table, such as a quarter or a bucket.
PartitionKey = tuple[str, ...]


class NotPublished(LookupError):
    """Raised when the requested table or export does not exist in the store."""


def _parse_partition(folder: str) -> PartitionKey:
    partition_key = tuple(
        segment.partition("=")[2] for segment in folder.split("/")[3:]
    )
    if not partition_key:
        raise ValueError(
            f"{folder} belongs to a table that is not stored by quarter or any other part."
        )
    return partition_key


def _new_load_path() -> str:
    return f"data/load={uuid.uuid4().hex}"


class Snapshot:
    """The tables, exports and metadata (`notes`) of one manifest version."""

    def __init__(self, root: Folder, version: int):
        manifest = (
            json.loads(root.read_text(f"manifests/{version:08d}.json"))
            if version
            else {}
        )
        self.root = root
        self.version = version
        self.tables = {
            name: StructType.fromJson(schema)
            for name, schema in manifest.get("schemas", {}).items()
        }
        self.notes: dict = manifest.get("notes", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._exports: dict[str, str] = manifest.get("exports", {})

    def read(
        self, name: str, partitions: Collection[PartitionKey] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Later publications do not affect the result."""
        folders = [
            folder
            for folder in self.folders(name)
            if partitions is None or _parse_partition(folder) in partitions
        ]
        return self._scan(name, folders)

    def read_with(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[PartitionKey] | None = None,
    ) -> DataFrame:
        """Union `df` with the stored rows, if the table exists."""
        return (
            df.unionByName(self.read(name, partitions)) if name in self.tables else df
        )

    def unseen(
        self,
        name: str,
        df: DataFrame,
        key_cols: list[str],
        partitions: Collection[PartitionKey] | None = None,
    ) -> DataFrame:
        """Return the rows of `df` whose unique key, `key_cols`, is not in the table yet."""
        return (
            df.join(self.read(name, partitions), key_cols, "anti")
            if name in self.tables
            else df
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, relative to the root."""
        return self._folders.get(name, [])

    def export_path(self, name: str) -> str:
        """Return the directory containing an export's part files."""
        if name not in self._exports:
            raise NotPublished(
                f"No export {name} has been published in {self.root.uri}."
            )
        return self.root / self._exports[name]

    def register_views(self) -> None:
        """Register every table as a temporary view in the current session."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def manifest(self) -> dict:
        return {
            "schemas": {
                name: schema.jsonValue() for name, schema in self.tables.items()
            },
            "folders": {name: self.folders(name) for name in self.tables},
            "exports": self._exports,
            "notes": self.notes,
        }

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self.tables:
            raise NotPublished(
                f"No table {name} has been published in {self.root.uri}."
            )
        schema = self.tables[name]
        if not folders:
            return self.root.spark.createDataFrame([], schema).limit(0)
        reader = self.root.spark.read.schema(
            StructType(list(schema)).add("load", "string").add("table", "string")
        )
        paths = (self.root / folder for folder in folders)
        return (
            reader.option("basePath", self.root / "data")
            .parquet(*paths)
            .select(*schema.names)
        )


class Publication(Snapshot):
    """A write transaction on a store. It reads its own writes, which other readers see only after commit.

    Writes run concurrently, so a small quarantine table can use the cores that a large table leaves idle.
    Reading a table blocks until its write finishes.
    """

    def __init__(self, root: Folder, version: int, write_pool: Executor):
        super().__init__(root, version)
        self._writers = write_pool
        self._writes: list[Future] = []
        self._new_folders: dict[str, Future] = {}

    def folders(self, name: str) -> list[str]:
        return (
            self._new_folders[name].result()
            if name in self._new_folders
            else super().folders(name)
        )

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows that this publication has written to a table."""
        return self._scan(
            name, sorted(set(self.folders(name)) - set(super().folders(name)))
        )

    def replace(self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED) -> None:
        """Overwrite the table with `df`."""
        self._set(name, df.schema, lambda: self._write(name, df, layout))

    def append(self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED) -> None:
        """Append `df` to a table, creating the table if it does not exist."""
        df, existing_folders = self._matched(name, df), self.folders(name)
        self._set(
            name, df.schema, lambda: existing_folders + self._write(name, df, layout)
        )

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[PartitionKey] = (),
        layout: Layout = BY_QUARTER,
    ) -> None:
        """Overwrite every partition present in `df` or listed in `partitions`, and keep the others."""
        df, existing_folders = self._matched(name, df), self.folders(name)

        def overwrite_partitions() -> list[str]:
            new_folders = self._write(name, df, layout)
            replaced_keys = {*partitions, *map(_parse_partition, new_folders)}
            return [
                folder
                for folder in existing_folders
                if _parse_partition(folder) not in replaced_keys
            ] + new_folders

        self._set(name, df.schema, overwrite_partitions)

    def replace_with_quarantine(
        self,
        name: str,
        quarantine_table: str,
        df: DataFrame,
        reason_col: str,
        layout: Layout = UNPARTITIONED,
    ) -> None:
        """Overwrite a table and its quarantine table in a single pass.

        Rows where `reason_col` (of any type) is null go to `name`, and the rest go to `quarantine_table`.
        """
        load_path = _new_load_path()
        routed_df = df.withColumn(
            "table",
            F.when(F.col(reason_col).isNull(), name).otherwise(quarantine_table),
        )
        write_future = self._start(
            lambda: layout.write(
                routed_df, self.root / load_path, outer_folders=["table"]
            )
        )

        def wait_for_folders(table: str) -> list[str]:
            write_future.result()
            return self._leaves(load_path, table, layout)

        self._set(name, df.drop(reason_col).schema, lambda: wait_for_folders(name))
        self._set(
            quarantine_table, df.schema, lambda: wait_for_folders(quarantine_table)
        )

    def export(self, name: str, df: DataFrame, compressed: bool = False) -> None:
        """Write `df` as the current version of the named CSV export."""
        folder = self._exports[name] = f"exports/{name}/{uuid.uuid4().hex}"
        self._start(lambda: write_csv(df, self.root / folder, compressed))

    @property
    def has_writes(self) -> bool:
        return bool(self._writes)

    def wait(self) -> None:
        """Block until all writes succeed, or raise the first failure in submission order."""
        for future in self._writes:
            future.result()

    def _start(self, write_fn: Callable) -> Future:
        self._writes.append(
            self._writers.submit(inheritable_thread_target(self.root.spark)(write_fn))
        )
        return self._writes[-1]

    def _set(
        self, name: str, schema: StructType, write_fn: Callable[[], list[str]]
    ) -> None:
        self.tables[name] = schema
        self._new_folders[name] = self._start(write_fn)

    def _matched(self, name: str, df: DataFrame) -> DataFrame:
        """Validate the column names and types of `df` against the table schema, and reorder its columns to match."""
        schema = self.tables.get(name, df.schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} is {schema.simpleString()}, but got {df.schema.simpleString()}."
            )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _write(self, name: str, df: DataFrame, layout: Layout) -> list[str]:
        load_path = _new_load_path()
        layout.write(df, self.root / f"{load_path}/table={name}")
        return self._leaves(load_path, name, layout)

    def _leaves(self, load_path: str, name: str, layout: Layout) -> list[str]:
        """List the leaf directories that a load wrote for a table."""
        leaves = [
            f"{load_path}/{child}"
            for child in self.root.names(load_path)
            if child == f"table={name}"
        ]
        for _ in layout.folders:
            leaves = [
                f"{leaf}/{child}" for leaf in leaves for child in self.root.names(leaf)
            ]
        return leaves


class Store:
    """A versioned output directory on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def version(self) -> int:
        """Return the latest committed version, or 0 if nothing has been published."""
        return max(
            (int(name.removesuffix(".json")) for name in self.root.names("manifests")),
            default=0,
        )

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.root, self.version())

    def read(
        self, name: str, partitions: Collection[PartitionKey] | None = None
    ) -> DataFrame:
        return self.latest().read(name, partitions)

    @contextmanager
    def publication(self) -> Iterator[Publication]:
        """Open a transaction that commits all writes on exit, or none if anything fails."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as write_pool:
            publication = Publication(self.root, self.version(), write_pool)
            yield publication
            publication.wait()
        if publication.has_writes:
            self.commit(publication, publication.version + 1)

    def save(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a single table in its own publication and read it back."""
        with self.publication() as publication:
            publication.replace(name, df, layout)
        return publication.read(name)

    def restore(self, version: int) -> None:
        """Roll back by committing an earlier snapshot as a new version. No data is copied."""
        self.commit(Snapshot(self.root, version), self.version() + 1)

    def unused_folders(self) -> list[str]:
        """List loads and exports that the latest snapshot does not reference: superseded or left by aborted jobs.

        Nothing is deleted here. They are safe to delete once no job is writing and no reader uses an older snapshot.
        """
        manifest = self.latest().manifest()
        active_loads = {
            "/".join(folder.split("/")[:2])
            for folders in manifest["folders"].values()
            for folder in folders
        }
        parents = ["data", *(f"exports/{name}" for name in self.root.names("exports"))]
        all_folders = {
            f"{parent}/{child}"
            for parent in parents
            for child in self.root.names(parent)
        }
        return [
            self.root / folder
            for folder in sorted(
                all_folders - active_loads - set(manifest["exports"].values())
            )
        ]

    def commit(self, snapshot: Snapshot, version: int) -> None:
        """Commit a snapshot as `version`. Fails if another writer has already committed that version."""
        self.root.create_text(
            f"manifests/{version:08d}.json", json.dumps(snapshot.manifest())
        )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory, for outputs that need not outlive the session."""
    return Store(spark, new_scratch_path(spark, "store"))
