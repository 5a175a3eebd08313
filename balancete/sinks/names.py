"""Register a store's tables as persistent views in the Spark catalog.

The views are visible to every session of the application, and to later applications if the catalog has a metastore.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from balancete.sinks.store import Snapshot

_POINTER_VIEW = "balancete_published"


def publish_views(snapshot: Snapshot, tables: Sequence[str]) -> None:
    """Create a view for each table in the current database. Each table must come from a single load.

    The catalog updates one entry at a time, so all views select from a single pointer view, and replacing
    it switches them atomically. The optimizer inlines both layers. The pointer view reads external tables
    over the published directories, so dropping the previous tables deletes no files.
    """
    spark = snapshot.root.spark
    publish_id = uuid.uuid4().hex
    previous_tables = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES LIKE '{_POINTER_VIEW}_*'").collect()
    ]
    for table in tables:
        _register_table(spark, f"{_POINTER_VIEW}_{publish_id}_{table}", snapshot, table)

    def build_select(table: str) -> str:
        row_struct = f"struct({', '.join(snapshot.tables[table].names)})"
        columns = ", ".join(
            f"{row_struct if other == table else 'NULL'} AS {other}" for other in tables
        )
        return f"SELECT '{table}' AS table_name, {columns} FROM {_POINTER_VIEW}_{publish_id}_{table}"

    spark.sql(
        f"CREATE OR REPLACE VIEW {_POINTER_VIEW} AS {' UNION ALL '.join(map(build_select, tables))}"
    )
    for table in tables:
        spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS SELECT {table}.* FROM {_POINTER_VIEW} WHERE table_name = '{table}'"
        )
    for name in previous_tables:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _register_table(
    spark: SparkSession, name: str, snapshot: Snapshot, table: str
) -> None:
    split_paths = [folder.split("/") for folder in snapshot.folders(table)] or [
        ["data", "load=none", f"table={table}"]
    ]
    [table_dir] = {"/".join(segments[:3]) for segments in split_paths}
    partition_cols = ", ".join(
        segment.partition("=")[0] for segment in split_paths[0][3:]
    )
    location = (snapshot.root / table_dir).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({snapshot.tables[table].toNullable().toDDL()}) USING parquet"
        f"{f' PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION '{location}'"
    )
    if partition_cols:
        spark.catalog.recoverPartitions(name)
