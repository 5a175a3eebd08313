"""Tests for publishing tables and exports and for reading CSV files. The edge-case strings are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.functions.periods import Quarter
from balancete.schemas import RAW_REGISTRY_COLUMNS
from balancete.sinks.csv_files import write_csv
from balancete.sinks.layout import BY_QUARTER
from balancete.sinks.store import NotPublished, Snapshot
from balancete.sources.csv_files import read_registry_csv, read_typed_csv
from tests.support.compare import assert_rows_equal
from tests.support.outputs import read_export


def make_quarterly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "ano string, trimestre string, value int")


def test_failed_write_publishes_nothing(spark, store):
    with store.publication() as publication:
        publication.replace("a", spark.range(1))
        publication.export("e", spark.range(1))
    with pytest.raises(
        Exception, match="disk on fire"
    ), store.publication() as publication:
        publication.replace("a", spark.range(5))
        publication.export(
            "e", spark.range(5).select(F.raise_error("disk on fire").cast("string"))
        )
    assert store.read("a").count() == 1
    assert read_export(store.latest(), "e") == [{"id": "0"}]


def test_uncommitted_writes_are_visible_only_within_their_publication(spark, store):
    initial_df = store.save("a", spark.range(1))
    with store.publication() as publication:
        publication.append("a", spark.range(2))
        assert (publication.read("a").count(), publication.read_added("a").count()) == (
            3,
            2,
        )
        assert store.read("a").count() == 1
    assert (store.read("a").count(), initial_df.count()) == (3, 1)
    store.restore(1)
    assert store.read("a").count() == 1


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    for size in (1, 2):
        with store.publication() as publication:
            publication.replace("a", spark.range(size))
            publication.append(
                "b", make_quarterly_df(spark, ("2024", "1T", size)), BY_QUARTER
            )
            publication.export("e", spark.range(size))
    first_snapshot = Snapshot(store.root, 1)
    first_load_dir = first_snapshot.folders("a")[0].removesuffix("/table=a")
    assert store.unused_folders() == [
        store.root / first_load_dir,
        first_snapshot.export_path("e"),
    ]
    assert first_snapshot.read("a").count() == 1
    with pytest.raises(NotPublished, match="No table c"):
        store.read("c")


def test_later_commit_fails_on_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.publication() as stale_publication:
        stale_publication.replace("a", spark.range(1))
        store.save("a", spark.range(2))
    assert store.read("a").count() == 2


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, store):
    store.save(
        "t",
        make_quarterly_df(
            spark, ("0999", "1T", 1), ("2024", "1T", 2), ("2024", "2T", 3)
        ),
        BY_QUARTER,
    )
    unchanged_files = store.read("t", [Quarter("0999", "1T")]).inputFiles()
    with store.publication() as publication:
        publication.replace_parts(
            "t",
            make_quarterly_df(spark, ("2024", "1T", 4), ("2025", "1T", 5)),
            [("2024", "2T")],
        )
    assert_rows_equal(
        store.read("t"), [("0999", "1T", 1), ("2024", "1T", 4), ("2025", "1T", 5)]
    )
    assert set(unchanged_files) < set(store.read("t").inputFiles())


def test_empty_table_preserves_schema(spark, store):
    assert (
        store.save("t", make_quarterly_df(spark), BY_QUARTER).dtypes
        == make_quarterly_df(spark).dtypes
    )


def test_append_resolves_columns_by_name_and_rejects_type_mismatch(spark, store):
    df = make_quarterly_df(spark, ("2024", "1T", 1))
    store.save("t", df)
    with store.publication() as publication:
        publication.append("t", df.select("value", "trimestre", "ano"))
        with pytest.raises(ValueError, match="value:int"):
            publication.append("t", df.withColumn("value", F.lit("1")))
    assert_rows_equal(store.read("t"), [("2024", "1T", 1)] * 2)


@pytest.mark.parametrize("compressed", [False, True])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, compressed):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ;"\\\n\r\t#é\ufeff', repeat=length)
    ]
    rows = [(text, None, text) for text in [*texts, "x" * 100_000, "null", "007"]] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, str(tmp_path / "out"), compressed)
    assert_rows_equal(
        read_typed_csv(spark, str(tmp_path / "out"), df.schema, "\n"), rows
    )


def test_registry_csv_resolves_columns_by_name(spark, tmp_path):
    columns = [*RAW_REGISTRY_COLUMNS[::-1], "extra"]
    csv_path = tmp_path / "registry.csv"
    header = ";".join(f" {name.title()}" for name in columns)
    record = ";".join(f'"0;\n{name}"' for name in columns)
    csv_path.write_text(f"\ufeff{header}\n{record}\n", "utf-8")
    row = read_registry_csv(spark, str(csv_path)).first()
    assert row.asDict() == {name: f"0;\n{name}" for name in RAW_REGISTRY_COLUMNS}

    csv_path.write_text(header.replace("Fax", "U_F"), "utf-8")
    with pytest.raises(ValueError, match="exactly once: uf, fax"):
        read_registry_csv(spark, str(csv_path))


def read_values(spark, tmp_path, records: str):
    (tmp_path / "in.csv").write_bytes(f"any;other;names\r\n{records}\r\n".encode())
    schema = StructType.fromDDL("day date, amount decimal(15,2), flag boolean")
    return read_typed_csv(spark, str(tmp_path / "in.csv"), schema).collect()


def test_typed_csv_resolves_columns_by_position(spark, tmp_path):
    expected = [(date(2024, 1, 31), Decimal("-1.50"), True), (None, None, None)]
    assert read_values(spark, tmp_path, "2024-01-31;-1.5;True\r\n;;") == expected


@pytest.mark.parametrize(
    "record", ["2024-02-30;1;true", ";1,5;", ";10000000000000;", ";;maybe", ";", ";;;"]
)
def test_typed_csv_raises_on_malformed_value_or_record(spark, tmp_path, record):
    with pytest.raises(Exception, match="Unreadable|FAILED_READ_FILE"):
        read_values(spark, tmp_path, record)
