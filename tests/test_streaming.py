"""Streaming results must match the batch jobs regardless of micro-batch boundaries, arrival order and restarts."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from balancete import schemas
from balancete.operators.registry import clean_registry
from balancete.reports import states
from balancete.sinks.store import Store
from balancete.sources.tables import Tables
from balancete.streaming import landing, ledger, matching, refilings, registry
from balancete.streaming.batches import read_parquet_stream
from tests.support.builders import (
    CLAIMS_DESCRIPTION,
    LEDGER_CSV_HEADER,
    make_zip_archive,
    make_arrow_table,
    make_insurer,
    line,
    refiled,
    make_registry_df,
    write_tree,
)
from tests.support.compare import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    read_table_rows,
)
from tests.support.outputs import count_rows_written, stopped_before_publishing


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a Parquet stream over a new directory and a function to write rows to it."""
    counter = count()

    def create_stream(schema):
        source_dir = tmp_path / f"inbox{next(counter)}"
        source_dir.mkdir()

        def write_batch(rows: list[dict]) -> None:
            pq.write_table(
                make_arrow_table(rows, schema), source_dir / f"{next(counter)}.parquet"
            )

        return read_parquet_stream(spark, str(source_dir), schema), write_batch

    return create_stream


def test_archive_member_supersedes_standalone_file_regardless_of_arrival_order(
    tmp_path, store
):
    def make_csv(*amounts: str, description: str = CLAIMS_DESCRIPTION) -> str:
        return "\n".join(
            [
                LEDGER_CSV_HEADER,
                *(f";1;41;{description};{amount};" for amount in amounts),
            ]
        )

    batches = [
        {
            "a.csv": make_csv("1"),
            "b.zip": make_zip_archive({"b.csv": make_csv("2", "x")}),
            "c.csv": make_csv("4"),
            "empty.csv": "",
        },
        {
            "a.zip": make_zip_archive(
                {"a.csv": make_csv("8", "8"), "c.csv": make_csv("1", description="")}
            ),
            "b.csv": make_csv("1", "1", "1"),
        },
        {"_d.csv": make_csv("x")},
    ]
    for batch in batches:
        landing_dir = write_tree(
            tmp_path / "landing é",
            {f"Trimestres/2024/1T/{name}": batch[name] for name in batch},
        )
        landing.ingest(landing_dir, store).awaitTermination()

    snapshot = store.latest()
    totals = {
        row.file_path.rpartition("/")[2]: row[3:]
        for row in landing.compute_file_totals(snapshot).collect()
    }
    assert totals == {"a.csv": (2, 0, 16), "b.csv": (1, 1, 2), "_d.csv": (0, 1, 0)}
    assert sorted(
        row.valor_despesas for row in landing.read_current_ledger(snapshot).collect()
    ) == [2, 8, 8]
    status_counts = Counter(
        row.status for row in landing.read_current_files(snapshot).collect()
    )
    assert status_counts == {"kept": 3, "rejected": 1, "unpacked": 2, "unreadable": 1}


def test_single_restart_ingests_failed_batch_and_new_files(tmp_path, store):
    ledger_csv = f"{LEDGER_CSV_HEADER}\n;1;41;{CLAIMS_DESCRIPTION};1;"
    landing_dir = write_tree(
        tmp_path / "landing", {"Trimestres/2024/1T/a.csv": ledger_csv}
    )
    with stopped_before_publishing(1):
        landing.ingest(landing_dir, store).awaitTermination()
    write_tree(tmp_path / "landing", {"Trimestres/2024/2T/a.csv": ledger_csv})
    for _ in range(2):
        landing.ingest(landing_dir, store).awaitTermination()
        assert_rows_equal(
            landing.read_current_ledger(store.latest()).select("trimestre"),
            [("1T",), ("2T",)],
        )
        assert store.version() == 1


def test_pending_lines_are_emitted_exactly_once_across_restarts(odd_dir, feed, store):
    lines = read_table_rows(odd_dir, "ledger_lines")
    random.Random(0).shuffle(lines)
    lines.sort(key=lambda row: "/" in (row["descricao"] or ""))
    stream, write_batch = feed(schemas.LEDGER_LINES)

    write_batch(lines[:800])
    ledger.consolidate(stream, store).awaitTermination()
    assert store.read(ledger.LEDGER).count() == 0
    expected_pending = [
        row
        for row in lines[:800]
        if re.fullmatch(r"Trimestres/\d{4}/[1-4]T/[^/]+", row["file_path"])
    ]
    assert_rows_equal(
        ledger.read_pending_lines(store.latest()).select(*schemas.LEDGER_LINES.names),
        expected_pending,
    )
    write_batch(lines[1200:])
    with stopped_before_publishing(2):
        ledger.consolidate(stream, store).awaitTermination()
    write_batch(lines[800:1200])
    ledger.consolidate(stream, store).awaitTermination()

    assert_matches_sql(
        store.read(ledger.LEDGER), odd_dir, STATEMENTS["consolidate_expenses"]
    )
    assert_matches_sql(
        store.read(ledger.INVALID_LINES),
        odd_dir,
        STATEMENTS["quarantined_ledger_lines"],
    )


def fail_once_after_publishing(start_query) -> None:
    """Fail a query after the store commit but before Spark's checkpoint commit, so the batch is replayed."""
    original_commit = Store.commit

    def commit_then_fail(*args) -> None:
        original_commit(*args)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        start_query().awaitTermination()


def test_state_totals_are_idempotent_on_batch_replay(spark, odd_dir, feed, store):
    tables = Tables(spark, odd_dir)
    lines = read_table_rows(odd_dir, "ledger_lines")
    stream, write_batch = feed(schemas.LEDGER_LINES)

    def start_query():
        return ledger.maintain_state_totals(stream, tables.registry(), store)

    write_batch([row for row in lines if row["file_path"].endswith("1T/a.csv")])
    fail_once_after_publishing(start_query)
    write_batch([row for row in lines if not row["file_path"].endswith("1T/a.csv")])
    start_query().awaitTermination()
    assert_rows_equal(
        store.read(ledger.STATE_TOTALS),
        states.state_totals(tables.facts(), schemas.QUARTER_KEY),
    )


def test_daily_activity_deduplicates_lines_and_quarantines_late_arrivals(feed, store):
    lateness_cutoff = datetime(2024, 6, 8)
    just_after_cutoff = lateness_cutoff + timedelta(seconds=1)
    duplicate_line = refiled(1, 1, expense="1", received_at=datetime(1970, 1, 1))
    batches = [
        [
            duplicate_line,
            duplicate_line,
            refiled(2, 1, expense="n/d", received_at=lateness_cutoff),
        ],
        [
            duplicate_line,
            refiled(2, 2, expense="2", received_at=lateness_cutoff),
            refiled(3, 1, received_at=just_after_cutoff),
        ],
        [
            duplicate_line,
            refiled(4, 1, day=2, received_at=datetime(2024, 6, 29)),
            refiled(5, 1, expense="4", day=30),
        ],
    ]
    stream, write_batch = feed(schemas.LEDGER_REFILINGS)
    for batch in batches:
        write_batch(batch)
        refilings.maintain_daily_activity(stream, store).awaitTermination()
    expected = [
        (date(2024, 6, 1), 2, 3, 1, 3),
        (date(2024, 6, 2), 0, 0, 1, 0),
        (date(2024, 6, 30), 1, 1, 0, 4),
    ]
    assert (
        store.read(refilings.DAILY_ACTIVITY).orderBy("filed_on").collect() == expected
    )
    assert_rows_equal(
        store.read(refilings.LATE_LINES).select("filing_id"), [(3,), (4,)]
    )


def test_line_arriving_a_week_out_of_order_is_counted_once(spark, feed, store):
    newer = refiled(1, 1, day=14)
    older = refiled(2, 1, day=7)
    stream, write_batch = feed(schemas.LEDGER_REFILINGS)
    for batch in [newer], [older, newer, older]:
        write_batch(batch)
        query = refilings.maintain_daily_activity(stream, store)
        query.awaitTermination()
    assert_rows_equal(
        store.read(refilings.DAILY_ACTIVITY),
        [(date(2024, 6, day), 1, 1, 0, Decimal("1.00")) for day in (7, 14)],
    )
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_single_line_upsert_rewrites_only_one_bucket(feed, store):
    stream, write_batch = feed(schemas.LEDGER_REFILINGS)
    for batch in [refiled(i, 1, str(i)) for i in range(4000)], [
        refiled(-1, 1, "7", day=2)
    ]:
        write_batch(batch)
        refilings.maintain_latest_filings(stream, store).awaitTermination()
    assert count_rows_written(store) < 1.25 * 4000 / store.latest().notes["n_buckets"]
    assert_rows_equal(
        store.read(refilings.LATEST_FILING_LINES).select("filing_id"),
        [(i,) for i in range(-1, 4000) if i != 7],
    )


def test_pending_lines_are_not_rewritten(feed, store):
    stream, write_batch = feed(schemas.LEDGER_LINES)
    for batch in [line(descricao="Outras")] * 4000, [
        line(descricao="Outras", line_no=0),
        line(file="b.csv"),
    ]:
        write_batch(batch)
        ledger.consolidate(stream, store).awaitTermination()
    assert count_rows_written(store) == 4


def test_older_filing_does_not_overwrite_newer_filing(feed, store):
    batches = [
        [refiled(5, 1, "1", "1", day=2), refiled(6, 1, "2", "2"), refiled(1, 1, None)],
        [
            refiled(5, 1, "1", "1", day=2),
            refiled(5, 2, "1", "4", day=2),
            refiled(9, 1, "1"),
            refiled(7, 1, "2", "n/d"),
        ],
    ]
    stream, write_batch = feed(schemas.LEDGER_REFILINGS)
    for batch in batches:
        write_batch(batch)
        refilings.maintain_latest_filings(stream, store).awaitTermination()
    latest_df = refilings.summarize_latest_filings(store.latest()).select(
        "reg_ans", "filing_id", "n_lines", "total_despesas"
    )
    assert latest_df.orderBy("reg_ans").collect() == [("1", 5, 2, 5), ("2", 7, 0, 0)]
    assert store.read(refilings.LATEST_FILING_LINES).count() == 3


def test_alerts_are_emitted_exactly_once(spark, feed, store):
    registry_df = clean_registry(
        make_registry_df(
            spark,
            make_insurer("1"),
            make_insurer("1", cnpj="1"),
            make_insurer("2", cnpj="2"),
        )
    )
    reg_ans_expense_pairs = [
        ("1", "1"),
        ("1", "-1"),
        ("2", "0"),
        (None, "1"),
        ("9", "x"),
    ]
    lines = [
        refiled(1, line_no, *values)
        for line_no, values in enumerate(reg_ans_expense_pairs)
    ]
    stream, write_batch = feed(schemas.LEDGER_REFILINGS)
    write_batch(lines[1:3])
    fail_once_after_publishing(
        lambda: refilings.emit_alerts(stream, registry_df, store)
    )
    write_batch(lines * 2)
    refilings.emit_alerts(stream, registry_df, store).awaitTermination()
    alerts_df = store.read(refilings.ALERTS).select(
        "line_no", "valor_suspeito", "cnpj_invalido"
    )
    assert_rows_equal(alerts_df, [(1, True, False), (2, False, True), (3, False, True)])
    assert_rows_equal(store.read("unusable_filing_lines").select("line_no"), [(4,)])


def test_older_registry_snapshot_does_not_overwrite_newer_snapshot(feed, store):
    old_date = date(2022, 1, 1)
    new_date = date(2024, 1, 1)
    batches = [
        [
            make_insurer("1", "SECOND", downloaded_on=new_date),
            make_insurer("2", "GONE", downloaded_on=old_date),
        ],
        [
            make_insurer(
                "1", "OLD", downloaded_on=old_date, data_registro_ans="2021-01-01"
            ),
            make_insurer("1", "FIRST", None, downloaded_on=new_date),
        ],
    ]
    stream, write_batch = feed(schemas.REGISTRY_SNAPSHOTS)
    for batch in batches:
        write_batch(batch)
        registry.maintain_registry(stream, store).awaitTermination()
    registry_df = store.read(registry.REGISTRY).select(
        "razao_social", "uf", "first_seen", "last_seen"
    )
    assert_rows_equal(
        registry_df,
        [("FIRST", None, old_date, new_date), ("GONE", "SP", old_date, old_date)],
    )


def test_stream_stream_join_matches_corrections_regardless_of_arrival_order(
    feed, store
):
    filed_at = datetime(2024, 6, 1)
    one_second = timedelta(seconds=1)
    landing_times = [
        filed_at,
        filed_at - timedelta(days=90),
        filed_at + one_second,
        filed_at - timedelta(days=90) - one_second,
    ]
    originals = [
        line("1", "1", line_no=i, landed_at=timestamp, descricao=None)
        for i, timestamp in enumerate(landing_times)
    ]
    originals += [
        line("1", quarter="2024/1T/copia", line_no=4),
        line("", line_no=5),
        line("2", "5", line_no=6),
    ]
    corrections = [
        refiled(1, 1, "2", "7"),
        refiled(2, 1, "1", "4"),
        refiled(2, 2, "1", "1"),
        refiled(2, 3, "", "3"),
    ]
    (lines_stream, write_lines), (filings_stream, write_filings) = feed(
        schemas.LEDGER_LINES
    ), feed(schemas.LEDGER_REFILINGS)
    for new_lines, new_filings in [
        (originals[:6], corrections[:1]),
        (originals[6:], corrections * 2),
    ]:
        write_lines(new_lines)
        write_filings(new_filings)
        matching.match_corrections(
            lines_stream, filings_stream, store
        ).awaitTermination()
    expected = [
        (0, 2, 1, Decimal("3.00")),
        (1, 2, 1, Decimal("3.00")),
        (6, 1, 1, Decimal("2.00")),
    ]
    assert_rows_equal(store.read(matching.PAIRS).drop("file_path"), expected)
