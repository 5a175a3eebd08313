"""Helpers for inspecting job output in storage and injecting failures before a commit."""

import csv
import gzip
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from balancete.sinks.store import Snapshot, Store


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_export(snapshot: Snapshot, name: str) -> list[dict]:
    """Read the records of an export with the standard library, in part file order."""
    records = []
    for part_file in sorted(local_path(snapshot.export_path(name)).glob("part-*")):
        with (gzip.open if part_file.suffix == ".gz" else open)(
            part_file, "rt", encoding="utf-8", newline=""
        ) as stream:
            records += csv.DictReader(stream, delimiter=";")
    return records


@contextmanager
def stopped_before_publishing(version: int) -> Iterator[None]:
    """Inject a failure after the files of `version` are written but before the commit, and expect the block to raise."""
    original_commit = Store.commit

    def commit_or_fail(store: Store, snapshot: Snapshot, next_version: int) -> None:
        if next_version == version:
            raise RuntimeError("stopped for the test")
        original_commit(store, snapshot, next_version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Store, "commit", commit_or_fail)
        yield


def count_rows_written(store: Store) -> int:
    """Count the rows written by the latest commit across all tables."""
    latest = store.latest()
    previous = Snapshot(store.root, store.version() - 1)
    new_folders = [
        folder
        for name in latest.tables
        for folder in latest.folders(name)
        if folder not in previous.folders(name)
    ]
    files = [
        file
        for folder in new_folders
        for file in local_path(store.root / folder).glob("part-*")
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)
