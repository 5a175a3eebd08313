"""List a directory tree as a DataFrame of files, and read or write files on the executors.

A files DataFrame has `file_path`, relative to the root directory, and `n_bytes`. The content is either
at `location`, for files in storage, or in `file_bytes`, for table-backed files.

Spark's `binaryFile` source skips empty files and loads each file fully into memory, up to 2 GiB.
Empty files must be reported and ledgers can exceed that limit, so tasks read storage through Arrow.
"""

import io
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.distributed.scratch import materialize
from balancete.distributed.tasks import (
    flat_map_rows,
    register_pickle_by_value,
    repartition_to_cores,
)
from balancete.filesystem import Folder

register_pickle_by_value(__name__)

_FOLDER_LEVELS = 3
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, raw_path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + raw_path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(raw_path, safe='/:@')}"
    )


def open_file(file: dict) -> BinaryIO:
    """Open a seekable stream for one row of a files DataFrame."""
    if "file_bytes" in file:
        return io.BytesIO(file["file_bytes"])
    filesystem, path = _resolve_filesystem(file["location"])
    return io.BufferedReader(filesystem.open_input_file(path))


def write_file_atomically(location: str, content: BinaryIO) -> None:
    """Write to a temporary file and rename it, so that a failed task never leaves a partial file at `location`."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        shutil.copyfileobj(content, stream)
    filesystem.move(temp_path, path)


def get_file_types(locations: list[str]) -> list[fs.FileType]:
    """Return each location's type: file, directory or not found. All locations must be on the same filesystem."""
    filesystems, paths = zip(*map(_resolve_filesystem, locations))
    return [entry.type for entry in filesystems[0].get_file_info(list(paths))]


def _iter_files(
    root_uri: str, folder: str, recursive: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield the root-relative path, size and modification time in nanoseconds of each file in `folder`."""
    entries = _iter_entries(root_uri, folder, recursive)
    return (
        (path, entry.size, entry.mtime_ns) for path, entry in entries if entry.is_file
    )


def _iter_entries(
    root_uri: str, folder: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    filesystem, base_path = _resolve_filesystem(root_uri)
    base_path = base_path.rstrip("/") + "/"
    for entry in filesystem.get_file_info(
        fs.FileSelector(base_path + folder, recursive=recursive)
    ):
        yield entry.path.removeprefix(base_path), entry


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` without opening them. Quarter directories are listed on the executors."""
    root = Folder(spark, root).uri
    parent_dirs, deepest_dirs = [], [""]
    for _ in range(_FOLDER_LEVELS):
        parent_dirs += deepest_dirs
        entries = (
            entry for folder in deepest_dirs for entry in _iter_entries(root, folder)
        )
        deepest_dirs = [
            path for path, entry in entries if entry.type == fs.FileType.Directory
        ]

    folders_table = pa.table(
        {
            "folder": parent_dirs + deepest_dirs,
            "recursive": [False] * len(parent_dirs) + [True] * len(deepest_dirs),
        }
    )
    files_df = flat_map_rows(
        spark.createDataFrame(folders_table),
        lambda row: _iter_files(root, **row),
        "file_path string, n_bytes long, modified_ns long",
    )
    return materialize(files_df).select(
        "file_path",
        "n_bytes",
        F.timestamp_micros(F.expr("modified_ns div 1000")).alias("modified_at"),
        F.concat(F.lit(f"{root}/"), "file_path").alias("location"),
    )


def is_listing_root(files_df: DataFrame, root_uri: str) -> bool:
    """Check whether `root_uri` is the root directory that the files were listed from."""
    if "location" not in files_df.columns:
        return False
    return any(
        file.location == f"{root_uri}/{file.file_path}" for file in files_df.take(1)
    )


def repartition_files(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition files by `keys`, scaling the partition count with their total size.

    Table-backed files keep the size-based partitions that Spark already created.
    """
    if "file_bytes" in files_df.columns:
        return repartition_to_cores(files_df, *keys)
    total_bytes = (
        files_df.agg(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(max(n_cores, total_bytes // _BYTES_PER_TASK), *keys)
