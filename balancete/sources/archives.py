"""Inspect and extract zip archives in the landing directory. Zip is not splittable, so one task streams each archive."""

import hashlib
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import BinaryIO

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.ranking import get_first_per_group
from balancete.distributed.scratch import materialize
from balancete.distributed.tasks import flat_map_rows, register_pickle_by_value
from balancete.functions.periods import LANDING_FOLDER, path_matches
from balancete.sources.folders import (
    write_file_atomically,
    get_file_types,
    open_file,
    repartition_files,
)

register_pickle_by_value(__name__)

ARCHIVE_PATTERN = rf"{LANDING_FOLDER}/[^/]+/[^/]+/[^/]*\.(?i:zip)"

# Exceptions raised for corrupt, truncated, encrypted or unsupported zip content.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_ERROR_MESSAGE = "Invalid data stream"

# Limits that are safe on local disks, HDFS and object stores, with headroom for the temporary file name.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 960
_PATH_CONFLICT_MESSAGE = "a file and a folder have the same name"

_CHUNK_BYTES = 1 << 20
_INVENTORY_SCHEMA = (
    "archive_path string, member_name string, target_path string, n_bytes long, sha256 string,"
    " position long, damage string"
)


class Damaged(Exception):
    """Raised when a file's content cannot be decoded."""


@contextmanager
def decoding(kind: str, *other_errors: type[Exception]) -> Iterator[None]:
    """Re-raise zip decoding errors as `Damaged`. Storage errors propagate so that Spark retries the task."""
    try:
        yield
    except Exception as error:
        if (
            isinstance(error, _ZIP_ERRORS + other_errors)
            or str(error) == _BZIP2_ERROR_MESSAGE
        ):
            raise Damaged(f"damaged {kind}: {error}") from error
        raise


def open_verified(stream: BinaryIO) -> zipfile.ZipFile:
    """Open an archive and verify every entry up front, so that a corrupt archive is never partially processed."""
    with decoding("archive"):
        archive = zipfile.ZipFile(stream)
        for entry in archive.infolist():
            with archive.open(entry) as content:
                while content.read(_CHUNK_BYTES):
                    pass
    return archive


def list_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """List the file entries in archive order, keeping the last entry for each duplicate name."""
    return [
        entry
        for entry in archive.infolist()
        if not entry.is_dir() and archive.getinfo(entry.filename) is entry
    ]


def target_path(archive_path: str, member_name: str) -> str:
    """Return a member's extraction path under the archive's directory, sanitized to prevent path traversal."""
    relative_path = "/".join(
        part for part in member_name.split("/") if part not in ("", ".", "..")
    )
    return f"{posixpath.dirname(archive_path)}/{relative_path}"


def _inspect_archive(file: dict) -> list[tuple]:
    path = file["file_path"]
    try:
        with open_file(file) as stream, decoding("archive"):
            archive = zipfile.ZipFile(stream)
            digests = {
                entry: hashlib.file_digest(archive.open(entry), "sha256")
                for entry in archive.infolist()
            }
    except Damaged as error:
        return [(path, None, None, None, None, None, str(error))]
    return [
        (
            path,
            entry.filename,
            target_path(path, entry.filename),
            entry.file_size,
            digests[entry].hexdigest(),
            position,
            None,
        )
        for position, entry in enumerate(list_members(archive))
    ]


def _select_archives(files_df: DataFrame) -> DataFrame:
    return repartition_files(files_df.where(path_matches(ARCHIVE_PATTERN)), "file_path")


def has_matching_member(files_df: DataFrame, pattern: str) -> bool:
    """Check whether any valid archive extracts to a path matching `pattern`. Spark stops at the first match."""
    targets_df = flat_map_rows(
        _select_archives(files_df), _inspect_archive, _INVENTORY_SCHEMA
    ).select(F.col("target_path").alias("file_path"))
    return not targets_df.where(path_matches(pattern)).isEmpty()


def _parent_folders(target: str) -> list[str]:
    return list(accumulate(target.split("/")[:-1], posixpath.join))


def _check_target_path(out_uri: str, target: str) -> str | None:
    """Return an error if the path is too long or conflicts with an existing path. Other members are not considered."""
    name_too_long = any(
        len(part.encode()) > _MAX_NAME_BYTES for part in target.split("/")
    )
    if name_too_long or len(f"{out_uri}/{target}".encode()) > _MAX_PATH_BYTES:
        return "name too long"
    *parent_types, target_type = get_file_types(
        [f"{out_uri}/{path}" for path in (*_parent_folders(target), target)]
    )
    return (
        _PATH_CONFLICT_MESSAGE
        if target_type == FileType.Directory or FileType.File in parent_types
        else None
    )


def _build_inventory(archives_df: DataFrame, out_uri: str) -> DataFrame:
    """Return one row per member for archives extractable to `out_uri`, and one error row per rejected archive.

    If one member is a file and another needs a directory at the same path, the archive with the file is rejected.
    """

    def inspect_members(file: dict) -> Iterator[tuple]:
        for row in _inspect_archive(file):
            has_file_target = (target := row[2]) and not target.endswith("/")
            yield (
                (*row, _check_target_path(out_uri, target), _parent_folders(target))
                if has_file_target
                else (*row, None, None)
            )

    members_df = materialize(
        flat_map_rows(
            archives_df,
            inspect_members,
            f"{_INVENTORY_SCHEMA}, obstacle string, folders array<string>",
        )
    )
    folders_df = members_df.select(
        F.explode("folders").alias("target_path"),
        F.lit(_PATH_CONFLICT_MESSAGE).alias("clash"),
    ).distinct()
    error_message = F.concat(
        F.lit("unwritable member "),
        "member_name",
        F.lit(": "),
        F.coalesce("obstacle", "clash"),
    )
    rejected_lookup = materialize_lookup(
        lookup_join(
            members_df, folders_df, ["target_path"], "left", spread_by=["archive_path"]
        )
        .groupBy("archive_path")
        .agg(F.min(error_message).alias("damage"))
        .dropna()
    )
    remaining_df = lookup_join(
        members_df.drop("obstacle", "folders"),
        rejected_lookup,
        ["archive_path"],
        "anti",
        spread_by=["position"],
    )
    return remaining_df.unionByName(rejected_lookup.rows, allowMissingColumns=True)


def extract(files_df: DataFrame, out_uri: str) -> DataFrame:
    """Extract all archives under `out_uri` and return one row per member.

    An archive with corrupt content or an unwritable member path is skipped entirely and returns a single
    row with the error in `damage`. Members that share a target path are deduplicated by keeping the one
    with the greatest archive path, so the result does not depend on the order in which tasks finish.
    """
    archives_df = _select_archives(files_df)
    inventory_df = _build_inventory(archives_df, out_uri)
    writable_df = inventory_df.where(~F.col("target_path").endswith("/"))
    deduplicated_df = get_first_per_group(
        writable_df, ["target_path"], [F.desc("archive_path"), F.desc("position")]
    )
    # The collected list is bounded by the zip's central directory, which the task holds in memory anyway.
    member_names_df = deduplicated_df.groupBy(
        F.col("archive_path").alias("file_path")
    ).agg(F.collect_list("member_name").alias("member_names"))

    def write_members(file: dict) -> Iterator[tuple]:
        with open_file(file) as stream, zipfile.ZipFile(stream) as archive:
            for name in file["member_names"]:
                write_file_atomically(
                    f"{out_uri}/{target_path(file['file_path'], name)}",
                    archive.open(name),
                )
                yield (name,)

    to_extract_df = lookup_join(
        archives_df, member_names_df, ["file_path"], spread_by=["file_path"]
    )
    flat_map_rows(to_extract_df, write_members, "member_name string").write.format(
        "noop"
    ).mode("append").save()
    return inventory_df.drop("position")
