"""Split ledger files into blocks at line boundaries. This part of ledger reading runs in Python on the executors."""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from balancete.distributed.tasks import register_pickle_by_value
from balancete.sources.archives import (
    ARCHIVE_PATTERN,
    Damaged,
    list_members,
    open_verified,
    target_path,
)
from balancete.sources.folders import open_file
from balancete.sources.workbooks import first_sheet_as_text

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "file_path string, archive_path string, kind string, block_no long, text binary, damage string"


class Block(NamedTuple):
    """A chunk of ledger lines, or a placeholder row for a file that yields no text."""

    file_path: str
    archive_path: str = ""
    kind: str = "ledger"
    block_no: int = 0
    text: bytes | None = None
    damage: str | None = None


def cut_into_blocks(
    file: dict, ledger_pattern: str, unpack: bool, block_bytes: int
) -> Iterator[Block]:
    """Yield the blocks of a file and its archive members, or only the block at the `start` offset if it is set."""
    path, start = file["file_path"], file["start"]
    if unpack and re.fullmatch(ARCHIVE_PATTERN, path, re.DOTALL):
        with open_file(file) as stream:
            yield from _split_archive(path, stream, ledger_pattern, block_bytes)
    elif re.fullmatch(ledger_pattern, path, re.DOTALL):
        with open_file(file) as stream:
            if start is None:
                yield from _split_ledger(path, "", stream, block_bytes)
            else:
                yield Block(
                    path,
                    block_no=start // block_bytes,
                    text=_read_line_range(stream, start, block_bytes),
                )
    else:
        yield Block(path, kind="other")


def _split_archive(
    path: str, stream: BinaryIO, ledger_pattern: str, block_bytes: int
) -> Iterator[Block]:
    try:
        archive = open_verified(stream)
    except Damaged as error:
        yield Block(path, kind="archive", damage=str(error))
        return
    yield Block(path, kind="archive")
    for target, entry in {
        target_path(path, entry.filename): entry for entry in list_members(archive)
    }.items():
        if re.fullmatch(ledger_pattern, target, re.DOTALL):
            yield from _split_ledger(target, path, archive.open(entry), block_bytes)
        else:
            yield Block(target, path, kind="other")


def _split_ledger(
    path: str, archive_path: str, stream: BinaryIO, block_bytes: int
) -> Iterator[Block]:
    """Yield a ledger's blocks. If a workbook fails to decode midway, a final error block invalidates the earlier ones."""
    if path.endswith(".xlsx"):
        chunks = first_sheet_as_text(stream.read(), block_bytes)
    else:
        chunks = iter(lambda: stream.read(block_bytes) + stream.readline(), b"")
    try:
        yield Block(
            path, archive_path, text=next(chunks, b"").removeprefix(codecs.BOM_UTF8)
        )
        for block_no, chunk in enumerate(chunks, start=1):
            yield Block(path, archive_path, block_no=block_no, text=chunk)
    except Damaged as error:
        yield Block(path, archive_path, block_no=-1, damage=str(error))


def _read_line_range(stream: BinaryIO, start: int, size: int) -> bytes:
    """Read the lines that begin within `size` bytes after `start`. The line at `start` belongs to the previous block."""
    if start == 0:
        return (stream.read(size) + stream.readline()).removeprefix(codecs.BOM_UTF8)
    stream.seek(start)
    skipped_line = stream.readline(size)
    return (
        stream.read(size - len(skipped_line)) + stream.readline()
        if skipped_line.endswith(b"\n")
        else b""
    )
