"""Read the ledger files of a landing folder into one all-string table, across formats, archives and header layouts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join, materialize_lookup
from balancete.distributed.ranking import get_first_per_group, add_running_sums
from balancete.functions import delimited
from balancete.functions.evaluation import cached_expression, pushdown_barrier
from balancete.functions.periods import (
    LANDING_FOLDER,
    QUARTER_FOLDER_PATTERN,
    Quarter,
    parse_period_from_path,
    is_in_quarter_folder,
    path_matches,
    is_under_quarter_folders,
)
from balancete.functions.text import (
    header_key,
    mentions_claims,
    null_if_empty,
    header_key_from_str,
)
from balancete.schemas import LEDGER_FIELDS, QUARTER_KEY
from balancete.sources import archives
from balancete.sources.blocks import BLOCK_BYTES, COPY_KEY, read_blocks, uses_tabs

TEXT_FILE_PATTERN = r".*\.(?:csv|txt)"
WORKBOOK_PATTERN = r".*\.xlsx"
QUARTER_LEDGER_PATTERN = QUARTER_FOLDER_PATTERN + r"[^/]*\.(?:csv|txt|xlsx)"
REGISTRY_FILE_PATTERN = rf"{LANDING_FOLDER}/Relatorio_cadop[^/]*\.csv"

OVERLONG_COLUMN = "overlong_record"

_FIELD_KEYS = {field: header_key_from_str(field) for field in LEDGER_FIELDS}


@dataclass(frozen=True)
class Delivery:
    """A set of files read once, with methods that derive DataFrames from their contents."""

    blocks: DataFrame
    copies: Lookup

    def report(self) -> DataFrame:
        """Return one row per path with its `status`: `read`, `unpacked`, `skipped`, or `unreadable` with a `reason`."""
        return self.copies.rows.select(*COPY_KEY, "status", "reason")

    def lines(self) -> DataFrame:
        """Return the six ledger fields of every record, resolved by header name. Missing and empty values are null.

        `line_no` is unique within a file and follows file order, but is not consecutive. A record with
        more fields than its header has its raw text in `overlong_record`, and must be quarantined.
        """
        return self._records().select(*COPY_KEY, "line_no", *_line_columns())

    def header_profile(self) -> DataFrame:
        """Count files, spellings and non-empty values per header name. `dropped` flags empty non-ledger columns."""
        readable_files = self.copies.rows.where(F.col("status") == "read")
        header_counts = (
            readable_files.select(F.inline(F.arrays_zip("names", "header")))
            .groupBy("names")
            .agg(
                F.count("*").alias("n_files"),
                F.count_distinct("header").alias("n_spellings"),
            )
        )
        cells = self._fitting_records().select(
            F.inline(F.arrays_zip("names", "fields"))
        )
        value_counts = cells.where(F.col("fields") != "").groupBy("names").count()
        n_values = F.coalesce("count", F.lit(0))
        is_ledger_field = F.col("names").isin(*_FIELD_KEYS.values())
        return header_counts.join(value_counts, "names", "left").select(
            F.col("names").alias("column_name"),
            "n_files",
            "n_spellings",
            n_values.alias("n_values"),
            is_ledger_field.alias("is_ledger_field"),
            ((n_values == 0) & ~is_ledger_field).alias("dropped"),
        )

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Select the columns in `names` by header name. This is the equivalent of `lines` for non-ledger files."""
        value_columns = (
            _field_at(_header_index(header_key_from_str(name))).alias(name)
            for name in names
        )
        return self._records().select("file_path", *value_columns, _line_columns()[-1])

    def combined(self) -> DataFrame:
        """Return each record's six ledger fields, plus its other values in the map `other_fields`, keyed by header name.

        Empty values are omitted from the map, so a column that is always empty does not appear in the result.
        """

        def is_other_field(name: Column, value: Column) -> Column:
            return (value != "") & ~name.isin(*_FIELD_KEYS.values())

        other_fields = F.map_filter(
            F.map_from_entries(F.arrays_zip("names", "fields")), is_other_field
        )
        return self._fitting_records().select(
            "file_path", *_line_columns()[:-1], other_fields.alias("other_fields")
        )

    def files_with_claims(self) -> DataFrame:
        """Return the `file_path` of each readable file with at least one record whose description mentions claims.

        Field parsing stops at the first matching record of each block.
        """
        return (
            self._readable_blocks()
            .groupBy("file_path")
            .agg(_has_claims())
            .where("has_claims")
            .drop("has_claims")
        )

    def _readable_blocks(self) -> DataFrame:
        return lookup_join(
            self.blocks, self.copies, COPY_KEY, spread_by=["block_no"]
        ).where(F.col("status") == "read")

    def _fitting_records(self) -> DataFrame:
        return self._records().where(F.size("fields") <= F.size("names"))

    def _records(self) -> DataFrame:
        is_header = (F.col("block_no") == F.col("header_block")) & (
            F.col("position") == 0
        )
        records, fields, line_no = _record_columns()
        return (
            self._readable_blocks()
            .select("*", records)
            .where(~is_header)
            .select("*", fields, line_no)
        )


@cached_expression
def _record_columns() -> tuple[Column, Column, Column]:
    return (
        F.posexplode(delimited.split_records(F.col("text"), uses_tabs())).alias(
            "position", "record"
        ),
        pushdown_barrier(fields=delimited.split_fields(F.col("record"), uses_tabs())),
        (F.shiftleft("block_no", 32) + F.col("position")).alias("line_no"),
    )


@cached_expression
def _has_claims() -> Column:
    def is_claim(fields: Column) -> Column:
        description = F.get(fields, F.col("slots")[LEDGER_FIELDS.index("descricao")])
        return (F.size(fields) <= F.size("names")) & mentions_claims(description)

    def may_mention_claims(raw_text: Column) -> Column:
        return mentions_claims(F.replace(raw_text, F.lit('"')))

    def is_claim_record(record: Column) -> Column:
        return may_mention_claims(record) & F.exists(
            F.array(delimited.split_fields(record, uses_tabs())), is_claim
        )

    text = F.col("text")
    block_has_claims = may_mention_claims(text) & F.exists(
        delimited.split_records(text, uses_tabs()), is_claim_record
    )
    return F.bool_or(block_has_claims).alias("has_claims")


@cached_expression
def _line_columns() -> tuple[Column, ...]:
    value_columns = (
        _field_at(F.col("slots")[i]).alias(field)
        for i, field in enumerate(LEDGER_FIELDS)
    )
    return *value_columns, F.when(
        F.size("fields") > F.size("names"), F.col("record")
    ).alias(OVERLONG_COLUMN)


def _field_at(index: Column) -> Column:
    return null_if_empty(F.get("fields", index))


def _header_index(name: str) -> Column:
    """Return the zero-based index of a header name, or -1 if the file has no such column."""
    return (F.array_position("names", name) - 1).cast("int")


@cached_expression
def _copy_aggregates() -> tuple[Column, ...]:
    record = F.col("record")
    first_record = F.min(F.when(record.isNotNull(), F.struct("block_no", record)))
    header = delimited.split_fields(first_record["record"], uses_tabs())
    return (
        F.max("damage").alias("damage"),
        F.bool_and("is_utf8").alias("is_utf8"),
        F.bool_or("is_open").alias("is_open"),
        first_record["block_no"].alias("header_block"),
        header.alias("header"),
    )


@cached_expression
def _status_columns() -> tuple[Column, ...]:
    reason = (
        F.when(
            F.col("damage").isNotNull() | (F.col("kind") != "ledger"), F.col("damage")
        )
        .when(~F.col("is_utf8"), "not UTF-8")
        .when(F.col("is_open"), "ends inside quotes")
        .when(F.col("header").isNull(), "no header")
        .when(F.array_distinct("names") != F.col("names"), "header names collide")
    )
    status = (
        F.when(reason.isNotNull(), "unreadable")
        .when(F.col("kind") == "ledger", "read")
        .when(F.col("kind") == "archive", "unpacked")
        .otherwise("skipped")
    )
    return (
        status.alias("status"),
        reason.alias("reason"),
        F.array(*map(_header_index, _FIELD_KEYS.values())).alias("slots"),
    )


def _resolve_file_copies(blocks: DataFrame) -> DataFrame:
    """Deduplicate file copies by path, returning the selected copy with its header and read status.

    An archive member takes precedence over a standalone file. Among members, the greatest archive path is selected.
    """
    text = F.col("text")
    block_columns = {
        "is_utf8": F.is_valid_utf8(text),
        "record": delimited.extract_first_record(text, uses_tabs()),
    }
    copies = (
        blocks.withColumns(block_columns)
        .groupBy(*COPY_KEY, "kind")
        .agg(*_copy_aggregates())
    )
    return (
        get_first_per_group(copies, ["file_path"], [F.desc("archive_path")])
        .withColumn("names", F.transform("header", header_key))
        .select(*COPY_KEY, "header_block", "header", "names", *_status_columns())
    )


def open_files(
    files: DataFrame, pattern: str, unpack: bool = False, block_bytes: int = BLOCK_BYTES
) -> Delivery:
    """Read the files whose path matches `pattern`, including archive members if `unpack` is set."""
    blocks = read_blocks(files, pattern, unpack, block_bytes)
    return Delivery(blocks, materialize_lookup(_resolve_file_copies(blocks)))


def open_quarter_folders(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> Delivery:
    """Read every ledger file located directly in a quarter folder, including those extracted there from archives."""
    return open_files(
        files, QUARTER_LEDGER_PATTERN, unpack=True, block_bytes=block_bytes
    )


def find_latest_quarters(files: DataFrame, n_quarters: int) -> list[Quarter]:
    """Return the latest quarters whose folder contains a ledger file, readable or not, newest first.

    Archives are inspected only in folders with no standalone ledger file, and only until `n_quarters` are found.
    """
    folders = (
        files.where(is_in_quarter_folder())
        .withColumns(parse_period_from_path())
        .groupBy(*QUARTER_KEY)
        .agg(F.bool_or(path_matches(QUARTER_LEDGER_PATTERN)))
    )
    quarters = []
    for *period, has_ledger_file in sorted(folders.collect(), reverse=True):
        if len(quarters) == n_quarters:
            break
        quarter = Quarter(*period)
        if has_ledger_file or archives.has_matching_member(
            files.where(is_under_quarter_folders([quarter])), QUARTER_LEDGER_PATTERN
        ):
            quarters.append(quarter)
    return quarters


def rank_files_by_recency(files: DataFrame, n_files: int = 3) -> DataFrame:
    """Rank standalone ledger files by quarter, newest first, and flag the top `n_files` as `selected`."""
    ledger_files = (
        files.where(path_matches(QUARTER_LEDGER_PATTERN))
        .withColumns(parse_period_from_path())
        .select(
            "file_path",
            *QUARTER_KEY,
            F.substring_index("file_path", ".", -1).alias("file_format"),
            "n_bytes",
        )
    )
    ranked_files = add_running_sums(
        ledger_files,
        [],
        [F.desc("ano"), F.desc("trimestre"), "file_path"],
        files=F.lit(1),
    )
    recency = F.col("running_files")
    return ranked_files.select(
        *ledger_files.columns,
        recency.alias("recency"),
        (recency <= n_files).alias("selected"),
    )
