"""Read ledger files as blocks of text, so that task size is independent of file size.

Text files, archive members and converted workbooks are split at line boundaries, and large text files in
storage are read by many tasks in parallel. Records split at a quoted line break are then reassembled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize
from balancete.distributed.tasks import flat_map_rows
from balancete.functions import delimited
from balancete.functions.periods import path_matches
from balancete.sources.cutting import BLOCK_SCHEMA, cut_into_blocks
from balancete.sources.folders import repartition_files

BLOCK_BYTES = 1 << 20

# Identifies one copy of a file: a member of the archive at `archive_path`, or a standalone file if that is empty.
COPY_KEY = ["file_path", "archive_path"]
_BLOCK_KEY = [*COPY_KEY, "block_no"]


def uses_tabs() -> Column:
    return F.col("file_path").endswith(".txt")


def read_blocks(
    files_df: DataFrame,
    ledger_pattern: str,
    unpack: bool,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return blocks of complete records for paths matching `ledger_pattern`, and one row for every other file.

    `kind` is `ledger`, `archive` or `other`. A file that cannot be decoded has a row with the error in `damage`.
    A file that ends inside a quoted field has at least one block with `is_open` set.
    """
    in_storage = "location" in files_df.columns
    is_splittable = (
        F.lit(in_storage)
        & path_matches(ledger_pattern)
        & ~F.col("file_path").endswith(".xlsx")
    )
    last_byte = F.greatest(F.col("n_bytes") - 1, F.lit(0))
    start_offsets = F.when(
        is_splittable, F.sequence(F.lit(0), last_byte, F.lit(block_bytes).cast("long"))
    )
    splits_df = files_df.select(
        "*", F.explode_outer(start_offsets).alias("start")
    ).withColumn(
        "n_bytes",
        F.when(F.col("start").isNull(), F.col("n_bytes")).otherwise(
            F.least("n_bytes", F.lit(block_bytes))
        ),
    )
    read_split = partial(
        cut_into_blocks,
        ledger_pattern=ledger_pattern,
        unpack=unpack,
        block_bytes=block_bytes,
    )
    blocks_df = flat_map_rows(
        repartition_files(splits_df, "file_path", "start"), read_split, BLOCK_SCHEMA
    )
    if unpack or not in_storage:
        # Repartition to avoid skew: one task reads a whole archive member or table-backed file, regardless of size.
        blocks_df = blocks_df.repartition(*_BLOCK_KEY)
    text = F.col("text").cast("string")
    blocks_df = materialize(
        blocks_df.withColumns(
            {"text": text, "is_open": delimited.ends_inside_quotes(text, uses_tabs())}
        )
    )
    return (
        blocks_df
        if blocks_df.where(F.col("block_no") > 0).isEmpty()
        else _merge_split_records(blocks_df)
    )


def _merge_split_records(blocks_df: DataFrame) -> DataFrame:
    """Move the remainder of each split record to the block in which the record starts."""
    splits_lookup = materialize_lookup(_find_splits_inside_quotes(blocks_df))
    if splits_lookup.n_rows == 0:
        return blocks_df
    annotated_df = lookup_join(
        blocks_df, splits_lookup, _BLOCK_KEY, "left", spread_by=["block_no"]
    )
    fragment = F.struct("block_no", F.left("text", "rest_length").alias("text"))
    remainders_df = (
        annotated_df.where(F.col("first_block").isNotNull())
        .groupBy(*COPY_KEY, "first_block")
        .agg(
            F.array_join(F.array_sort(F.collect_list(fragment))["text"], "").alias(
                "rest"
            )
        )
        .withColumnRenamed("first_block", "block_no")
    )
    retained_text = F.coalesce(F.substr("text", F.col("rest_length") + 1), "text")
    joined_df = lookup_join(
        annotated_df, remainders_df, _BLOCK_KEY, "left", spread_by=["block_no"]
    )
    is_still_open = (
        F.col("is_open") & F.col("rest").isNull() & F.col("first_block").isNull()
    )
    merged_text = F.concat(retained_text, F.coalesce("rest", F.lit("")))
    return joined_df.withColumns(
        {"text": merged_text, "is_open": is_still_open}
    ).select(*blocks_df.columns)


def _find_splits_inside_quotes(blocks_df: DataFrame) -> DataFrame:
    """Return blocks that start inside a quoted field, with the split record's first block and remainder length.

    Each block is scanned twice, assuming it starts outside and then inside quotes. Only these summaries, a few
    bytes per block, are sorted to resolve the actual quote state. Files that end inside quotes are excluded.
    """
    text = F.col("text")
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    has_quotes = text.contains('"')
    summaries_df = blocks_df.select(
        *_BLOCK_KEY,
        F.col("is_open").alias("opens"),
        (
            ~has_quotes | delimited.ends_inside_quotes(quote_prefixed_text, uses_tabs())
        ).alias("stays_open"),
        F.when(
            has_quotes,
            delimited.first_line_length(quote_prefixed_text, uses_tabs()) - 1,
        ).alias("ends_after"),
        F.octet_length(text).alias("length"),
    )
    ordered_window = Window.partitionBy(*COPY_KEY).orderBy("block_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves the quote state, toggles it, or resets it to a value independent of its start state.
    # The state after a block is therefore that of the last reset, inverted once for each toggle since.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    base_state = F.last(
        F.when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(ordered_window)
    quote_states_df = (
        summaries_df.withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(ordered_window) % 2 == 1
        )
        .withColumn("ends_open", F.coalesce(base_state, F.lit(False)) != flipped)
        .withColumn(
            "starts_open", F.lag("ends_open", default=False).over(ordered_window)
        )
    )
    has_record_start = ~F.col("starts_open") | F.col("ends_after").isNotNull()
    return (
        quote_states_df.withColumn(
            "first_block",
            F.max(F.when(has_record_start, F.col("block_no"))).over(preceding_window),
        )
        .withColumn("file_ends_open", F.last("ends_open").over(file_window))
        .where(F.col("starts_open") & ~F.col("file_ends_open"))
        .select(
            *_BLOCK_KEY,
            "first_block",
            F.coalesce("ends_after", "length").alias("rest_length"),
        )
    )
