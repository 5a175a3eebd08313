"""Remove duplicate runs of lines within and across documents, using only built-in Spark functions.

Each distinct line is encoded as a symbol. A line that occurs once cannot be part of a duplicate, so it only splits
its document into shorter sequences. In the suffix array of these sequences, all occurrences of a run form one
longest common prefix (LCP) interval. The interval's earliest suffix is the original, and the rest are duplicates.
Every line is checked both on its own and as the start of a minimum-length run. A longer duplicate is the union of
such runs, so overlapping or adjacent duplicates are merged into maximal runs, which are then removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.ranking import add_running_sums
from balancete.distributed.scratch import materialize_as_parquet
from balancete.llm.frames import join_results
from balancete.llm.suffix_array import sequence_window, build_suffix_array


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_chars: int = 100,
    min_words: int = 3,
    min_copies: int = 5,
) -> DataFrame:
    """Remove from `text` every single line, and every run of at least `min_lines` lines, that occurred earlier.

    A single duplicate line is kept only if it could repeat by chance: it has fewer than `min_chars` characters,
    fewer than `min_words` words, and fewer than `min_copies` occurrences in the corpus, including the first.

    Occurrences are ordered by `doc_id` and then by line number, so the first occurrence of a line is always kept.
    Adds `n_lines_removed` and `removed_runs`, which holds each run's zero-based `first_line` and `last_line`, and
    the `source_doc_id` and `source_line` of the original that the start of the run duplicates.

    Lines are trimmed before comparison. Blank lines are ignored when matching and removed only inside a run.
    Texts are never truncated and no rows are dropped: a null text stays null, and a fully duplicated text
    becomes empty. Rows with the same id and text count as one document and get the same result. Null ids
    sort first, and different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    symbols = _find_repeated_lines(docs, min_lines, min_chars, min_words)
    runs = _merge_into_maximal_runs(_find_later_copies(symbols, min_lines, min_copies))
    run_struct = F.struct("first_line", "last_line", "source_doc_id", "source_line")
    runs_per_doc = runs.groupBy("key").agg(
        F.sum(F.col("last_line") - F.col("first_line") + 1).alias("n_lines_removed"),
        F.sort_array(F.collect_list(run_struct)).alias("removed_runs"),
    )
    removed_runs = F.col("removed_runs")
    return join_results(docs, _document_key(), runs_per_doc).withColumns(
        {
            "text": F.when(removed_runs.isNull(), F.col("text")).otherwise(
                _remove_line_ranges(F.col("text"), removed_runs)
            ),
            "n_lines_removed": F.coalesce("n_lines_removed", F.lit(0)),
            "removed_runs": F.coalesce(removed_runs, F.array()),
        }
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, min_chars: int, min_words: int
) -> DataFrame:
    """Return lines that occur more than once as input for `build_suffix_array`, with positions in corpus order.

    `last_line` is the end of the run of `min_lines` lines that starts at each line. `counts_alone` flags lines
    that are too long to repeat by chance.
    """

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("line"), F.btrim(line, F.lit(" \t\r")).alias("content")
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line["content"] != "",
    )
    n_words = F.size(F.split("found.content", r"(?U)\s+", min_words))
    lines = materialize_as_parquet(
        docs.select(_document_key().alias("key"), "text")
        .select("key", F.posexplode(non_blank_lines).alias("nth", "found"))
        .select(
            "key",
            "nth",
            "found.line",
            F.xxhash64("found.content").alias("hash"),
            F.hash("found.content").alias("second_hash"),
            ((F.length("found.content") >= min_chars) | (n_words >= min_words)).alias(
                "counts_alone"
            ),
        )
    )
    hash_cols = ["hash", "second_hash"]
    repeated_hashes = (
        lines.groupBy(*hash_cols)
        .count()
        .where("count > 1")
        .sortWithinPartitions(*hash_cols)
    )
    symbol_lookup = repeated_hashes.select(
        *hash_cols, (F.monotonically_increasing_id() + 1).alias("symbol")
    )

    by_sequence = Window.partitionBy("key", "n_passed_over")
    last_line = F.lead("line", min_lines - 1).over(by_sequence.orderBy("nth"))
    return materialize_as_parquet(
        lookup_join(lines, symbol_lookup, hash_cols, spread_by=["key", "nth"])
        .drop(*hash_cols)
        .repartitionByRange("key")
        .distinct()
        .withColumn(
            "n_passed_over",
            F.col("nth")
            - F.row_number().over(Window.partitionBy("key").orderBy("nth")),
        )
        .select(
            "key",
            "line",
            "symbol",
            "counts_alone",
            last_line.alias("last_line"),
            F.count("*").over(by_sequence).alias("length"),
            (F.max("nth").over(by_sequence) - F.col("nth") + 1).alias("n_left"),
        )
        .sortWithinPartitions("key", "line")
        .withColumn("position", F.monotonically_increasing_id())
    )


def _assign_lcp_intervals(symbols: DataFrame, min_lines: int) -> DataFrame:
    """Return the runs of `n_lines` (1 and `min_lines`) starting at each symbol. Identical runs share an `interval`."""
    suffixes = materialize_as_parquet(
        build_suffix_array(symbols).join(
            symbols.where(F.col("n_left") >= min_lines), "position"
        )
    )
    with_intervals = add_running_sums(
        suffixes, [], ["place"], interval=(F.col("lcp") < min_lines).cast("long")
    )
    runs = with_intervals.withColumns(
        {
            "n_lines": F.lit(min_lines),
            "interval": F.col("running_interval"),
            "counts_alone": F.lit(True),
        }
    )
    # Suffixes with the same first line start with the same symbol, so the symbol serves as the interval id.
    single_lines = symbols.where(F.lit(min_lines > 1)).withColumns(
        {"n_lines": F.lit(1), "interval": F.col("symbol"), "last_line": F.col("line")}
    )
    columns = [
        "n_lines",
        "interval",
        "counts_alone",
        "position",
        "n_left",
        "key",
        "line",
        "last_line",
    ]
    return materialize_as_parquet(runs.select(columns)).unionByName(
        single_lines.select(columns)
    )


def _find_later_copies(
    symbols: DataFrame, min_lines: int, min_copies: int
) -> DataFrame:
    """Return the duplicates that qualify for removal, each with its interval's first occurrence as `original`."""
    intervals = _assign_lcp_intervals(symbols, min_lines)
    interval_key = ["n_lines", "interval"]
    originals = (
        intervals.groupBy(*interval_key, "counts_alone")
        .agg(
            F.min(F.struct("position", "key.doc_id", "line")).alias("original"),
            F.count("*").alias("n_copies"),
        )
        .where(
            F.col("n_copies") >= F.when(F.col("counts_alone"), 2).otherwise(min_copies)
        )
        .drop("counts_alone", "n_copies")
    )
    occurrences = lookup_join(
        intervals, originals, interval_key, spread_by=["position"]
    )
    return occurrences.where(F.col("position") > F.col("original.position"))


def _merge_into_maximal_runs(duplicates: DataFrame) -> DataFrame:
    preceding_rows = sequence_window().rowsBetween(Window.unboundedPreceding, -1)
    continues_run = F.col("position") <= F.max(
        F.col("position") + F.col("n_lines")
    ).over(preceding_rows)
    earliest_then_longest = F.struct("position", -F.col("n_lines"))
    return (
        duplicates.withColumn(
            "run", F.when(continues_run, None).otherwise(F.col("position"))
        )
        .withColumn("run", F.max("run").over(sequence_window()))
        .groupBy("key", "run")
        .agg(
            F.min("line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.min_by("original.doc_id", earliest_then_longest).alias("source_doc_id"),
            F.min_by("original.line", earliest_then_longest).alias("source_line"),
        )
    )


def _remove_line_ranges(text: Column, runs: Column) -> Column:
    """Return `text` without the line ranges in `runs`, which must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)),
            F.transform(runs["last_line"], lambda last_line: last_line + 1),
        )
        ends = F.concat(runs["first_line"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the split text to a lambda argument so that it is evaluated once rather than once per run.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), get_remaining_lines)[0], "\n"
    )
