"""Generalised suffix array and longest common prefix (LCP) array, computed with built-in Spark functions.

The input has one row per symbol: a positive `symbol`, a unique `position` that is consecutive within a
sequence, the `length` of that sequence, and `n_left`, the length of the suffix starting at that position.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from balancete.distributed.joins import lookup_join
from balancete.distributed.ranking import add_running_sums
from balancete.distributed.scratch import materialize_as_parquet

_END_SENTINEL_RANK = 0


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's `position`, its one-based sort rank (`place`), and the length of its longest common
    prefix with the previous suffix in sorted order (`lcp`). Suffixes do not cross sequence boundaries.
    """
    return _add_lcp(_sort_suffixes(symbols), symbols)


def sequence_window() -> WindowSpec:
    return Window.partitionBy(F.col("position") + F.col("n_left")).orderBy("position")


def _sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993). `ranks[k]` orders them by their first 2**k symbols.

    A sequence is finished once its ranks cover its full length, so later iterations process only the few long ones.
    Ranks do not need to be dense, which avoids a global count in each iteration.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    prev_symbol = F.lag("symbol").over(sequence_window())
    active_df = symbols.select(
        "position",
        "n_left",
        "length",
        prev_symbol.alias("before"),
        F.array("symbol").alias("ranks"),
    )
    finished_dfs, prefix_length = [], 1
    while prefix_length < max_length:
        head_rank = F.element_at("ranks", -1)
        rank_pairs = materialize_as_parquet(
            active_df.withColumns(
                {
                    "head": head_rank,
                    "tail": F.lead(head_rank, prefix_length, _END_SENTINEL_RANK).over(
                        sequence_window()
                    ),
                }
            )
        )
        finished_dfs.append(
            rank_pairs.where(F.col("length") <= prefix_length).drop("head", "tail")
        )
        rank_pairs = rank_pairs.where(F.col("length") > prefix_length)
        distinct_pairs = (
            rank_pairs.select("head", "tail")
            .distinct()
            .repartitionByRange("head", "tail")
        )
        rank_lookup = distinct_pairs.sortWithinPartitions("head", "tail").withColumn(
            "rank", F.monotonically_increasing_id() + 1
        )
        active_df = (
            lookup_join(
                rank_pairs, rank_lookup, ["head", "tail"], spread_by=["position"]
            )
            .withColumn("ranks", F.concat("ranks", F.array("rank")))
            .drop("head", "tail", "rank")
        )
        prefix_length *= 2
    suffixes = reduce(DataFrame.unionByName, finished_dfs, active_df).drop("length")
    ranked_df = add_running_sums(suffixes, [], ["ranks", "position"], place=F.lit(1))
    return materialize_as_parquet(
        ranked_df.select(*suffixes.columns, F.col("running_place").alias("place"))
    )


def _add_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the LCP of each suffix with its predecessor in sorted order.

    Symbols are compared only for irreducible values, where the two suffixes are preceded by different symbols.
    This takes O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009). Every other LCP is one
    less than the LCP at the previous position in the sequence.
    """
    predecessors = suffixes.select(
        (F.col("place") + 1).alias("place"), F.struct("*").alias("other")
    )
    n_equal_ranks = F.size(
        F.filter(
            F.zip_with("ranks", "other.ranks", lambda left, right: left == right),
            lambda is_equal: is_equal,
        )
    )
    min_suffix_length = F.least("n_left", "other.n_left")
    # The number of equal ranks bounds the LCP to within a factor of two.
    lcp_upper_bound = F.when(
        n_equal_ranks > 0, F.pow(2.0, n_equal_ranks).cast("long") - 1
    ).otherwise(0)
    is_reducible = F.coalesce(F.col("before") == F.col("other.before"), F.lit(False))
    pairs = materialize_as_parquet(
        suffixes.join(predecessors, "place", "left").select(
            "position",
            "place",
            "n_left",
            F.col("other.position").alias("other"),
            F.shiftright(lcp_upper_bound + 1, 1).alias("at_least"),
            F.when(~is_reducible, F.least(lcp_upper_bound, min_suffix_length)).alias(
                "at_most"
            ),
        )
    )

    def build_symbol_join(start_col: str, alias: str) -> tuple:
        lookup_df = symbols.select(
            F.col("position").alias(f"{alias}_at"), F.col("symbol").alias(alias)
        )
        return lookup_df, F.col(f"{alias}_at") == F.col(start_col) + F.col("step")

    mismatches = (
        pairs.where(F.col("at_least") < F.col("at_most"))
        .select(
            "position",
            "other",
            F.explode(F.sequence("at_least", F.col("at_most") - 1)).alias("step"),
        )
        .join(*build_symbol_join("position", "own"))
        .join(*build_symbol_join("other", "theirs"))
        .where(F.col("own") != F.col("theirs"))
        .groupBy("position")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.last(
        F.col("position") + F.coalesce("mismatch", "at_most"), ignorenulls=True
    ).over(sequence_window())
    return pairs.join(mismatches, "position", "left").select(
        "position", "place", (match_end - F.col("position")).alias("lcp")
    )
