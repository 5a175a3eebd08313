"""Mix sources to target weights in fixed-length blocks of words, using only built-in Spark functions.

1. Each source's documents are concatenated and split into blocks.
2. Each output slot samples a source in proportion to the targets. Draws are taken without replacement from
   one shuffled pool, so each shard's counts are multinomial, conditional on all targets being met.
3. A source's draws are numbered across shards. Each epoch maps these indices to blocks through its own
   pseudorandom permutation, so no block repeats until all have been used.
4. Slots and blocks are joined by index.

All randomness comes from hashes, so the same input and seed produce the same mix, even after task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join, materialize_lookup
from balancete.distributed.ranking import add_running_sums
from balancete.distributed.scratch import materialize, materialize_as_parquet
from balancete.distributed.sizing import get_shuffle_partitions
from balancete.functions.evaluation import pushdown_barrier
from balancete.llm.frames import unpack_struct

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SHUFFLE_ROUNDS = 24
_TICKETS_PER_BUNDLE = 4096


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mix.

    The mix contains `volume` times the corpus word count. Each source is capped at `max_epochs` times its own
    word count; any shortfall is redistributed among the other sources by weight.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 512
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mix plan that stores positions only; `apply_mix_plan` joins in the text.

    `documents` has one row per `document` (a struct key) with `doc_id`, `source`, `size`, `source_size` and
    `target`. `pieces` describes the contents of each `slot` of each `shard`: `n_words` of a `document`,
    starting at its `first_word`, placed at `offset` in the block, for the given `epoch` of the source.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with `taken`, the number of its words in the mix, including repeats."""
        words_taken = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.documents.join(words_taken, "document", "left")
            .fillna(0, ["taken"])
            .drop("document")
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    ranked = add_running_sums(
        docs.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        place=F.lit(1),
    )
    weight_index = ((F.col("running_place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` by `source`, using the per-source `weight` in `weights`.

    Words are split on ASCII whitespace. Each source contributes its target rounded to a whole word, so the last
    block of an epoch or of the source may be partial. Documents of any length are supported and can span blocks.

    Null is a valid source. Sources without a positive weight contribute nothing, and multiple weights for a
    source are summed. Null and blank texts have size 0 and are never sampled. Rows are deduplicated on id,
    source and text, and null is a valid id. Empty input produces an empty mix.
    """
    size = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")
    doc_sizes = materialize_as_parquet(
        docs.select(
            _document_key().alias("document"), "source", size.alias("size")
        ).distinct()
    )
    sources = materialize_lookup(
        _allocate_source_draws(
            _compute_source_targets(doc_sizes, weights, config), config
        )
    )

    packed_docs = add_running_sums(
        doc_sizes.where("size > 0"), ["source"], ["document"], size=F.col("size")
    )
    blocks = _explode_blocks(
        packed_docs.withColumn("stream", _source_join_key()), config.block_words
    )
    n_words = F.least("n_words", F.col("room") - F.col("offset"))
    pieces = (
        _assign_slots(_count_slots_per_shard(sources, config), sources, config)
        .join(blocks, ["stream", "block"])
        .select(
            "shard",
            "slot",
            "offset",
            "epoch",
            "document",
            "first_word",
            n_words.alias("n_words"),
        )
        .where("n_words > 0")
    )
    documents = lookup_join(
        doc_sizes.withColumn("stream", _source_join_key()),
        sources,
        ["stream"],
        spread_by=["document"],
    )
    return MixPlan(
        documents.select(
            "document", "document.doc_id", "source", "size", "source_size", "target"
        ),
        pieces,
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of `docs` selected by `plan`, once per epoch that uses them, with their original columns.

    Fully sampled documents keep their text. For partially sampled ones, the selected spans are joined with newlines.
    """
    document_window = Window.partitionBy("document", "epoch").orderBy("first_word")
    words_skipped = (
        F.col("first_word") + F.col("n_words") - F.sum("n_words").over(document_window)
    )
    doc_spans = (
        plan.pieces.withColumn("stretch", words_skipped)
        .groupBy("document", "epoch", "stretch")
        .agg(
            F.min("first_word").cast("int").alias("first_word"),
            F.sum("n_words").cast("int").alias("n_words"),
        )
        .groupBy("document", "epoch")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "stretches"
            )
        )
        .join(plan.documents.select("document", "size"), "document")
    )
    keyed_docs = docs.select(
        _document_key().alias("document"), F.struct("*").alias("row")
    )
    is_full_doc = F.col("stretches")[0]["n_words"] == F.col("size")
    words = F.when(
        ~is_full_doc,
        F.regexp_extract_all(
            "row.text", F.lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
        ),
    )

    def extract_span(span: Column) -> Column:
        span_text = F.array_join(
            F.slice("words", span["first_word"] + 1, span["n_words"]), ""
        )
        return F.rtrim(span_text, F.lit(" \t\n\v\f\r"))

    text = F.when(is_full_doc, F.col("row.text")).otherwise(
        F.array_join(F.transform("stretches", extract_span), "\n")
    )
    sampled_docs = (
        keyed_docs.repartition("document")
        .dropDuplicates(["document"])
        .join(doc_spans, "document")
    )
    return unpack_struct(
        sampled_docs.select("*", pushdown_barrier(words=words)).withColumn(
            "text", text
        ),
        "row",
        ["text"],
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` to its position in the permutation of 0 to `size` - 1 determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), size) - position, size)
        return F.when(
            F.xxhash64(key, round_index, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id",
        F.xxhash64(_source_join_key(), "text", F.isnull("text")).alias("digest"),
    )


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return (`stream`, `source_size`, `target`), where the target is the weight times a shared scale, up to the cap.

    Sources reach their caps in order of size-to-weight ratio. Assuming that exactly the sources before a given
    one are capped yields a lower bound on the scale. The bound is tight for some source, so the scale is the maximum.
    """
    positive_weights = (
        weights.where("weight > 0")
        .groupBy(_source_join_key().alias("stream"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        doc_sizes.groupBy(_source_join_key().alias("stream"))
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "stream", "left")
    )
    budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight").cast("double")
    cumulative = add_running_sums(
        sources.where("weight > 0"),
        [],
        [F.desc(cap / weight), "stream"],
        cap=cap,
        weight=weight,
    )
    remaining_budget = budget - F.col("group_cap") + F.col("running_cap")
    scale = cumulative.agg(F.max(remaining_budget / F.col("running_weight"))).first()[0]
    target = F.least(cap, (scale or 0.0) * F.coalesce(weight, F.lit(0.0)))
    return sources.select("stream", "source_size", target.alias("target"))


def _allocate_source_draws(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's word and block counts, and its range of indices (`tickets`) in the sampling pool."""

    def count_blocks(n_words: Column) -> Column:
        return _integer_divide(n_words + config.block_words - 1, config.block_words)

    target_words = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    with_counts = targets.withColumns(
        {
            "wanted": target_words,
            "n_blocks": count_blocks(size),
            "n_draws": _integer_divide(target_words, size) * count_blocks(size)
            + count_blocks(target_words % size),
        }
    )
    return add_running_sums(with_counts, [], ["stream"], tickets=F.col("n_draws"))


def _explode_blocks(packed_docs: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps."""
    doc_start = F.col("running_size") - F.col("size")
    doc_end = F.col("running_size")
    block_start = F.col("block") * block_words
    overlap_start = F.greatest(doc_start, block_start)
    block_indices = F.sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    return packed_docs.withColumn("block", F.explode(block_indices)).select(
        "stream",
        "block",
        "document",
        (overlap_start - block_start).alias("offset"),
        (overlap_start - doc_start).alias("first_word"),
        (F.least(doc_end, block_start + block_words) - overlap_start).alias("n_words"),
    )


def _count_slots_per_shard(sources: Lookup, config: MixConfig) -> DataFrame:
    """Return (`stream`, `shard`, `n_slots`): the number of slots assigned to each source in each shard."""
    last_index = F.col("running_tickets") - 1
    batch_starts = F.sequence(
        last_index + 1 - F.col("n_draws"), last_index, F.lit(_TICKETS_PER_BUNDLE)
    )
    shuffled_index = permute_index(
        F.col("ticket"), F.col("group_tickets"), F.lit(config.seed)
    )
    return materialize_as_parquet(
        sources.rows.where("n_draws > 0")
        .withColumn("bundle", F.explode(batch_starts))
        .repartition(get_shuffle_partitions(sources.rows.sparkSession), "bundle")
        .withColumn(
            "ticket",
            F.explode(
                F.sequence(
                    "bundle",
                    F.least(F.col("bundle") + _TICKETS_PER_BUNDLE - 1, last_index),
                )
            ),
        )
        .groupBy(
            "stream",
            _integer_divide(shuffled_index, config.blocks_per_shard).alias("shard"),
        )
        .agg(F.count("*").alias("n_slots"))
    )


def _assign_slots(
    slot_counts: DataFrame, sources: Lookup, config: MixConfig
) -> DataFrame:
    """Return each `shard` and `slot` with its `stream`, `epoch`, `block` and remaining word budget (`room`)."""
    cumulative_counts = add_running_sums(
        slot_counts, ["stream"], ["shard"], slots=F.col("n_slots")
    )
    draw_indices = F.sequence(
        F.col("running_slots") - F.col("n_slots"), F.col("running_slots") - 1
    )
    # Keep a source's partial final block last in every epoch, so the word count before each draw is known.
    index_in_epoch = F.col("turn")
    n_full_blocks = F.col("n_full")
    block = F.when(
        index_in_epoch < n_full_blocks,
        permute_index(index_in_epoch, n_full_blocks, F.col("key")),
    ).otherwise(index_in_epoch)
    remaining_words = (
        F.col("wanted")
        - F.col("epoch") * F.col("source_size")
        - index_in_epoch * config.block_words
    )
    interleave_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "turn"), "stream", "draw"
    )
    return (
        lookup_join(cumulative_counts, sources, ["stream"], spread_by=["shard"])
        .withColumn("draw", F.explode(draw_indices))
        .withColumns(
            {
                "epoch": _integer_divide(F.col("draw"), F.col("n_blocks")),
                "turn": F.col("draw") % F.col("n_blocks"),
                "n_full": _integer_divide(F.col("source_size"), config.block_words),
            }
        )
        .withColumn("key", F.xxhash64(F.lit(config.seed), "stream", "epoch"))
        .withColumns(
            {
                "block": block,
                "room": remaining_words,
                "slot": F.row_number().over(interleave_window) - 1,
            }
        )
        .select("shard", "slot", "stream", "epoch", "block", "room")
    )
