"""Detection of benchmark items in training documents, including edited or partly paraphrased copies.

The benchmark's word n-grams are used as seeds. A single scan of the corpus extracts the passages around seed
hits, which are then joined to the items that share those seeds. Each candidate pair is scored with a word-level
Smith-Waterman alignment, unless a cheap upper bound rules out a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import Lookup, lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize_as_parquet
from balancete.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    SPACE,
    Ragged,
    flatten_to_bytes,
    hash_ngrams,
    hash_tokens,
    map_texts,
    sizes_to_offsets,
)
from balancete.llm.frames import join_results

MATCH, MISMATCH, GAP = 2, -1, -1

# An alignment with a positive score after gap penalties spans fewer than this many document words per item word.
_MAX_SPAN_PER_WORD = 1 + MATCH // -GAP


@dataclass(frozen=True)
class MatchingConfig:
    """Match thresholds and search parameters for contamination detection.

    Thresholds are in matching words (alignment score divided by `MATCH`). A match must reach `share` of the item's
    length and at least `min_words` (or the full length of a shorter item). The threshold is capped at `sure_words`.

    Every item n-gram of length `seed_words` is a seed, regardless of corpus frequency, because frequency cannot
    distinguish a common phrase from a fragment of a widely duplicated, edited copy. A copy with `min_seeds` intact
    seeds (or all of them, for an item with fewer) is therefore found regardless of the rest of the corpus.

    Seeds are sent to tasks as Bloom filters of `filter_bytes` bytes, which must be a power of two. An undersized
    filter slows the job down but never causes missed matches.
    """

    share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    min_seeds: int = 2
    filter_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return the best match for each (`doc_id`, `item_id`) pair where the document contains the benchmark item.

    `score` is the alignment score and `similarity` is its ratio to the score of an exact copy. `first_word` and
    `last_word` are the zero-based word positions of the match in the document. Ties go to the earliest match.

    Matching ignores case and punctuation, and texts are never truncated. Null texts and items shorter than a
    seed never match. Rows that share an ID count as one document or item. Empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = _prepare_benchmark_items(benchmark, config)
    seeds = materialize_lookup(_build_seed_index(items, config))
    alignments = _align_candidates(
        _find_candidate_passages(texts, items, seeds, config), items, seeds, config
    )

    match_struct = F.struct(
        "score",
        (F.col("score") / (MATCH * F.col("n_words"))).alias("similarity"),
        *(
            (F.col("start") + F.col(name)).alias(name)
            for name in ("first_word", "last_word")
        ),
    )
    return (
        alignments.where(F.col("score") >= F.col("min_score"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min_by(
                match_struct, F.struct(-F.col("score"), "start", "first_word")
            ).alias("copy")
        )
        .select("doc_id", "item_id", "copy.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` and the `find_leaks` columns of the most similar item (null if none matches).

    Ties go to the lowest `item_id`. Rows with a null `doc_id` are never flagged.
    """
    match_struct = F.struct("item_id", "score", "similarity", "first_word", "last_word")
    leaks_per_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(match_struct, F.struct(-F.col("similarity"), "item_id")).alias(
                "best"
            ),
        )
        .select("key", F.lit(True).alias("contaminated"), "n_items", "best.*")
    )
    defaults = {
        "contaminated": F.coalesce("contaminated", F.lit(False)),
        "n_items": F.coalesce("n_items", F.lit(0)),
    }
    return join_results(docs, F.col("doc_id").cast("long"), leaks_per_doc).withColumns(
        defaults
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving the input columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select(
        F.col("doc_id").alias("key")
    )
    return join_results(docs, F.col("doc_id").cast("long"), contaminated_ids, "anti")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its first and last positions in the passage."""
    score, item_end, passage_end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end - 1


def compute_score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score if item words could match in any order."""
    prefix_sums = sizes_to_offsets(
        np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and its earliest exclusive end positions in the item and the passage.

    Only one row of the score matrix is kept in memory. Gaps within a row are computed with a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def _align_passage(item: str, passage: str, min_score: str) -> Column:
    """Run `smith_waterman` on each row, returning null where `compute_score_upper_bound` is below `min_score`."""

    def align_pair(
        item: np.ndarray, passage: np.ndarray, min_score: float
    ) -> tuple[int, int, int] | None:
        return (
            smith_waterman(item, passage)
            if compute_score_upper_bound(item, passage) >= min_score
            else None
        )

    @F.arrow_udf("struct<score:long,first_word:long,last_word:long>")
    def align(items: pa.Array, passages: pa.Array, min_scores: pa.Array) -> pa.Array:
        alignments = [
            align_pair(item.values.to_numpy(), words.values.to_numpy(), threshold)
            for item, words, threshold in zip(items, passages, min_scores.to_pylist())
        ]
        return pa.array(
            alignments,
            pa.struct(dict.fromkeys(["score", "first_word", "last_word"], pa.int64())),
        )

    return align(item, passage, min_score)


@dataclass(frozen=True)
class _BloomFilter:
    """A fixed-size blocked Bloom filter, which allows false positives. Each hash sets three bits of one 64-bit word."""

    words: np.ndarray
    SHIFTS = (40, 46, 52)

    @classmethod
    def of(cls, seeds: DataFrame, n_bytes: int) -> "_BloomFilter":
        words = np.zeros(n_bytes // 8, np.int64)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in cls.SHIFTS
            )
        )
        nonzero_words = (
            seeds.groupBy(F.col("seed").bitwiseAND(len(words) - 1))
            .agg(F.bit_or(bitmask))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in self.SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _hash_words(texts: list[bytes]) -> Ragged:
    """Hash the lowercased words, splitting on non-alphanumeric ASCII, U+0080 to U+00BF and U+2000 to U+203F."""
    lowercased = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in texts
    ]
    codes, offsets = flatten_to_bytes(lowercased, PUNCTUATION_SPLIT_TABLE)
    codes = codes.copy()
    two_byte_starts = np.flatnonzero(codes == 0xC2)
    three_byte_starts = np.flatnonzero(codes == 0xE2)
    codes[np.add.outer(two_byte_starts, range(2))] = SPACE
    codes[
        np.add.outer(three_byte_starts[codes[three_byte_starts + 1] == 0x80], range(3))
    ] = SPACE
    return hash_tokens(Ragged(codes, offsets))


def _tokenize_items(texts: list[bytes], n: int) -> pa.StructArray:
    words = _hash_words(texts)
    return pa.StructArray.from_arrays(
        [words.to_arrow(), hash_ngrams(words, n).to_arrow()], ["item", "grams"]
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchingConfig) -> DataFrame:
    """Deduplicate items and add `item_key`, `item` (word hashes) and `grams`. Items with no n-grams are dropped."""
    tokenize = partial(_tokenize_items, n=config.seed_words)
    hashed = map_texts(tokenize, "text", "struct<item:array<long>,grams:array<long>>")
    return materialize_as_parquet(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            F.xxhash64("item_id", "text").alias("item_key"),
            hashed.alias("hashed"),
        )
        .select("item_id", "item_key", "hashed.*")
    ).where(F.size("grams") > 0)


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, seeds: Lookup, config: MatchingConfig
) -> DataFrame:
    """Return the document spans that could contain an alignment through a seed, keyed by `passage`."""
    max_item_words = items.agg(F.max(F.size("item"))).first()[0] or 0
    short_item_seeds = seeds.rows.where(F.col("seeds_needed") < config.min_seeds)
    extract = partial(
        _extract_passages,
        seeds=_BloomFilter.of(seeds.rows, config.filter_bytes),
        scarce=_BloomFilter.of(short_item_seeds, config.filter_bytes),
        n=config.seed_words,
        reach=_MAX_SPAN_PER_WORD * max_item_words,
        min_seeds=config.min_seeds,
    )
    passages = map_texts(
        extract,
        "text",
        "array<struct<start:long,words:array<long>,seed:array<long>,place:array<long>>>",
    )
    return materialize_as_parquet(
        texts.select("doc_id", F.inline(passages)).withColumn(
            "passage", F.xxhash64("doc_id", "words")
        )
    )


def _align_candidates(
    passages: DataFrame, items: DataFrame, seeds: Lookup, config: MatchingConfig
) -> DataFrame:
    """Return the best alignment and the `min_score` threshold for each passage-item pair that shares enough seeds.

    Each item is aligned only to a window around its own seeds, so this scales to documents containing a whole benchmark.
    """
    hits = passages.select("passage", F.inline(F.arrays_zip("seed", "place")))
    candidates = (
        lookup_join(hits, seeds, ["seed"], spread_by=["passage"])
        .groupBy("passage", "item_key")
        .agg(
            (F.count("*") >= F.min("seeds_needed")).alias("has_enough"),
            F.min("place").alias("first_seed"),
            F.max("place").alias("last_seed"),
        )
        .where("has_enough")
    )
    reach = _MAX_SPAN_PER_WORD * F.size("item")
    window_start = F.greatest(F.col("first_seed") - reach, F.lit(0))
    window_words = F.slice(
        "words", window_start + 1, F.col("last_seed") + reach - window_start
    )
    required_words = F.greatest(F.size("item") * config.share, F.lit(config.min_words))
    return materialize_as_parquet(
        lookup_join(
            candidates, items.drop("grams"), ["item_key"], spread_by=["passage"]
        )
        .join(passages, "passage")
        .select(
            "doc_id",
            "item_id",
            "item",
            (F.col("start") + window_start).alias("start"),
            window_words.alias("words"),
        )
        .withColumn(
            "min_score",
            MATCH * F.least(required_words, F.size("item"), F.lit(config.sure_words)),
        )
        .withColumn("best", _align_passage("item", "words", "min_score"))
        .select(
            "doc_id",
            "item_id",
            "start",
            F.size("item").alias("n_words"),
            "min_score",
            "best.*",
        )
    )


def _build_seed_index(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build an inverted index with one (`seed`, `item_key`, `seeds_needed`) row per distinct n-gram of each item."""
    seeds_needed = F.least(F.size("grams"), F.lit(config.min_seeds))
    return items.select(
        F.explode(F.array_distinct("grams")).alias("seed"),
        "item_key",
        seeds_needed.alias("seeds_needed"),
    )


def _extract_passages(
    texts: list[bytes],
    seeds: _BloomFilter,
    scarce: _BloomFilter,
    n: int,
    reach: int,
    min_seeds: int,
) -> list[list[tuple]]:
    """Extract each text's spans within `reach` words of a seed, as (start, words, seeds, seed positions) tuples.

    A span needs `min_seeds` hits, or one hit in `scarce`, which holds the seeds of items with fewer than `min_seeds`.
    """
    words = _hash_words(texts)
    ngrams = hash_ngrams(words, n)
    hit_indices = seeds.places_in(ngrams.values)
    hits = Ragged(hit_indices, np.searchsorted(hit_indices, ngrams.offsets))

    def iter_passages(
        doc_words: np.ndarray, doc_hits: np.ndarray, ngram_offset: int
    ) -> Iterator[tuple]:
        for cluster in np.split(
            doc_hits, np.flatnonzero(np.diff(doc_hits) > reach) + 1
        ):
            if len(cluster) >= min_seeds or len(
                scarce.places_in(ngrams.values[cluster])
            ):
                positions = cluster - ngram_offset
                start = max(positions[0] - reach, 0)
                end = positions[-1] + reach
                yield start, doc_words[start:end].view(np.int64), ngrams.values[
                    cluster
                ].view(np.int64), positions - start

    return [
        list(iter_passages(doc_words, doc_hits, ngram_offset)) if len(doc_hits) else []
        for doc_words, doc_hits, ngram_offset in zip(
            words.runs(), hits.runs(), ngrams.offsets
        )
    ]
