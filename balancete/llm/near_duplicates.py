"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Documents with identical shingle sets are collapsed to one representative.
2. Representatives whose registers match across a full band share a bucket.
3. Each bucket member is paired only with the bucket's most central member. A candidate pair becomes an edge
   if it passes the sketch prefilter and an exact Jaccard check on the full sets.
4. Bucket members that are still disconnected may match each other. Their candidate pairs come from prefix
   filtering, which has no false negatives, and are verified the same way.

This avoids all-pairs comparison, even for a million near duplicates or a million pages sharing one passage.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.distributed.graphs import find_connected_components
from balancete.distributed.joins import (
    Lookup,
    lookup_join,
    materialize_lookup,
    salted_join,
)
from balancete.distributed.ranking import get_first_per_group
from balancete.distributed.scratch import materialize_as_parquet
from balancete.llm import set_sketch
from balancete.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    flatten_to_bytes,
    hash_ngrams,
    hash_tokens,
    map_texts,
    iter_batch_slices,
    encode_utf8,
)
from balancete.llm.frames import join_results

# Pairs above this ratio (in nats) are rejected without an exact check. A true match exceeds it once in 10**7.
_MAX_LOG_LIKELIHOOD_RATIO = 14.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings.

    A pair exactly at the threshold shares no band with probability `(1 - threshold ** band_registers) ** n_bands`.
    This false negative rate is one in two million by default, and drops quickly for more similar pairs.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_bands: int = 48
    band_registers: int = 6


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` per row.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its distinct shingles;
    a text shorter than the shingle size forms a single shingle. Texts are never truncated. A null or blank text
    has an empty set and no matches. Rows that share an id are treated as one document with the union of their
    matches. A row with a null id has no component and is kept. Empty input produces no rows.
    """
    sketches, components = _cluster_documents(docs, similarity)
    labelled = lookup_join(
        sketches, components, ["doc_id"], "left", spread_by=["digest"]
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with their original columns.

    Rows with the same id and text are deduplicated deterministically. All rows with a null id are kept.
    """
    sketches, components = _cluster_documents(docs, similarity)
    join_key = F.col("doc_id").cast("long")
    retained_docs = join_results(
        docs, join_key, components.select(join_key.alias("key")), "anti"
    )
    duplicate_ids = materialize_lookup(
        sketches.groupBy(join_key.alias("key"))
        .count()
        .where("count > 1")
        .select("key")
        .dropna()
    )
    if not duplicate_ids.n_rows:
        return retained_docs
    duplicate_rows = join_results(
        retained_docs, join_key, duplicate_ids, "semi"
    ).select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = get_first_per_group(
        duplicate_rows, ["doc_id", "text"], [F.xxhash64(F.to_json("row"))]
    ).select("row.*")
    return join_results(retained_docs, join_key, duplicate_ids, "anti").union(
        deduplicated
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and the `component` of each `doc_id` that is not the lowest in its component."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = map_texts(
        partial(_sketch_texts, similarity=similarity),
        "text",
        "struct<n_shingles:long,digest:binary,registers:binary>",
    )
    sketches = materialize_as_parquet(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_copies")
    )
    with_representative = lookup_join(
        valid_sketches,
        digest_groups.where("n_copies > 1"),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    is_duplicate = F.coalesce(F.col("leader") != F.col("doc_id"), F.lit(False))
    exact_edges = with_representative.where(is_duplicate).select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b")
    )

    bucket_members = _find_shared_buckets(
        with_representative.where(~is_duplicate), similarity
    )
    candidate_ids = materialize_lookup(bucket_members.select("doc_id").distinct())
    verifier = _CandidateVerifier(
        similarity,
        materialize_lookup(
            _filter_by_doc_ids(
                sketches.select(
                    "doc_id", F.struct("n_shingles", "registers").alias("sketch")
                ),
                candidate_ids,
            )
        ),
        materialize_as_parquet(_filter_by_doc_ids(texts, candidate_ids)),
    )
    star_pairs = bucket_members.where(F.col("doc_id") != F.col("centre"))
    verified_edges = verifier.confirm(
        star_pairs.select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    )
    components = _build_component_lookup(exact_edges.unionByName(verified_edges))

    unresolved_docs = _find_unresolved_docs(_add_component(star_pairs, components))
    if unresolved_docs.n_rows:
        verifier = replace(
            verifier, texts=_filter_by_doc_ids(verifier.texts, unresolved_docs)
        )
        extra_edges = verifier.confirm(
            _find_prefix_filter_pairs(verifier, unresolved_docs)
        )
        if not extra_edges.isEmpty():
            components = _merge_components(components, extra_edges)
    return sketches, components.rows


def _build_shingle_sets(texts: list[bytes], similarity: SimilarityConfig) -> Ragged:
    word_hashes = hash_tokens(flatten_to_bytes(texts, WHITESPACE_SPLIT_TABLE))
    return hash_ngrams(
        word_hashes, similarity.shingle_words, keep_short=True
    ).distinct()


def _sketch_texts(
    texts: list[bytes], similarity: SimilarityConfig
) -> list[tuple[int, bytes, bytes]]:
    shingle_sets = _build_shingle_sets(texts, similarity)
    sketches = set_sketch.build_sketches(
        shingle_sets, similarity.n_bands * similarity.band_registers
    )
    return [
        (len(shingles), blake2b(shingles, digest_size=16).digest(), registers.tobytes())
        for shingles, registers in zip(shingle_sets.runs(), sketches)
    ]


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`bucket`, `doc_id`, `centre`) for LSH buckets with more than one member.

    The centre is the member with the most bucket collisions across all bands. Among edited copies of a text,
    this is the least edited one, which matches the most others and is the centre of most of their buckets.
    """
    band_bytes = similarity.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = sketches.select(
        "doc_id",
        "registers",
        F.explode(F.lit(list(range(similarity.n_bands)))).alias("band"),
    )
    bucket_entries = bands.select(bucket.alias("bucket"), "doc_id")
    collision_counts = (
        bucket_entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("n_mates"))
        .where("n_mates > 0")
    )
    bucket_members = materialize_as_parquet(
        lookup_join(
            bucket_entries, collision_counts, ["bucket"], spread_by=["doc_id"]
        ).withColumn("n_mates", F.sum("n_mates").over(Window.partitionBy("doc_id")))
    )
    centres = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("n_mates", "doc_id"))["doc_id"].alias("centre")
    )
    return lookup_join(
        bucket_members.drop("n_mates"), centres, ["bucket"], spread_by=["doc_id"]
    )


def _filter_by_doc_ids(df: DataFrame, doc_ids: Lookup) -> DataFrame:
    return lookup_join(df, doc_ids, ["doc_id"], "semi", spread_by=df.columns)


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs. Holds sketches and texts only for documents in shared buckets; no others are paired."""

    similarity: SimilarityConfig
    sketches: Lookup
    texts: DataFrame

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct matching pairs (`a`, `b`). Texts are joined only to pairs that pass the sketch prefilter."""
        similarity = self.similarity

        @F.arrow_udf("boolean")
        def passes_prefilter(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                _compute_log_likelihood_ratio(left, right, similarity)
                <= _MAX_LOG_LIKELIHOOD_RATIO
            )

        @F.arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            text_pairs = (
                pair
                for batch in iter_batch_slices(left)
                for pair in zip(encode_utf8(left[batch]), encode_utf8(right[batch]))
            )
            return pa.array(
                [_meets_jaccard_threshold(*pair, similarity) for pair in text_pairs],
                pa.bool_(),
            )

        pairs = materialize_as_parquet(pairs.distinct())
        with_sketches = pairs
        for side, other_side in "ab", "ba":
            sketches = self.sketches.renamed(side, f"sketch_{side}")
            with_sketches = lookup_join(
                with_sketches, sketches, [side], spread_by=[other_side], keys_like=pairs
            )
        with_texts = pairs = materialize_as_parquet(
            with_sketches.where(passes_prefilter("sketch_a", "sketch_b")).select(
                "a", "b"
            )
        )
        for side, other_side in "ba", "ab":
            texts = self.texts.toDF(side, f"text_{side}")
            with_texts = salted_join(
                with_texts, texts, [side], spread_by=[other_side], keys_like=pairs
            )
        return materialize_as_parquet(
            with_texts.where(is_similar("text_a", "text_b")).select("a", "b")
        )


def _compute_log_likelihood_ratio(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> np.ndarray:
    shape = len(left), similarity.n_bands * similarity.band_registers
    buffers = (b"".join(side.field("registers").to_pylist()) for side in (left, right))
    registers = (
        np.frombuffer(buffer, set_sketch.REGISTER_DTYPE).reshape(shape)
        for buffer in buffers
    )
    set_sizes = (side.field("n_shingles").to_numpy() for side in (left, right))
    return set_sketch.estimate_jaccard(
        *registers, *set_sizes, float(similarity.threshold)
    )[1]


def _meets_jaccard_threshold(
    left: bytes, right: bytes, similarity: SimilarityConfig
) -> bool:
    """Check the exact Jaccard similarity against the threshold, comparing words rather than hashes."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    left_shingles = build_shingles(left)
    right_shingles = build_shingles(right)
    n_shared = len(left_shingles & right_shingles)
    return n_shared > 0 and n_shared >= similarity.threshold * (
        len(left_shingles) + len(right_shingles) - n_shared
    )


def _build_component_lookup(edges: DataFrame) -> Lookup:
    """Return (`doc_id`, `component`) for connected documents, omitting each component's lowest id, which is its label."""
    components = materialize_as_parquet(
        find_connected_components(
            edges.select(F.col("a").alias("anchor"), F.col("b").alias("node"))
        )
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("lowest"))
    labelled = lookup_join(
        components, min_ids, ["component"], spread_by=["node"]
    ).where(F.col("node") != F.col("lowest"))
    return materialize_lookup(
        labelled.select(
            F.col("node").alias("doc_id"), F.col("lowest").alias("component")
        )
    )


def _add_component(df: DataFrame, components: Lookup) -> DataFrame:
    """Add the `component` of each row's `doc_id`."""
    joined = lookup_join(df, components, ["doc_id"], "left", spread_by=df.columns)
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _merge_components(components: Lookup, edges: DataFrame) -> Lookup:
    """Merge components connected by new edges. Only the contracted graph of components is searched."""
    for side, other_side in "ab", "ba":
        edges = _add_component(
            edges.withColumnRenamed(side, "doc_id"), components
        ).select(F.col("component").alias(side), other_side)
    merged = _build_component_lookup(edges)
    relabelled = _add_component(
        components.rows.toDF("member", "doc_id"), merged
    ).select("member", "component")
    return materialize_lookup(merged.rows.union(relabelled))


def _find_unresolved_docs(bucket_members: DataFrame) -> Lookup:
    """Return (`doc_id`, `component`) for members of buckets that still span multiple components."""
    mixed_buckets = (
        bucket_members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved_members = lookup_join(
        bucket_members, mixed_buckets, ["bucket"], spread_by=["doc_id"]
    )
    return materialize_lookup(
        unresolved_members.select("doc_id", "component").distinct()
    )


def _find_prefix_filter_pairs(
    verifier: _CandidateVerifier, unresolved_docs: Lookup
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) of unresolved documents in different components, with no false negatives.

    Shingles are ordered by ascending document frequency. Two documents can overlap only from their first shared
    shingle onwards, so each shingle's position bounds the size of any document that could still match. Most
    positions allow no match: a passage shared by many documents sorts last and generates no pairs on its own.
    """
    similarity = verifier.similarity
    shingle_set = map_texts(
        lambda texts: _build_shingle_sets(texts, similarity).to_arrow(),
        "text",
        "array<long>",
    )
    texts = lookup_join(verifier.texts, unresolved_docs, ["doc_id"], spread_by=["text"])
    shingle_sets = materialize_as_parquet(
        texts.select("doc_id", "component", shingle_set.alias("shingles"))
    )
    shingles = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("n_docs"),
            (F.min("component") != F.max("component")).alias("spans"),
        )
        .where("spans")
        .drop("spans")
    )

    numerator, denominator = similarity.threshold.as_integer_ratio()
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("n_docs"), "shingle")
    )
    prefixes = materialize_as_parquet(
        lookup_join(
            shingles, cross_component_shingles, ["shingle"], spread_by=["doc_id"]
        )
        .withColumn(
            "largest_partner",
            F.floor(suffix_length.cast("long") * (numerator + denominator) / numerator)
            - F.col("size"),
        )
        .where(
            F.col("largest_partner") * denominator
            >= F.col("size").cast("long") * numerator
        )
        .drop("n_docs")
    )

    # Documents in a shingle's largest component need not be compared with each other, so only the rest probe for matches.
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("n_docs"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n_docs", "component"))["component"].alias("main"),
            F.min("size").alias("smallest"),
        )
    )
    probes = (
        lookup_join(prefixes, shingle_stats, ["shingle"], spread_by=["doc_id"])
        .where(
            (F.col("component") != F.col("main"))
            & (F.col("largest_partner") >= F.col("smallest"))
        )
        .select(
            "shingle",
            F.struct("doc_id", "component", "size", "largest_partner").alias("seeker"),
        )
    )
    return (
        lookup_join(prefixes, probes, ["shingle"], spread_by=["doc_id"])
        .where(F.col("component") != F.col("seeker.component"))
        .where(
            (F.col("size") <= F.col("seeker.largest_partner"))
            & (F.col("seeker.size") <= F.col("largest_partner"))
        )
        .select(
            F.least("doc_id", "seeker.doc_id").alias("a"),
            F.greatest("doc_id", "seeker.doc_id").alias("b"),
        )
    )
