"""Trigram similarity self-join that avoids comparing all pairs.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with multi-token signatures (Wang, Li
and Feng, 2012). With trigrams ordered from rare to common, two similar sets must share some of their
rarest ones. Suffixes shared by thousands of names sort last, so they rarely produce candidate pairs.

Prefix filtering has no false negatives, but the signature count grows rapidly with text length. Texts with more
than `LONG_SET_THRESHOLD` trigrams use a fixed number of MinHash bands instead, which miss one pair in 500 at a
similarity of 0.75 and fewer above that. Every candidate pair is verified against the full token sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.tasks import repartition_to_cores
from balancete.functions.text import trigrams

LONG_SET_THRESHOLD = 64
_N_BANDS = 32
_HASHES_PER_BAND = 6

# Sentinel that sorts after every trigram and pads sets too small to form a signature.
_PADDING = 1 << 62


def find_similar_texts(
    texts: DataFrame, threshold: Fraction, signature_size: int | None = None
) -> DataFrame:
    """Return (`text_a`, `text_b`, `similarity`) for normalized `text` values with Jaccard similarity >= `threshold`.

    Each unordered pair of distinct texts appears only once.
    """
    token_sets = materialize_lookup(_build_token_sets(texts))
    tokens_per_signature = signature_size or _choose_signature_size(token_sets.n_rows)
    repartitioned = repartition_to_cores(token_sets.rows, "id")
    # The larger set of a pair must share at least `threshold` of its tokens, and the smaller set a higher fraction.
    short_sets = repartitioned.where(F.size("tokens") <= LONG_SET_THRESHOLD)
    size = F.size("tokens")
    probe_signatures = _signatures(short_sets, threshold, tokens_per_signature).union(
        _build_minhash_bands(repartitioned.where(size > LONG_SET_THRESHOLD))
    )
    index_signatures = _signatures(
        short_sets, 2 * threshold / (1 + threshold), tokens_per_signature
    ).union(
        _build_minhash_bands(
            repartitioned.where(size > int(LONG_SET_THRESHOLD * threshold))
        )
    )
    probe_signatures = probe_signatures.toDF("signature", "id_a", "size_a", "bits_a")
    index_signatures = index_signatures.toDF("signature", "id_b", "size_b", "bits_b")

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    size_a, size_b = F.col("size_a"), F.col("size_b")
    # Each token flips one bit, so the Hamming distance is a lower bound on the number of unshared tokens.
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    pairs = (
        lookup_join(
            probe_signatures, index_signatures, ["signature"], spread_by=["id_a"]
        )
        .where(
            (size_a > size_b) | ((size_a == size_b) & (F.col("id_a") > F.col("id_b")))
        )
        .where(
            meets_threshold(size_b, size_a)
            & meets_threshold(
                size_a + size_b - hamming_distance, size_a + size_b + hamming_distance
            )
        )
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs.withColumnRenamed(f"id_{side}", "id"),
            token_sets,
            ["id"],
            spread_by=["*"],
        )
        pairs = pairs.drop("id", "bits").withColumnsRenamed(
            {"text": f"text_{side}", "tokens": f"tokens_{side}"}
        )
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    return pairs.where(meets_threshold(intersection_size, union_size)).select(
        "text_a", "text_b", (intersection_size / union_size).alias("similarity")
    )


def _choose_signature_size(n_texts: int) -> int:
    """Choose the tokens per signature. Longer ones add rows per text but collide a few hundred times less often."""
    return 2 if n_texts <= 1_000_000 else 3


def _build_token_sets(texts: DataFrame) -> DataFrame:
    """Return each distinct text with its trigrams encoded as integers, rarest first, and a 64-bit sketch of them."""
    occurrences = (
        texts.select("text")
        .distinct()
        .select("text", F.explode(trigrams(F.col("text"))).alias("trigram"))
    )
    token = F.shiftleft("count", 24) + F.conv(F.hex("trigram"), 16, 10).cast("long")
    # Normalized text has a 37-character alphabet, so there are at most 50,653 trigrams, overall and per text.
    vocabulary = (
        occurrences.groupBy("trigram").count().select("trigram", token.alias("token"))
    )
    tokens_by_text = occurrences.join(F.broadcast(vocabulary), "trigram").groupBy(
        "text"
    )
    return tokens_by_text.agg(
        F.sort_array(F.collect_list("token")).alias("tokens"),
        F.bit_xor(F.expr("shiftleft(1L, pmod(hash(token), 64))")).alias("bits"),
    ).withColumn("id", F.monotonically_increasing_id())


def _signatures(
    token_sets: DataFrame, min_overlap_ratio: Fraction, signature_size: int
) -> DataFrame:
    """Hash every combination of `signature_size` tokens from each set's prefix.

    The prefix is long enough to contain the first `signature_size` tokens shared with any matching set.
    """
    size = F.size("tokens")
    min_overlap = F.ceil(
        size * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    ).cast("int")
    padded_tokens = F.concat(
        "tokens",
        F.lit([_PADDING + offset for offset in range(signature_size - 1)]).cast(
            "array<long>"
        ),
    )
    prefix = F.slice(padded_tokens, 1, size - min_overlap + signature_size)
    signatures = token_sets.select(
        F.lit(0).alias("signature"),
        "id",
        size.alias("size"),
        "bits",
        prefix.alias("rest"),
    )
    for _ in range(signature_size):
        signatures = signatures.select("*", F.posexplode("rest")).select(
            F.xxhash64("signature", "col").alias("signature"),
            "id",
            "size",
            "bits",
            F.slice("rest", F.col("pos") + 2, F.size("rest")).alias("rest"),
        )
    return signatures.drop("rest")


def _build_minhash_bands(token_sets: DataFrame) -> DataFrame:
    """Return one row per set and MinHash band, in the same column order as `_signatures`."""

    def compute_minhash(seed: Column) -> Column:
        return F.array_min(
            F.transform("tokens", lambda token: F.xxhash64("band", seed, token))
        )

    signature = F.xxhash64(
        "band", F.transform(F.lit(list(range(_HASHES_PER_BAND))), compute_minhash)
    )
    return token_sets.withColumn(
        "band", F.explode(F.lit(list(range(_N_BANDS))))
    ).select(signature, "id", F.size("tokens"), "bits")
