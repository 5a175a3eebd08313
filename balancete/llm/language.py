"""Bayesian language identification from a record's text, declared language and URL.

    posterior = text likelihood × likelihood of the declared language × prior of the host

The text model is naive Bayes over byte trigrams. The reliability of declared languages is estimated from the
input records. A host's prior is computed from its other records, with hierarchical smoothing towards its domain,
its TLD and the whole table. The text likelihood dominates for long texts; short texts rely on the other signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join
from balancete.distributed.scratch import materialize, materialize_as_parquet
from balancete.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    SPACE,
    Ragged,
    flatten_to_bytes,
    map_texts,
    iter_batch_slices,
    encode_utf8,
)
from balancete.llm.frames import unpack_struct

UNDETERMINED = "und"

# Expected language per TLD, used to initialise the prior before any records are counted.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(["at", "de", "li"], "de"),
    **dict.fromkeys(["au", "edu", "gov", "ie", "nz", "uk", "us"], "en"),
    **dict.fromkeys(["ar", "cl", "es", "mx", "pe", "uy", "ve"], "es"),
    **dict.fromkeys(["br", "pt"], "pt"),
    **dict.fromkeys(["cn", "tw"], "zh"),
    **{
        "cz": "cs",
        "dk": "da",
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "se": "sv",
        "ua": "uk",
        "vn": "vi",
    },
    **{
        code: code
        for code in [
            "fi",
            "fr",
            "hu",
            "id",
            "it",
            "nl",
            "no",
            "pl",
            "ro",
            "ru",
            "th",
            "tr",
        ]
    },
}
_SUFFIX_ODDS = 20.0

_URL_LEVELS = ("suffix", "domain", "host")
_N_BUCKETS = 1 << 16

# Log probabilities are stored as fixed-point integers so that sums do not depend on how texts are batched.
_UNITS_PER_NAT = 1 << 12

# Temperature scaling offsets naive Bayes overconfidence: overlapping trigrams and repeated words are not independent.
_TEMPERATURE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the log probability of each trigram hash bucket for each of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[bytes]) -> list[list[float] | None]:
        """Return each text's log likelihoods relative to its most likely language, or None if no trigram is known."""
        buckets = _hash_trigrams_to_buckets(texts)
        scores = np.array(
            [
                Ragged(table[buckets.values], buckets.offsets).sums()
                for table in self.log_probabilities
            ]
        )
        relative_scores = (scores - scores.max(axis=0)) / (
            _UNITS_PER_NAT * _TEMPERATURE
        )
        return [
            row if is_known else None
            for row, is_known in zip(relative_scores.T.tolist(), scores.any(axis=0))
        ]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from trigram counts per `lang`. Rows without a valid language tag are ignored.

    Only one fixed-size count table per language is collected to the driver. If there is no labelled text, the
    model contains only `UNDETERMINED`.
    """
    labelled_df = docs.select(
        extract_primary_language(F.col("lang")).alias("lang"), "text"
    ).dropna()
    partial_counts = labelled_df.mapInArrow(
        _count_trigrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts[
        pc.index_in(totals["lang"], pa.array(languages)).to_numpy(),
        totals["bucket"].to_numpy(),
    ] = totals["n"]
    smoothed = counts + 0.1
    log_probabilities = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    return LanguageModel(
        languages, np.rint(log_probabilities * _UNITS_PER_NAT).astype(np.int32)
    )


def extract_primary_language(tag: Column) -> Column:
    """Extract the primary language subtag, e.g. `pt` from `pt-BR` or ` PT_br`. Return null for invalid tags."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1), F.lit("")
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the language tag from `<html lang>`, falling back to `content-language` or `og:locale` metadata."""
    patterns = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale["']))[^<>]*\scontent\s*=\s*["']?([\w-]+)""",
    )
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        )
    )


def identify_languages(
    records: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the `keep` columns, predicted `language`, posterior `confidence` and text-only `text_language` per row.

    `records` requires `text`; `url` and `declared_lang` are optional. `smoothing` is the pseudo-count given to the
    parent level's prior at each level of the URL hierarchy. Texts are scored once, in full, and are not shuffled.

    Signals that are null, unparseable or refer to a language missing from the model are ignored. A row with no
    signal is `UNDETERMINED` with confidence 0. Ties are broken alphabetically. Duplicate rows are preserved, and
    each contributes to the priors. Empty input returns an empty DataFrame.
    """
    evidence_df = materialize_as_parquet(_build_language_evidence(records, model, keep))
    languages = F.lit(model.languages)
    vote_sums = F.array(
        *(
            F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0))
            for i in range(len(model.languages))
        )
    )

    declared_index = F.nullif(
        F.array_position(languages, F.col("declared")).cast("int"), F.lit(0)
    )
    agreement = F.try_element_at("votes", declared_index)
    global_votes, n_agreeing, n_declared = evidence_df.agg(
        vote_sums, F.sum(agreement), F.count(agreement)
    ).first()
    reliability = ((n_agreeing or 0) + 0.9 * smoothing) / (n_declared + smoothing)
    mislabel_prob = (1 - reliability) / max(len(model.languages) - 1, 1)

    def reweight(
        probs: Column, language: Column, if_match: float, if_other: float
    ) -> Column:
        return F.zip_with(
            probs,
            languages,
            lambda p, lang: p * F.when(lang == language, if_match).otherwise(if_other),
        )

    suffix_language = F.create_map(
        *(F.lit(part) for pair in SUFFIX_LANGUAGES.items() for part in pair)
    )[F.col("suffix")]
    prior = _normalise_array(
        reweight(
            F.lit([votes + 1.0 for votes in global_votes]),
            suffix_language,
            _SUFFIX_ODDS,
            1.0,
        )
    )
    row_votes = F.coalesce("votes", F.array_repeat(F.lit(0.0), len(model.languages)))
    for level in _URL_LEVELS:
        leave_one_out = F.zip_with(
            f"{level}_votes",
            row_votes,
            lambda total, own: F.greatest(total - own, F.lit(0.0)),
        )
        level_votes = F.coalesce(
            leave_one_out, F.array_repeat(F.lit(0.0), len(model.languages))
        )
        prior = _normalise_array(
            F.zip_with(
                level_votes, prior, lambda votes, parent_p: votes + smoothing * parent_p
            )
        )
    metadata_scores = reweight(prior, F.col("declared"), reliability, mislabel_prob)
    text_probs = F.coalesce("votes", F.array_repeat(F.lit(1.0), len(model.languages)))
    posterior = _normalise_array(
        F.zip_with(metadata_scores, text_probs, lambda score, p: score * p)
    )

    def argmax_language(probs_col: str) -> Column:
        return F.get(
            languages,
            F.array_position(probs_col, F.array_max(probs_col)).cast("int") - 1,
        )

    has_evidence = (
        F.col("votes").isNotNull()
        | declared_index.isNotNull()
        | F.col("host").isNotNull()
    )
    predictions_df = (
        lookup_join(
            evidence_df,
            _aggregate_votes_by_host(evidence_df, vote_sums),
            ["host"],
            "left",
            spread_by=["kept"],
        )
        .withColumn("posterior", F.when(has_evidence, posterior))
        .withColumns(
            {
                "language": F.coalesce(
                    argmax_language("posterior"), F.lit(UNDETERMINED)
                ),
                "confidence": F.coalesce(
                    F.round(F.array_max("posterior"), 9), F.lit(0.0)
                ),
                "text_language": F.coalesce(
                    argmax_language("votes"), F.lit(UNDETERMINED)
                ),
            }
        )
    )
    return unpack_struct(
        predictions_df, "kept", ["language", "confidence", "text_language"]
    )


def _normalise_array(values: Column) -> Column:
    """Divide an array by its sum. `values` is bound to a lambda argument so its expression is evaluated only once."""

    def divide_by_sum(array: Column) -> Column:
        return F.aggregate(
            array,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(array, lambda v: v / total),
        )

    return F.transform(F.array(values), divide_by_sum)[0]


def _build_language_evidence(
    records: DataFrame, model: LanguageModel, keep: Sequence[str]
) -> DataFrame:
    """Return each row's host, domain, suffix, declared language and text-only language probabilities (`votes`)."""

    def col_or_null(name: str) -> Column:
        return (
            F.col(name).cast("string")
            if name in records.columns
            else F.lit(None).cast("string")
        )

    host = F.regexp_extract(
        F.lower(col_or_null("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])",
        1,
    )
    domain = F.regexp_extract(
        "host", r"[^.]+(\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?$", 0
    )
    return records.select(
        F.struct(*keep).alias("kept"),
        F.nullif(host, F.lit("")).alias("host"),
        extract_primary_language(col_or_null("declared_lang")).alias("declared"),
        map_texts(model.log_likelihoods, "text", "array<double>").alias("votes"),
    ).withColumns(
        {
            "domain": domain,
            "suffix": F.substring_index("host", ".", -1),
            "votes": _normalise_array(
                F.transform("votes", lambda log_likelihood: F.exp(log_likelihood))
            ),
        }
    )


def _aggregate_votes_by_host(evidence_df: DataFrame, vote_sums: Column) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""
    hosts_df = materialize(
        evidence_df.where("host IS NOT NULL")
        .groupBy(*_URL_LEVELS)
        .agg(vote_sums.alias("votes"))
    )
    totals_df = hosts_df.withColumnRenamed("votes", "host_votes")
    for level in "domain", "suffix":
        totals_df = lookup_join(
            totals_df,
            hosts_df.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            [level],
            spread_by=["host"],
        )
    return totals_df.drop("domain", "suffix")


def _hash_trigrams_to_buckets(texts: list[bytes]) -> Ragged:
    """Hash the trigram centred on each non-space byte to a bucket. Digits and punctuation are treated as spaces."""
    codes, offsets = flatten_to_bytes(
        texts,
        PUNCTUATION_SPLIT_TABLE.translate(bytes.maketrans(b"0123456789", b" " * 10)),
    )
    codes_u32 = codes.astype(np.uint32)
    trigrams = np.roll(codes_u32, 1) << 16 | codes_u32 << 8 | np.roll(codes_u32, -1)
    return Ragged(trigrams * np.uint32(0x9E3779B1) >> 16, offsets).where(codes != SPACE)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_N_BUCKETS, np.int64)
            for chunk in iter_batch_slices(texts):
                counts += np.bincount(
                    _hash_trigrams_to_buckets(encode_utf8(texts[chunk])).values,
                    minlength=_N_BUCKETS,
                )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, counts[buckets]],
                ["lang", "bucket", "n"],
            )
