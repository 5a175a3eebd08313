"""Queries that apply the operators to the tables in a corpus directory, each a `<name>.parquet` file or directory.

`documents` has `doc_id`, `text`, `lang` and `source`; `pages` has `page_id`, `url` and `html`; `labels` has
`doc_id` and `quality`; `benchmark` has `item_id` and `text`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import (
    decontamination,
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    sharding,
)
from balancete.llm.rule_ensemble import RuleEnsemble

N_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, corpus_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents outside the holdout split."""
    return quality.train_quality_model(
        docs, read_table(docs.sparkSession, corpus_dir, "labels").where(~is_held_out())
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (word bigram Jaccard similarity >= 0.8) and whether it is kept."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=2)
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by byte size, with a checksum of its text."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has either a `page_id` or a `doc_id`.

    Pages use their markup and URL as additional signals; documents use only their text. The text model is
    trained on the documents outside the holdout split.
    """
    docs, pages = (
        read_table(spark, corpus_dir, name) for name in ("documents", "pages")
    )
    model = language.train_language_model(docs.where(~is_held_out()))
    page_records = pages.select(
        "page_id",
        "url",
        language.extract_declared_language(F.col("html")).alias("declared_lang"),
        extraction.extract_main_text_column("html").alias("text"),
    )
    records = page_records.unionByName(
        docs.select("doc_id", "text"), allowMissingColumns=True
    )
    return language.identify_languages(
        records, model, keep=["doc_id", "page_id", "url", "declared_lang"]
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item, its similarity and its position."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs.select("doc_id", "text"), benchmark
    ).drop("text")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5 times the corpus size, with source weights cycling 3, 1, 2."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base phrase positions and labels, plus all license labels and the confidence score."""
    base_detections = F.filter("detections", lambda detection: detection["is_base"])

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it is in the holdout split."""
    docs = read_table(spark, corpus_dir, "documents")
    scored = quality.score_quality(docs, fit_quality_model(docs, corpus_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, corpus_dir, "pages")
    return extraction.add_main_text(pages).select("page_id", "url", "text", "n_chars")


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document, and report the removed runs."""
    return repeated_lines.remove_repeated_runs(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
