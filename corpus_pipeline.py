"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Every stage takes the Spark session, the output of the previous stage, and the corpus folder, which
contains the tables described in `balancete.llm.queries`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.distributed.scratch import new_scratch_path, scratch_scope
from balancete.filesystem import Folder
from balancete.llm import decontamination, mixing, near_duplicates, quality, sharding
from balancete.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    fit_quality_model,
    read_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents rejected by a quality model fitted on the corpus labels."""
    return quality.keep_good(docs, fit_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents that share 80 percent of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a copy of an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears at most twice, in full or as excerpts."""
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix_plan(docs, mix_plan).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard, adding the `size`, `shard` and `slot` columns."""
    return sharding.assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to the shared checkpoint folder and read back.

    An output is deleted once the next one is written, so that folder never holds more than two of them.

    Nulls, duplicate rows and extra columns are handled as documented by each stage's operator. In short, extra
    columns pass through, texts with no words never reach a shard, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_output:
            previous_output.discard()
        docs = spark.read.parquet(path)
        previous_output = Folder(spark, path)
    return docs
