"""From crawled documents to training shards: five stages, each reading what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeready.llm import decontaminate, language_id, mixing, near_dedup, sharding
from chargeready.llm.frames import read_table, without
from chargeready.llm.queries import MIX, labelled_domains
from chargeready.session import job_folder, reliable_checkpoint


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    found = language_id.identify(docs, language_id.fit(docs))
    return without(docs, reliable_checkpoint(found.where(F.col("lang_pred") == language_id.UNDETERMINED).select("doc_id")))


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_first_copies(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn at rates that bring good, rough and toxic text to their wanted shares."""
    return mixing.sample_mix(docs, mixing.mixing_rates(docs, labelled_domains(spark, folder, docs), MIX))


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return sharding.assign_shards(docs, sharding.shard_tree())


STAGES = [
    ("language", identified_languages),
    ("near_duplicates", first_copies),
    ("benchmark", uncontaminated),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; each stage's result is written to the shared folder and read again."""
    out, docs = job_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
