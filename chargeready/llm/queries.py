"""The operators applied to whole tables of a folder; each function takes ``(spark, folder)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeready.llm import decontaminate, language_id, line_dedup, lm_scoring, mixing, near_dedup, quality, ranked_search, repeated_passages, sharding, surrogates, warc
from chargeready.llm.frames import broadcast_if_small, read_table
from chargeready.session import job_folder

# Wanted token shares by the domains of the label table.
MIX = {"good": 0.95, "rough": 0.045, "toxic": 0.005}


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to; the first of a class is kept."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(docs.where(~F.col("held_out")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items found."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def labelled_domains(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` that the label table covers, with their domain: toxic, good or rough."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "rough")
    labels = read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling rate of every document for the wanted mix of domains, with its posterior over them."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixing_rates(docs, labelled_domains(spark, folder, docs), MIX)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 and slot in it, and the shard it would have among 25."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.shard_tree(added=1)).alias("grown_shard"),
    )
    return sharding.assign_shards(rows, sharding.shard_tree()).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    found = quality.judge(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "class_distance", "word_distance")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, folder, "documents")
    found = lm_scoring.score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the bundles it was archived in."""
    index = warc.write_bundles(read_table(spark, folder, "pages"), job_folder(spark, "warc"))
    found = warc.read_bundles(index)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced.

    The secret key comes from the session's ``spark.chargeready.surrogateKey``. Without one, every run draws its own, so that its surrogates can't be traced.
    """
    key = spark.conf.get("spark.chargeready.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
