"""The operators of this subpackage over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.boilerplate import remove_boilerplate
from placerank.llm.byte_pairs import decode_ids, encode_texts
from placerank.llm.byte_repeats import remove_known_bytes
from placerank.llm.contamination import mark_test_passages
from placerank.llm.licenses import scan_licenses
from placerank.llm.mixing import mix_sources
from placerank.llm.quality import judge_quality
from placerank.llm.simhash import simhash_groups
from placerank.llm.substrings import remove_repeated_passages
from placerank.llm.token_lengths import token_length_table
from placerank.llm.toxicity import score_toxicity

#: Weights dealt to the sources in code point order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 1.5 times the corpus."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def license_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return scan_licenses(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of low quality, and then that it is toxic."""
    labels = table(spark, data_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return score_toxicity(table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle=4, distance=4)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words lost to passages of 35 words that repeat, and a digest of the words left."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that eight or more sources share."""
    return remove_boilerplate(table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return token_length_table(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether to keep it."""
    return judge_quality(table(spark, data_dir, "documents"))


def known_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes lost to 50-byte strings of earlier documents, and a digest of the bytes left."""
    kept = remove_known_bytes(table(spark, data_dir, "documents"), width=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def test_passages_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items they come from."""
    marked = mark_test_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), width=10)
    return marked.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to, as digests."""
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
