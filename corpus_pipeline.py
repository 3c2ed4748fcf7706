"""From raw documents to a training mix, stage by stage.

Each stage is a function of (spark, docs, data_dir) that works on all that the
stage before it kept.  ``run`` writes every stage's result as Parquet, so that a
failure repeats one stage only.

Stages judge rows, not ids: rows may share a doc_id or have none.  ``docs`` needs
doc_id, text, lang and source, of which any may be null; a null text has no words and
goes with the first stage.  Other columns stay as they are, whatever they are called,
but for n_chars, which follows the text.  An empty table gives an empty one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.boilerplate import remove_boilerplate
from placerank.llm.contamination import mark_test_passages
from placerank.llm.jobs import SOURCE_WEIGHTS
from placerank.llm.mixing import mixed_documents
from placerank.llm.quality import judge_quality
from placerank.llm.simhash import simhash_groups
from placerank.session import checkpoint_root, saved


def changed_text(docs: DataFrame, change: Callable[[DataFrame], DataFrame], text: str) -> DataFrame:
    """``docs`` with ``text`` (SQL) from the columns that ``change`` returns, and its length."""
    # Names that no operator uses, so that none replaces a column of the documents.
    own = {c: f"own {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    new = {"text": F.expr(text), "n_chars": F.length(F.expr(text)).cast("long")}
    changed = change(docs.withColumnsRenamed(own))
    return changed.select(*((new[c] if c in new else F.col(f"`{own.get(c, c)}`")).alias(c) for c in docs.columns))


def content_key(*columns: str) -> Column:
    """64 bits that tell rows apart by some columns; nulls count."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.  Rows of equal text, lang and source share one verdict."""
    key = F.struct(content_key("text", "lang", "source"), F.xxhash64("text", F.lit(1)))
    rejected = judge_quality(docs.withColumn("doc_id", key)).where("NOT kept").select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, key == rejected["rejected"], "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share, except where each is first found."""
    return changed_text(docs, remove_boilerplate, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id, null last.

    Of rows equal in doc_id and text one stays.
    """
    key = content_key("doc_id", "text")
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"), shingle=4, distance=4).select(F.col("doc_id").alias("key"), "component_id").distinct()
    rows = docs.groupBy(key.alias("key"), "doc_id").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key", "count")).alias("first")
    kept = saved(groups.join(rows, "key").groupBy("component_id").agg(first).select("first.key", "first.count"))
    one, more = kept.where("count = 1"), kept.where("count > 1")
    repeated = docs.join(more, key == more["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(one, key == one["key"], "left_semi").union(repeated)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return changed_text(docs, lambda rows: mark_test_passages(rows, benchmark, width=10), "found.clean_text")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that enter the mix, each with the number of its copies and of words taken."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality rules", keep_good),
    ("line de-duplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``; results go to the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
