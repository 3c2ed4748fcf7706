"""Documents dealt into shards of like size that several stages of one query share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one Python task holds at once; a longer document stands alone.
SHARD_BYTES = 12 << 20


def shard_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """(shard, doc_id, text) partitioned by shard, and the bytes of all texts.

    The number of shards follows the corpus, so a shard's size does not.  Stages
    that read the result more than once in a query share one shuffle of the texts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    partitions = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    return docs.select(shard.alias("shard"), "doc_id", "text").repartition(partitions, "shard"), size


def part_bits(keys: float, most: int = 2_000_000) -> int:
    """Leading key bits that split so many evenly spread keys into parts of at most about ``most``."""
    return max(2, math.ceil(math.log2(max(keys, 1) / most)))
