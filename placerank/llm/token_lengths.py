"""How many tokens a corpus has, for every context limit at once."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.byte_pairs import Encoder, pair_table

#: How the byte-level vocabularies split a text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a word or gap that the tiktoken library still takes in its stride.
LONGEST = 1 << 16


def token_length_table(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Exact histogram of encoded text lengths, with sums that answer for any context limit.

    ``docs`` needs text; other columns are ignored.  ``vocabulary`` is a .tiktoken rank
    file, read here and sent to the tasks; by default byte_bpe_50k.tiktoken in the folder
    named by TOKENIZER_DIR.  A null or empty text has length 0.  The tiktoken library
    counts the tokens, but for texts with a word or gap of over ``LONGEST`` characters, at
    which it fails or takes for ever.

    Returns a row per length that occurs: n_tokens; n_docs of that length; docs_longer;
    total_tokens and truncated_tokens, the corpus's tokens as it is and with every text cut
    to n_tokens; share_within, the share of documents that fit, so that the first length
    with a share of q or more is the q-quantile.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        long_run = re.compile(rf"\S{{{LONGEST}}}|\s{{{LONGEST}}}")

        def length(text: str) -> int:
            if len(text) > LONGEST and long_run.search(text):
                return len(next(Encoder(ranks, pair_table(ranks)).encode([text]))) // 4
            return len(encoding.encode_ordinary(text))

        for batch in batches:
            lengths = np.fromiter((length(t.as_py() or "") for t in batch.column("text")), np.int64, batch.num_rows)
            found, times = np.unique(lengths, return_counts=True)
            yield pa.record_batch({"n_tokens": found, "n_docs": times.astype(np.int64)})

    lengths = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long").groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    # One row per length, however many documents: few enough to be summed in order.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    summed = lengths.select(
        "n_tokens", "n_docs", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("n_docs").over(everything).alias("docs"), F.sum(tokens).over(everything).alias("total_tokens"))
    return summed.select(
        "n_tokens", "n_docs", "docs_longer", "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_tokens"),
        (1 - F.col("docs_longer") / F.col("docs")).alias("share_within"))
