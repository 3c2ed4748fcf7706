"""Remove lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.session import saved

#: Registers of a site sketch as a power of two; the estimate is off by about 10 %.
SKETCH = 7
#: Estimates this far (as a factor) from the threshold are counted exactly.
NEAR = 1.5


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first): hashes of the lines on ``min_sites`` or more sites, and where each is first found.

    ``lines`` holds (line, site, place).  HyperLogLog sketches of the sites merge per line
    on the way to its sum, so a line found everywhere costs each task one entry; only
    lines whose estimate is near the threshold are counted exactly.
    """
    spread = saved(lines.groupBy("line").agg(
        F.count("*").alias("times"), F.min("place").alias("first"),
        F.hll_sketch_agg("site", F.lit(SKETCH)).alias("sites"))
        .where(F.col("times") >= min_sites).select("line", "first", F.hll_sketch_estimate("sites").alias("sites")))
    near = spread.where((F.col("sites") >= min_sites / NEAR) & (F.col("sites") < min_sites * NEAR)).select("line", "first")
    # Each site once before lines meet: a line found everywhere is then a few rows, not a third of all.
    exact = lines.groupBy("line", "site").agg(F.lit(1)).join(near, "line").groupBy("line", "first").count() \
        .where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") >= min_sites * NEAR).select("line", "first").union(exact.select("line", "first"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """Cut lines found on ``min_sites`` or more sites, except where each is first found.

    ``docs`` needs doc_id, text and the column named by ``site``; all its columns are
    returned.  Lines are compared without white space at their ends; blank ones stay.  The
    first place is that of the smallest doc_id, so of texts copied to many sites one
    stays whole.  A null site counts as one site.  A null text stays null; a text that
    loses all its lines becomes empty.  Rows equal in doc_id and text count as one place.
    Returns the columns of ``docs`` and n_removed, the lines cut (replaced if present).
    """
    docs = docs.drop("n_removed")
    listed = F.transform(F.split("text", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.coalesce(F.col(site).cast("string"), F.lit("\x00")).alias("site"),
                        F.posexplode(listed).alias("at", "own")) \
        .where("own != ''").select(F.xxhash64("own").alias("line"), "site", F.struct("doc_id", "digest", "at").alias("place"))
    lines = saved(lines)
    common = shared_lines(lines, min_sites)
    cut = lines.join(common, "line").where("NOT place <=> first").groupBy("place.doc_id", "place.digest").agg(F.collect_set("place.at").alias("at"))
    # The document is a column of its own, so that no name of its columns meets another.
    rows = docs.select(F.struct("*").alias("doc")).join(cut, F.expr("doc.doc_id <=> doc_id AND xxhash64(doc.text) = digest"), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("at", i)), "\n")
    text = F.when(F.col("at").isNull(), F.col("doc.text")).otherwise(kept)
    return rows.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns), F.coalesce(F.size("at"), F.lit(0)).alias("n_removed"))
