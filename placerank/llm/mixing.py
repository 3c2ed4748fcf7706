"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source, by seeded hash, among which the fraction to repeat is measured off.
SLICES = 1 << 14


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): the weights in turn to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.select("source", F.get(listed, (place % len(weights)).cast("int")).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame | list[float], share: float = 1.5, epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """Choose how often each document enters a mix of ``share`` times all words.

    ``docs`` needs doc_id, source and text; other columns are ignored.  ``weights`` is a
    table of (source, weight), each source once, or a list dealt to the sources in code
    point order, null last; a source that the table lacks weighs nothing.  Every source
    gets words in proportion to its weight, but no more than ``epochs`` times what it
    has; the excess goes to the others by weight until no source is above its limit.
    A null source is a source of its own, and a null text has no words.

    A source whose target is 1.3 times its size takes each document once and a seeded
    0.3 of its words in whole documents a second time.  Reruns take the same ones.

    Returns one row per input row: doc_id, source, size, source_size, target (of its
    source), copies and taken (words, repeats counted).
    """
    sized = saved(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), slice_of(seed).alias("slice")))
    return sized.alias("d").join(slice_copies(sized, weights, share, epochs).alias("c"), F.expr("d.source <=> c.source AND d.slice = c.slice")).select(
        "doc_id", "d.source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | list[float], share: float = 1.5, epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that enter the mix of ``mix_sources``, with all their columns.

    Adds copies and taken, which replace columns of these names.  Every row counts by
    itself, also with a null doc_id or one that other rows have; rows of one source and
    doc_id get equally many copies.
    """
    sized = saved(docs.select("source", count_words(F.col("text")).alias("size"), slice_of(seed).alias("slice")))
    chosen = slice_copies(sized, weights, share, epochs).where("copies > 0")
    own = docs.drop("copies", "taken").select(F.struct("*").alias("doc"), slice_of(seed).alias("slice"))
    return own.alias("d").join(chosen.alias("c"), F.expr("d.doc.source <=> c.source AND d.slice = c.slice")).select(
        "doc.*", "copies", (count_words(F.col("doc.text")) * F.col("copies")).alias("taken"))


def slice_of(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).cast("int")


def slice_copies(sized: DataFrame, weights: DataFrame | list[float], share: float, epochs: float) -> DataFrame:
    """(source, slice, source_size, target, copies) from the source, slice and size of every document."""
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    if isinstance(weights, list):
        weights = cycled_weights(sources, weights)
    weighted = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").selectExpr(
        "s.source", "source_size", "coalesce(weight, 0D) AS weight")
    targets = share_out(saved(weighted), share, epochs)

    # Measure the fraction off along the slices: those before the mark repeat once more.
    along = Window.partitionBy("source").orderBy("slice")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    measured = slices.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.source", "slice", "slice_size", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    middle = F.sum("slice_size").over(along) - F.col("slice_size") / 2
    copies = F.col("whole") + (middle < F.col("part") * F.col("source_size")).cast("int")
    return measured.select("source", "slice", "source_size", "target", copies.alias("copies"))


def share_out(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target``: capped water-filling of ``share`` times all words over the sources by weight.

    Each round clamps the sources above their limit and deals the rest of the words to
    the others; a round clamps one source at least, and only totals reach the driver.
    """
    limit, level = F.col("source_size") * epochs, 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        clamped = F.col("weight") * level >= limit
        full, weight = sources.agg(F.sum(F.when(clamped, limit)), F.sum(F.when(~clamped, F.col("weight")))).first()
        rest = share * total - (full or 0.0)
        if not weight or rest <= 0 or rest / weight <= level:
            break
        level = rest / weight
    return sources.withColumn("target", F.least(F.col("weight") * level, limit))
