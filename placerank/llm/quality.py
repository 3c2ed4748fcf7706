"""Quality rules whose cut-offs follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.session import saved

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ["word_length", "symbol_share", "repeat_share", "dup_line_share"]
#: Least distance between the typical value and a cut-off, so that groups of like texts lose none.
ROOM = {"word_length": 2.0, "symbol_share": 0.02, "repeat_share": 0.35, "dup_line_share": 0.5}


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\x0c\r", "") != "")
    cut = docs.select(
        "doc_id", "lang", "source", words.alias("words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    # One number per three-word window: what its place leaves of the hash above, the place in the low bits.
    place_bits = F.length(F.bin(F.size("words")))
    cut = cut.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        place_bits.alias("bits"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    cut = cut.withColumn("windows", F.sort_array(F.transform(
        F.slice("hashes", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
        lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)), F.col("bits")).bitwiseOR(i.cast("long")))))

    def window(at: Column) -> Column:
        return F.call_function("shiftright", at, F.col("bits"))

    again = F.filter("windows", lambda w, i: window(w).eqNullSafe(window(F.get("windows", i - 1))) | window(w).eqNullSafe(window(F.get("windows", i + 1))))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1

    def whole_hash(at: Column) -> Column:
        return F.xxhash64(F.get("hashes", at), F.get("hashes", at + 1), F.get("hashes", at + 2))

    # Windows alike in the shortened hash are few; the whole one tells which of them repeat.
    cut = cut.withColumn("alike", F.sort_array(F.transform(again, lambda w: F.struct(
        whole_hash(w.bitwiseAND(low).cast("int")).alias("hash"), w.bitwiseAND(low).alias("at")))))
    same = F.filter("alike", lambda w, i: (w["hash"] == F.get("alike", i - 1)["hash"]).eqNullSafe(F.lit(True)) | (w["hash"] == F.get("alike", i + 1)["hash"]).eqNullSafe(F.lit(True)))
    cut = cut.withColumn("starts", F.sort_array(F.transform(same, lambda w: w["at"])))
    covered = F.aggregate("starts", F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("sum")),
                          lambda a, s: F.struct(s.alias("last"), (a["sum"] + F.least(F.lit(3), s - a["last"])).alias("sum")))
    return cut.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered["sum"].alias("n_repeat_words"))


def judge_quality(docs: DataFrame, fence: float = 6.0, min_words: int = 50, max_repeat_percent: int = 50, min_group: int = 100) -> DataFrame:
    """Tell which documents to keep, by fixed base rules and cut-offs learnt from the corpus.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.  A text fails
    the base rules with fewer than ``min_words`` words, or with over ``max_repeat_percent``
    percent of them in three-word windows found twice or more.  Null texts have no words.

    The rest are measured by mean word length, symbols per character, and shares of
    repeated words and lines.  Mergeable quantile sketches per language and source (null
    counts as a value) give each measure's quartiles, and a text is kept if no measure lies
    above the upper one by more than ``fence`` times their distance, or the least room in
    ``ROOM``.  Thresholds follow a group's own texts, and texts like the others stay.  The
    fewer than ``min_group`` texts a group has, the more its limits lean towards those of its
    language, and a group with over a quarter of its texts beyond the language's limit takes
    that limit.  A language stands likewise to the whole corpus.  Word length differs by
    script, so each language keeps its own limit for it.

    Returns one row per input row: doc_id, the counts, base_failed and kept.
    """
    counts = saved(text_counts(docs))
    few = F.col("n_words") < min_words
    measured = counts.withColumn("base_failed", few | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).withColumns({
        "word_length": F.try_divide("word_chars", "n_words"), "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"), "dup_line_share": F.try_divide("n_dup_lines", "n_words") * 10})
    limits = learnt_limits(measured.where(~F.col("base_failed")), fence, min_group)
    joined = measured.alias("d").join(limits.alias("l"), F.expr("d.lang <=> l.lang AND d.source <=> l.source"), "left")
    inside = ~F.col("base_failed")
    for m in MEASURES:
        inside = inside & (F.coalesce(F.col(m), F.lit(0.0)) <= F.coalesce(F.col(f"{m}_limit"), F.lit(float("inf"))))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", inside.alias("kept"))


def learnt_limits(texts: DataFrame, fence: float, min_group: int) -> DataFrame:
    """(lang, source, <measure>_limit): the highest value that each group of texts allows."""
    found = saved(texts.rollup("lang", "source").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
        *(F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(m) for m in MEASURES)))
    found = found.select("lang", "source", "level", "n", *(F.col(m)[1].alias(m) for m in MEASURES), *(
        (F.col(m)[1] + F.greatest(fence * (F.col(m)[1] - F.col(m)[0]), F.lit(ROOM[m]))).alias(f"{m}_limit") for m in MEASURES))

    def narrowed(measure: str, wider: Column) -> Column:
        own, trust = F.col(f"{measure}_limit"), F.least(F.col("n") / min_group, F.lit(1.0))
        return F.when(F.col(measure) > wider, wider).otherwise(trust * own + (1 - trust) * wider)

    corpus = found.where("level = 3").first()
    languages = found.where("level = 1").select(F.col("lang").alias("own_lang"), *(
        (F.col(f"{m}_limit") if m == "word_length" or not corpus else narrowed(m, F.lit(corpus[f"{m}_limit"]))).alias(f"{m}_wider") for m in MEASURES))
    return found.where("level = 0").join(languages, F.expr("lang <=> own_lang")).select(
        "lang", "source", *(narrowed(m, F.col(f"{m}_wider")).alias(f"{m}_limit") for m in MEASURES))
