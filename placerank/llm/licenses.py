"""Find licence notices and licence texts in documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from importlib.resources import files
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.session import saved

#: Usual notices by licence identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "All rights reserved": ["All rights reserved."],
}


def license_texts() -> dict[str, list[str]]:
    """Whole licence texts by licence identifier."""
    found = sorted((f for f in files("placerank.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in found}


def plain_words(text: Column) -> Column:
    """Words of a text, lower-cased and without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat(a, F.lit(" "), b))


def listed(pairs: Iterable[str]) -> Column:
    """Word pairs as a constant array."""
    return F.split(F.lit("\n".join(sorted(pairs))), "\n")


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Stretches of documents that match a licence notice or text, by Dice coefficient over word bigrams.

    ``docs`` needs doc_id and text; other columns are ignored.  Every line and run of
    neighbouring lines is compared with the ``notices`` of like size: with a coefficient of
    ``least``, neither side can have more than ``(2 - least) / least`` times the other's word
    pairs.  Every stretch as long as a notice or one of the whole ``texts`` (default:
    ``license_texts()``) is compared with it too, wherever it starts and however its lines are
    wrapped.  A repeated pair matches as often as both sides hold it.  Of stretches that
    overlap the one with most matching pairs counts, then the one of higher score, then the
    first in ``notices``.  Null and empty texts match nothing.

    Returns a row per match: doc_id, line and last_line (numbers from 0), license, score.
    """
    texts = license_texts() if texts is None else texts
    known = [(name, text, whole) for group, whole in ((notices, False), (texts, True)) for name, own in group.items() for text in own]
    ratio = (2 - least) / least
    templates = docs.sparkSession.createDataFrame([(order, *k) for order, k in enumerate(known)], "order int, license string, notice string, whole boolean").select(
        "order", "license", "whole", word_pairs(plain_words(F.col("notice"))).alias("pairs")).where(F.size("pairs") > 0).collect()
    short, long = [t for t in templates if not t.whole], [t for t in templates if t.whole]
    # A match may miss so many pairs of its template and no more.
    spare = {t.order: len(t.pairs) - ceil(len(t.pairs) / ratio - 1e-9) for t in templates}
    telling = listed({p for t in short for p in sorted(set(t.pairs), key=lambda p: (-len(p), p))[: spare[t.order] + 1]})

    pairs, row = F.col("pairs"), Window.partitionBy("row", "order")
    fits = F.array_compact(F.array(F.lit(None).cast("int"), *(
        F.when(F.size(pairs) >= len(set(t.pairs)) - spare[t.order],
               F.when(F.size(F.array_intersect(pairs, listed(t.pairs))) >= len(set(t.pairs)) - spare[t.order], F.lit(t.order))) for t in long)))
    # Exploding single values keeps later filters from computing them again.
    cut = docs.select("doc_id", "text", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    cut = cut.select("doc_id", "text", F.explode(F.array(word_pairs(F.col("words")))).alias("pairs"))
    cut = cut.select("doc_id", "text", "pairs", F.explode(F.array(fits)).alias("fits"))
    cut = saved(cut.where(F.arrays_overlap(pairs, telling) | (F.size("fits") > 0)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "pairs", "fits", word_lines(F.col("text")).alias("lines")))

    # Lines and runs of lines, up to the size that the longest notice allows.
    most = int(max((len(t.pairs) for t in short), default=0) * ratio) + 1
    runs = cut.select("row", "pairs", "lines", F.posexplode("lines").alias("at", "line")).select(
        "row", "pairs", F.col("line.start").alias("first"), F.explode(F.slice("lines", F.col("at") + 1, F.lit(most))).alias("last"))
    runs = runs.withColumn("size", F.col("last.end") - F.col("first") - 1).where(F.col("size").between(1, most - 1)).select(
        "row", "first", "size", F.slice("pairs", F.col("first") + 1, F.col("size")).alias("pairs")).where(F.arrays_overlap(pairs, telling))
    size = F.col("size")
    runs = runs.select("row", "first", "size", F.explode(F.array_compact(F.array(F.lit(None).cast("struct<order: int, total: int, shared: int>"), *(
        F.when((size <= len(t.pairs) * ratio) & (size * ratio >= len(t.pairs)),
               F.struct(F.lit(t.order).alias("order"), F.lit(len(t.pairs)).alias("total"), shared_pairs(pairs, t.pairs).alias("shared"))) for t in short)))).alias("t"))
    runs = runs.select("row", "first", "size", "t.order", "t.total", "t.shared")

    # Stretches of a template's own size: a pair counts for all that start in reach before it and
    # hold fewer of its kind before it than the template has.
    terms = docs.sparkSession.createDataFrame([(t.order, t.whole, len(t.pairs), p, n) for t in templates for p, n in Counter(t.pairs).items()],
                                              "order int, whole boolean, total int, pair string, times int")
    hits = cut.select("row", "fits", F.size("pairs").alias("length"), F.posexplode("pairs").alias("at", "pair")).join(F.broadcast(terms), "pair").where(
        "NOT whole OR array_contains(fits, order)")
    places = hits.groupBy("row", "order", "total", "length", "pair", "times").agg(F.sort_array(F.collect_list("at")).alias("places"))
    steps = places.select("row", "order", "total", "length", F.explode(F.transform("places", lambda at, i: F.struct(
        F.greatest(F.lit(0), at - F.col("total") + 1, F.when(i >= F.col("times"), F.get("places", i - F.col("times")) + 1)).alias("start"), (at + 1).alias("stop")))).alias("s"))
    steps = steps.select("row", "order", "total", "length", F.explode(F.array(
        F.struct(F.col("s.start").alias("first"), F.lit(1).alias("change")), F.struct(F.col("s.stop").alias("first"), F.lit(-1).alias("change")))).alias("s"))
    steps = steps.groupBy("row", "order", "total", "length", "s.first").agg(F.sum("s.change").alias("change"))
    stretches = steps.withColumn("shared", F.sum("change").over(row.orderBy("first")).cast("int")).where(
        "first <= greatest(0, length - total)").select("row", "first", F.least("total", "length").alias("size"), "order", "total", "shared")

    found = runs.unionByName(stretches).withColumn("score", 2 * F.col("shared") / (size + F.col("total"))).where(F.col("score") >= least)
    ranked = F.sort_array(F.collect_list(F.struct("shared", "score", (-F.col("order")).alias("order"), (-F.col("first")).alias("first"), "size")), asc=False)
    found = found.groupBy("row").agg(ranked.alias("found")).select("row", F.explode(apart(F.col("found"))).alias("m"))
    names = F.broadcast(docs.sparkSession.createDataFrame([(-t.order, t.license) for t in templates], "order int, license string"))
    return cut.join(found, "row").select("doc_id", "lines", "m.*").join(names, "order").select(
        "doc_id", line_of(-F.col("first")).alias("line"), line_of(size - F.col("first")).alias("last_line"), "license", "score")


def word_lines(text: Column) -> Column:
    """Number of each line with words, and the places of its first word and of the word after it."""
    sizes = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line"), F.size(plain_words(line)).alias("words"))), lambda s: s["words"] > 0)

    def add(done: Column, own: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0))
        return F.concat(done, F.array(F.struct(own["line"].alias("line"), start.alias("start"), (start + own["words"]).alias("end"))))

    return F.aggregate(sizes, F.array().cast("array<struct<line: int, start: int, end: int>>"), add)


def line_of(place: Column) -> Column:
    """Number of the line that holds the word at ``place``."""
    return F.get(F.filter("lines", lambda own: (own["start"] <= place) & (place < own["end"])), F.lit(0))["line"]


def shared_pairs(pairs: Column, notice: list[str]) -> Column:
    """How many pairs match, a repeated one as often as both sides hold it."""
    again = [F.greatest(F.lit(0), F.least(F.lit(n), F.size(F.filter(pairs, lambda p: p == own))) - 1) for own, n in Counter(notice).items() if n > 1]
    return sum(again, F.size(F.array_intersect(pairs, listed(notice))))


def apart(found: Column) -> Column:
    """Of matches in order of merit, those that share no word with a better one."""
    def overlap(a: Column, b: Column) -> Column:
        return (-a["first"] <= b["size"] - b["first"]) & (-b["first"] <= a["size"] - a["first"])

    return F.aggregate(found, F.filter(found, lambda m: F.lit(False)), lambda kept, own: F.when(
        F.exists(kept, lambda k: overlap(k, own)), kept).otherwise(F.concat(kept, F.array(own))))
