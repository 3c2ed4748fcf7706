"""Name standardization and romanized folder keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placerank.operators.util import broadcast_if_small

# Full-width forms U+FF01..U+FF5E sit 65248 code points above their ASCII twins.
WIDTH_OFFSET = 65248
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c - WIDTH_OFFSET) for c in range(0xFF01, 0xFF5F))
# Ideographic space and full stop map to their ASCII counterparts.
EXTRA_FROM, EXTRA_TO = "　。", " ."

# Whole names romanized by hand first (separates homophone city names).
DEFAULT_KEY_OVERRIDES = {"运陵市": "yunlingshi0"}
LOOKUP_LIMIT = 100_000


def script_mapping(pairs: DataFrame) -> tuple[str, str]:
    """Traditional -> simplified characters of a (fixed, size-checked) pair table."""
    rows = pairs.select("traditional", "simplified").limit(LOOKUP_LIMIT + 1).collect()
    if len(rows) > LOOKUP_LIMIT:
        raise ValueError("script pair table is larger than a character table can be")
    rows = [r for r in rows if r.traditional and r.simplified
            and len(r.traditional) == 1 and len(r.simplified) == 1]
    return "".join(r.traditional for r in rows), "".join(r.simplified for r in rows)


def normalize_name(name: Column, traditional: str, simplified: str) -> Column:
    """Per character: simplified script, half width, ASCII brackets and spaces."""
    return F.translate(name, traditional + FULL_WIDTH + EXTRA_FROM, simplified + HALF_WIDTH + EXTRA_TO)


def normalize_place_names(places: DataFrame, pairs: DataFrame) -> DataFrame:
    trad, simp = script_mapping(pairs)
    out = places.where(F.col("name").isNotNull()).select(
        "poi_id", "name", normalize_name(F.col("name"), trad, simp).alias("name_norm"))
    return out.withColumn("changed", F.col("name_norm") != F.col("name"))


def romanize_keys(names: DataFrame, readings: DataFrame, overrides: dict | None = None) -> DataFrame:
    """Romanized key per (kind, name).

    Characters up to code 128 pass through; any other takes the first of its
    readings, lowercased, tone digit dropped, 'u:' and what follows as 'v';
    characters without a reading are dropped.  Whole-name overrides win.
    """
    overrides = DEFAULT_KEY_OVERRIDES if overrides is None else overrides
    chars = names.select("kind", "name", F.posexplode(F.regexp_extract_all(
        F.col("name"), F.lit("(?s)."), 0)).alias("pos", "ch"))
    first = readings.select("ch", F.col("readings")[0].alias("reading"))
    first = broadcast_if_small(first, LOOKUP_LIMIT)
    pinyin = F.regexp_replace(F.regexp_replace(F.lower(F.col("reading")), "[0-9]", ""), "u:.*$", "v")
    piece = F.when(F.ascii(F.col("ch")) <= 128, F.col("ch")).otherwise(pinyin)
    pieces = (chars.join(first, "ch", "left")
              .select("kind", "name", "pos", piece.alias("piece")))
    keys = (pieces.groupBy("kind", "name")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))),
                                          lambda s: s["piece"]), "").alias("key")))
    keys = names.select("kind", "name").join(keys, ["kind", "name"], "left")
    override = F.lit(None).cast("string")
    for name, key in overrides.items():
        override = F.when(F.col("name") == name, F.lit(key)).otherwise(override)
    return keys.select("kind", "name", F.coalesce(override, F.col("key"), F.lit("")).alias("key"))


def city_keys(places: DataFrame, readings: DataFrame, overrides: dict | None = None) -> DataFrame:
    cities = places.where(F.col("city").isNotNull()).select(F.lit("city").alias("kind"), F.col("city").alias("name"))
    cats = places.where(F.col("category").isNotNull()).select(F.lit("category").alias("kind"),
                                                               F.col("category").alias("name"))
    names = cities.unionByName(cats).distinct()
    return romanize_keys(names, readings, overrides)
