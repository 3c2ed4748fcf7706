"""Final rank adjustment: hand overrides, then the brand clamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.util import large, numbered


def rounded_hundredths(total, count):
    """round(total / count, 2) half to even, in integer hundredths (exact)."""
    scaled = total * F.lit(100)
    q = F.floor(scaled / count).cast("bigint")
    rem = scaled - q * count
    up = (rem * 2 > count) | ((rem * 2 == count) & (q % 2 == 1))
    return F.when(up, q + 1).otherwise(q)


def levels_by(importance: DataFrame, scores: DataFrame, keys: list[str]) -> DataFrame:
    """Place count, mean unadjusted rank and level of the branded places of each key.

    The mean is rounded half to even at 2 decimals from the exact integer
    ratio, in integer arithmetic; level = ceil(mean).
    """
    brands = scores.select("poi_id", *keys).where(
        F.col("brand").isNotNull() & (F.trim(F.col("brand")) != ""))
    agg = (importance.select("poi_id", "rank").join(large(brands), "poi_id")
           .groupBy(*keys).agg(F.sum("rank").cast("bigint").alias("total"),
                               F.count(F.lit(1)).alias("poi_count")))
    hundredths = rounded_hundredths(F.col("total"), F.col("poi_count"))
    return agg.select(*keys, F.col("poi_count").cast("bigint"), hundredths.alias("_h")).select(
        *keys, "poi_count", (F.col("_h") / F.lit(100.0)).alias("mean_rank"),
        (F.floor((F.col("_h") + 99) / 100)).cast("int").alias("level"))


def brand_rank(importance: DataFrame, scores: DataFrame) -> DataFrame:
    """Levels of all brands with their position: highest mean first, then most places, then by name."""
    order = [F.desc("mean_rank"), F.desc("poi_count"), F.asc("brand")]
    return numbered(levels_by(importance, scores, ["brand"]), order, "position").withColumn("position", F.col("position").cast("int"))


def brand_city_levels(importance: DataFrame, scores: DataFrame, brands: DataFrame) -> DataFrame:
    """Level of each brand in each city beside its overall level; a negative gap ranks lower there."""
    overall = brands.select("brand", F.col("mean_rank").alias("brand_mean_rank"), F.col("level").alias("brand_level"))
    return levels_by(importance, scores, ["brand", "city"]).join(large(overall), "brand").withColumn(
        "level_gap", F.col("level") - F.col("brand_level"))


def hand_ranks(overrides: DataFrame) -> DataFrame:
    """(poi_id, override_rank): the largest hand-set rank of each place that has one."""
    return overrides.where(F.col("override_rank").isNotNull()).groupBy("poi_id").agg(
        F.max("override_rank").cast("int").alias("override_rank"))


def apply_rank_overrides(ranked: DataFrame, overrides: DataFrame) -> DataFrame:
    """new_rank is the largest hand-set rank of the place when there is one."""
    return (ranked.select("poi_id", "rank").join(large(hand_ranks(overrides)), "poi_id", "left")
            .select("poi_id", "rank", "override_rank",
                    F.coalesce("override_rank", "rank").cast("int").alias("new_rank")))


def clamp(r, level):
    return F.when(level.isNotNull(), F.least(F.greatest(r, level - 1), level + 1)).otherwise(r)


def with_brand_level(ranked: DataFrame, brands: DataFrame) -> DataFrame:
    """Add the level of each place's brand (null without a known, non-blank brand).

    Most places have no brand; each gets a key of its own, so that they don't meet in one task.
    """
    key = F.when(F.trim("brand") != "", F.col("brand")).otherwise(F.concat(F.lit("\x00"), "poi_id"))
    levels = brands.select(F.col("brand").alias("_key"), "level")
    return ranked.withColumn("_key", key).join(large(levels), "_key", "left").drop("_key")


def clamp_to_brand(ranked: DataFrame, brands: DataFrame) -> DataFrame:
    return with_brand_level(ranked.select("poi_id", "brand", "rank"), brands).select(
        "poi_id", "brand", "rank", "level", clamp(F.col("rank"), F.col("level")).cast("int").alias("new_rank"))


def adjust_ranks(ranked: DataFrame, overrides: DataFrame, brands: DataFrame) -> DataFrame:
    """Overrides first, then the brand clamp; hot and hit ranks unchanged."""
    out = with_brand_level(ranked.join(large(hand_ranks(overrides)), "poi_id", "left"), brands)
    return out.select("poi_id", "city", "category", "brand", "rank", "override_rank", "level",
                      clamp(F.coalesce("override_rank", "rank"), F.col("level")).cast("int").alias("final_rank"),
                      "hot_rank", "hit_rank")


def rank_changes(adjusted: DataFrame) -> DataFrame:
    """Places whose final rank differs from the unadjusted rank, with the cause."""
    has_ov = F.col("override_rank").isNotNull()
    clamped = F.col("final_rank") != F.col("override_rank")
    cause = (F.when(~has_ov, F.lit("brand")).when(clamped, F.lit("both")).otherwise(F.lit("override")))
    return (adjusted.where(F.col("final_rank") != F.col("rank"))
            .select("poi_id", "city", "brand", "rank", "final_rank", cause.alias("cause"),
                    (F.col("final_rank") - F.col("rank")).cast("int").alias("delta")))


def rank_tier_summary(adjusted: DataFrame) -> DataFrame:
    return (adjusted.groupBy("city", "category", "final_rank")
            .agg(F.count(F.lit(1)).alias("places")))


# Reference SQL (DuckDB) over views ``importance`` (poi_id, rank) and ``scores``
# (poi_id, brand): the brand leaderboard with exact half-even hundredths.
BRAND_RANK_SQL = """
WITH b AS (
  SELECT s.brand, sum(i.rank)::BIGINT AS total, count(*)::BIGINT AS poi_count
  FROM importance i JOIN scores s ON s.poi_id = i.poi_id
  WHERE s.brand IS NOT NULL AND trim(s.brand) <> ''
  GROUP BY s.brand),
r AS (SELECT brand, poi_count, (100 * total) // poi_count AS q, (100 * total) % poi_count AS rem FROM b),
h AS (
  SELECT brand, poi_count,
         CASE WHEN 2 * rem > poi_count OR (2 * rem = poi_count AND q % 2 = 1) THEN q + 1 ELSE q END AS h
  FROM r)
SELECT brand, poi_count, (h / 100.0)::DOUBLE AS mean_rank, ((h + 99) // 100)::INTEGER AS level,
       row_number() OVER (ORDER BY h DESC, poi_count DESC, brand ASC)::INTEGER AS position
FROM h
"""

# Reference SQL over views ``combined`` (combined ranks), ``rank_overrides`` and
# ``brands`` (brand, level): final ranks.
ADJUST_RANKS_SQL = """
WITH o AS (
  SELECT poi_id, max(override_rank)::INTEGER AS override_rank FROM rank_overrides
  WHERE override_rank IS NOT NULL GROUP BY poi_id),
j AS (
  SELECT c.poi_id, c.city, c.category, c.brand, c.rank, o.override_rank,
         CASE WHEN trim(c.brand) <> '' THEN b.level END AS level, c.hot_rank, c.hit_rank,
         coalesce(o.override_rank, c.rank) AS r
  FROM combined c LEFT JOIN o ON o.poi_id = c.poi_id LEFT JOIN brands b ON b.brand = c.brand)
SELECT poi_id, city, category, brand, rank, override_rank, level,
       (CASE WHEN level IS NULL THEN r ELSE least(greatest(r, level - 1), level + 1) END)::INTEGER AS final_rank,
       hot_rank, hit_rank
FROM j
"""
