"""Rule tables and the twelve importance scores.

Rule and weight tables are small fixed lookups: they are parsed once, checked
for problems, and joined to the (large) place side by broadcast after a size
check.  Scores are computed with array expressions in one projection, so the
whole scoring step is a single map-only stage after the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.functions.steps import entries_to_ints, is_blank, parse_spec, spec_lists, step_score
from placerank.functions.text import keyword_tags
from placerank.operators.util import broadcast_if_small
from placerank.sources.tables import WEIGHT_COLUMNS

# Counted features in score order, with the feature column that feeds each.
FEATURES = ["mention", "grade", "comment", "price", "area", "child", "door", "parking", "scenery", "building"]
FEATURE_VALUES = {
    "mention": "mention_count", "grade": "grade", "comment": "comment_count", "price": "price",
    "area": "area", "child": "child_count", "door": "door_count", "parking": "parking_count",
    "scenery": "scenery_count", "building": "building_count",
}
SCORE_NAMES = ["category", "tag"] + FEATURES
RULE_TABLE_LIMIT = 1_000_000


def parse_score_rules(rules: DataFrame) -> DataFrame:
    """One row per rule row and feature: typed cuts and scores."""
    r = rules.distinct()
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}_spec").alias("spec")) for f in FEATURES]))
    rows = r.select("category", "sub_category", "category_score", stacked.alias("s"))
    cuts, scores = parse_spec(F.col("s.spec"))
    return rows.select("category", "sub_category", F.col("s.feature").alias("feature"),
                       "category_score", cuts.alias("cuts"), scores.alias("scores"))


def score_rule_problems(rules: DataFrame) -> DataFrame:
    """Every spec or key that would make scoring ambiguous; empty when valid."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}_spec").alias("spec")) for f in FEATURES]))
    specs = rules.select("category", "sub_category", stacked.alias("s")).select(
        "category", "sub_category", "s.feature", "s.spec").where(~is_blank(F.col("spec")))
    cut_txt, score_txt = spec_lists(F.col("spec"))
    all_entries = F.concat(cut_txt, F.coalesce(score_txt, F.array().cast("array<string>")))
    bad_int = F.exists(all_entries, lambda e: (F.trim(e) != "") & F.trim(e).try_cast("int").isNull())
    n_parts = F.size(F.split(F.col("spec"), r"\|", -1))
    wrong_len = (n_parts != 2) | (F.size(score_txt) != F.size(cut_txt) + 1)
    cuts = entries_to_ints(cut_txt)
    unsorted = F.exists(F.sequence(F.lit(1), F.greatest(F.size(cuts) - 1, F.lit(1))),
                        lambda i: (i < F.size(cuts)) & (cuts[i] < cuts[i - 1]))
    checks = F.array(
        F.when(bad_int, F.lit("not an integer")),
        F.when(wrong_len, F.lit("wrong length")),
        F.when(F.coalesce(unsorted, F.lit(False)), F.lit("unsorted cuts")))
    spec_problems = specs.select("category", "sub_category", "feature",
                                 F.explode(checks).alias("problem")).where(F.col("problem").isNotNull())
    entries = F.filter(F.split(F.coalesce(F.col("tag_spec"), F.lit("")), r"\|", -1), lambda e: F.trim(e) != "")
    tag_bad = F.exists(entries, lambda e: (F.instr(e, ":") == 0)
                       | F.trim(F.substring_index(e, ":", -1)).try_cast("int").isNull())
    tag_problems = (rules.where(tag_bad)
                    .select("category", "sub_category", F.lit("tag").alias("feature"),
                            F.lit("not an integer").alias("problem")))
    dup = (rules.groupBy("category", "sub_category").count().where("count > 1")
           .select("category", "sub_category", F.lit(None).cast("string").alias("feature"),
                   F.lit("duplicate key").alias("problem")))
    return spec_problems.unionByName(tag_problems).unionByName(dup).distinct()


def require_valid_rules(rules: DataFrame) -> None:
    """Stop a scoring run before it starts when the rule table has problems."""
    problems = score_rule_problems(rules).limit(20).collect()
    if problems:
        listed = "; ".join(f"{p.category}/{p.sub_category}/{p.feature}: {p.problem}" for p in problems)
        raise ValueError(f"score rules have problems: {listed}")


def tag_tables(rules: DataFrame) -> DataFrame:
    """Per rule key, a map tag -> score where a later spec entry wins."""
    r = rules.select("category", "sub_category", "tag_spec").distinct()
    entries = r.select("category", "sub_category",
                       F.posexplode(F.split(F.coalesce("tag_spec", F.lit("")), r"\|", -1)).alias("pos", "entry"))
    entries = entries.where(F.instr("entry", ":") > 0).select(
        "category", "sub_category", "pos",
        F.split(F.substring_index("entry", ":", 1), "-", -1).alias("tags"),
        F.trim(F.substring_index("entry", ":", -1)).try_cast("int").alias("score"))
    tags = entries.select("category", "sub_category", "pos", "score", F.explode("tags").alias("tag"))
    last = tags.groupBy("category", "sub_category", "tag").agg(F.max_by("score", "pos").alias("score"))
    maps = last.groupBy("category", "sub_category").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "score"))).alias("tag_map"))
    return r.join(maps, ["category", "sub_category"], "left").select(
        "category", "sub_category",
        F.when(is_blank(F.col("tag_spec")), F.lit(None)).otherwise(
            F.coalesce("tag_map", F.create_map().cast("map<string,int>"))).alias("tag_map"))


def rule_table(rules: DataFrame) -> DataFrame:
    """One wide row per rule key: category score, tag map, cuts and scores per feature."""
    r = rules.distinct()
    cols = [F.col("category"), F.col("sub_category"), F.col("category_score")]
    for f in FEATURES:
        cuts, scores = parse_spec(F.col(f"{f}_spec"))
        cols += [cuts.alias(f"cuts_{f}"), scores.alias(f"scores_{f}")]
    wide = r.select(*cols)
    return wide.join(tag_tables(rules), ["category", "sub_category"], "left").withColumn("_rule", F.lit(True))


def _with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    table = broadcast_if_small(rule_table(rules), RULE_TABLE_LIMIT)
    return df.join(table, ["category", "sub_category"], "left")


def _tag_columns(df: DataFrame) -> DataFrame:
    has_rule = F.col("_rule").isNotNull()
    tags = keyword_tags(F.col("keywords"))
    found = F.array_sort(F.array_distinct(F.filter(
        tags, lambda t: F.coalesce(F.map_contains_key(F.col("tag_map"), t), F.lit(False)))))
    best = F.array_max(F.transform(found, lambda t: F.col("tag_map")[t]))
    score = (F.when(~has_rule, F.lit(1))
             .when(F.col("tag_map").isNull(), F.lit(0))
             .otherwise(F.coalesce(best, F.lit(0))))
    return df.withColumn("matched_tags", F.when(has_rule & F.col("tag_map").isNotNull(), found)
                         .otherwise(F.array().cast("array<string>"))).withColumn("tag_score", score)


def tag_scores(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Best tag score of each place's keyword tags against its rule's tag table."""
    out = _tag_columns(_with_rules(places.select("poi_id", "category", "sub_category", "keywords"), rules))
    return out.select("poi_id", F.col("tag_score").cast("int"), "matched_tags")


def _feature_score(f: str):
    has_rule = F.col("_rule").isNotNull()
    value = F.col(FEATURE_VALUES[f])
    return (F.when(~has_rule, F.lit(1))
            .when(F.col(f"cuts_{f}").isNull(), F.lit(0))
            .otherwise(step_score(value, F.col(f"cuts_{f}"), F.col(f"scores_{f}"))))


def step_scores(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Long form: one row per place and counted feature with value and score."""
    scored = _with_rules(features, rules)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(FEATURE_VALUES[f]).cast("bigint").alias("value"),
                 _feature_score(f).cast("int").alias("score")) for f in FEATURES]))
    return scored.select("poi_id", stacked.alias("s")).select("poi_id", "s.*")


def score_features(features: DataFrame, rules: DataFrame) -> DataFrame:
    """The twelve scores of every place, as columns and as an array."""
    scored = _tag_columns(_with_rules(features, rules))
    has_rule = F.col("_rule").isNotNull()
    s_cols = [F.when(has_rule, F.col("category_score")).otherwise(F.lit(1)).cast("int").alias("s_category"),
              F.col("tag_score").cast("int").alias("s_tag")]
    s_cols += [_feature_score(f).cast("int").alias(f"s_{f}") for f in FEATURES]
    out = scored.select("poi_id", "name", "city", "category", "sub_category", "brand", *s_cols,
                        "hot_count", "hit_count", "city_size")
    names = [f"s_{n}" for n in SCORE_NAMES]
    return out.select("poi_id", "name", "city", "category", "sub_category", "brand", *names,
                      F.array(*names).alias("scores"), "hot_count", "hit_count", "city_size")


def parse_category_weights(weights: DataFrame) -> DataFrame:
    """One 12-weight vector per category, in score order."""
    return weights.select("category", F.array(*[F.col(c).cast("double") for c in WEIGHT_COLUMNS]).alias("weights"))


def weighted_scores(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Scores times the category's weights, element by element, and their sum.

    A place whose category has no weight row fails the query (raise_error),
    instead of being dropped or given made-up weights.
    """
    w = broadcast_if_small(parse_category_weights(weights), RULE_TABLE_LIMIT)
    joined = scores.join(w, "category", "left")
    checked = F.when(F.col("weights").isNull(),
                     F.raise_error(F.concat(F.lit("no weight row for category "),
                                            F.coalesce(F.col("category"), F.lit("<null>"))))
                     ).otherwise(F.col("weights"))
    weighted = F.zip_with(F.col("scores"), checked, lambda s, wt: s.cast("double") * wt)
    return joined.select("poi_id", "city", "category", weighted.alias("weighted")).withColumn(
        "weighted_score", F.aggregate("weighted", F.lit(0.0), lambda acc, v: acc + v))


# Reference SQL (DuckDB) over the raw ``category_weights`` table: weight vectors.
PARSE_CATEGORY_WEIGHTS_SQL = """
SELECT category, [w_category, w_tag, w_mention, w_grade, w_comment, w_price, w_area, w_child, w_door,
                  w_parking, w_scenery, w_building]::DOUBLE[] AS weights
FROM category_weights
"""

# Reference SQL over the raw ``score_rules`` table: typed step functions.
PARSE_SCORE_RULES_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_rules),
s AS (
  SELECT category, sub_category, category_score, f.feature, f.spec FROM r,
  unnest([
    {'feature': 'mention', 'spec': mention_spec}, {'feature': 'grade', 'spec': grade_spec},
    {'feature': 'comment', 'spec': comment_spec}, {'feature': 'price', 'spec': price_spec},
    {'feature': 'area', 'spec': area_spec}, {'feature': 'child', 'spec': child_spec},
    {'feature': 'door', 'spec': door_spec}, {'feature': 'parking', 'spec': parking_spec},
    {'feature': 'scenery', 'spec': scenery_spec}, {'feature': 'building', 'spec': building_spec}]) AS t(f))
SELECT category, sub_category, feature, category_score,
  CASE WHEN trim(coalesce(spec, '')) = '' THEN NULL ELSE
    list_transform(string_split(split_part(spec, '|', 1), ','),
                   lambda e: CASE WHEN trim(e) = '' THEN 0 ELSE TRY_CAST(trim(e) AS INTEGER) END) END AS cuts,
  CASE WHEN trim(coalesce(spec, '')) = '' THEN NULL ELSE
    list_transform(string_split(split_part(spec, '|', 2), ','),
                   lambda e: CASE WHEN trim(e) = '' THEN 0 ELSE TRY_CAST(trim(e) AS INTEGER) END) END AS scores
FROM s
"""
