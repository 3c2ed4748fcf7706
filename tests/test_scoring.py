"""Tag and step scores against a plain-Python reading of the rule table."""

import pytest

from placerank.operators import scoring
from placerank.plans.pipeline import Pipeline

FEATURES = scoring.FEATURES


def parse_list(text):
    return [0 if e.strip() == "" else int(e) for e in text.split(",")]


def rules_by_key(rows):
    out = {}
    for r in rows:
        tags = {}
        if (r.tag_spec or "").strip():
            for entry in r.tag_spec.split("|"):
                if ":" not in entry:
                    continue
                names, score = entry.split(":", 1)
                for t in names.split("-"):
                    tags[t] = int(score)
        specs = {}
        for f in FEATURES:
            spec = getattr(r, f"{f}_spec")
            if spec is None or spec.strip() == "":
                specs[f] = None
            else:
                cuts, scores = spec.split("|")
                specs[f] = (parse_list(cuts), parse_list(scores))
        blank_tags = (r.tag_spec or "").strip() == ""
        out[(r.category, r.sub_category)] = (r.category_score, None if blank_tags else tags, specs)
    return out


def place_tags(keywords):
    out = []
    for tok in keywords.split(","):
        if ":" in tok:
            tok = tok.split(":", 1)[1]
        if tok.endswith("$$"):
            tok = tok[:-2]
        out.extend(tok.split("-"))
    return out


def step(value, cuts, scores):
    return scores[sum(1 for c in cuts if c <= value)]


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


def test_score_features_match_python(pipe):
    rules = rules_by_key(pipe.rules.collect())
    feats = {r.poi_id: r for r in pipe.features.collect()}
    got = {r.poi_id: r for r in pipe.scores.collect()}
    assert set(got) == set(feats)
    for pid, f in feats.items():
        rule = rules.get((f.category, f.sub_category))
        if rule is None:
            expected = [1] * 12
        else:
            cat_score, tags, specs = rule
            if tags is None:
                tag = 0
            else:
                found = [tags[t] for t in place_tags(f.keywords) if t in tags]
                tag = max(found) if found else 0
            expected = [cat_score, tag]
            for feat in FEATURES:
                if specs[feat] is None:
                    expected.append(0)
                else:
                    expected.append(step(getattr(f, scoring.FEATURE_VALUES[feat]), *specs[feat]))
        assert got[pid].scores == expected, pid
        assert [got[pid][f"s_{n}"] for n in scoring.SCORE_NAMES] == expected


def test_weighted_scores(pipe):
    weights = {r.category: r.weights for r in scoring.parse_category_weights(pipe.table("category_weights")).collect()}
    scores = {r.poi_id: r for r in pipe.scores.collect()}
    for r in pipe.weighted.collect():
        w = weights[r.category]
        prod = [s * x for s, x in zip(scores[r.poi_id].scores, w)]
        assert r.weighted == pytest.approx(prod)
        assert r.weighted_score == pytest.approx(sum(prod))


def test_step_scores_long_form(pipe):
    long = {(r.poi_id, r.feature): r.score for r in scoring.step_scores(pipe.features, pipe.rules).collect()}
    for r in pipe.scores.collect():
        for f in FEATURES:
            assert long[(r.poi_id, f)] == r[f"s_{f}"]


def test_rule_problems_and_missing_weights(spark):
    # Made-up rule rows: one valid, one with each kind of problem, and a repeated key.
    cols = ["category", "sub_category", "category_score", "tag_spec"] + [f"{f}_spec" for f in FEATURES]
    good = ["a", "x", 1, "t1-t2:3|t1:5"] + ["1,2|1,2,3"] * 10
    bad = ["b", "y", 1, "t:x"] + ["1,z|1,2,3", "3,2|1,2,3", "1,2|1,2", "1,2", ""] + ["1|1,2"] * 5
    rows = [good, bad, list(bad)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'category_score' else 'string'}" for c in cols))
    got = {(r.category, r.sub_category, r.feature, r.problem) for r in scoring.score_rule_problems(df).collect()}
    assert got == {("b", "y", "tag", "not an integer"), ("b", "y", "mention", "not an integer"),
                   ("b", "y", "grade", "unsorted cuts"), ("b", "y", "comment", "wrong length"),
                   ("b", "y", "price", "wrong length"), ("b", "y", None, "duplicate key")}
    with pytest.raises(ValueError):
        scoring.require_valid_rules(df)
    maps = {(r.category, r.sub_category): r.tag_map for r in scoring.tag_tables(df.limit(1)).collect()}
    assert maps[("a", "x")] == {"t1": 5, "t2": 3}


def test_missing_weight_row_fails(spark):
    scores = spark.createDataFrame([("p", "c", "nocat", [1] * 12)],
                                   "poi_id string, city string, category string, scores array<int>")
    weights = spark.createDataFrame([("other", "n") + (1.0,) * 12],
                                    "category string, note string, " + ", ".join(
                                        f"{c} double" for c in scoring.WEIGHT_COLUMNS))
    with pytest.raises(Exception, match="no weight row"):
        scoring.weighted_scores(scores, weights).collect()
