"""Signals, combined ranks and reports against plain Python over the tables they come from."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placerank.operators import ranking
from placerank.operators.util import numbered
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


@pytest.fixture
def shared(monkeypatch, pipe):
    """Let every job read the tables that the tests compare it with."""
    monkeypatch.setattr(q, "Pipeline", lambda spark, data_dir: pipe)


def by_id(df, key="poi_id"):
    return {r[key]: r for r in df.collect()}


def linked(pipe):
    ranks = by_id(pipe.combined)
    links = [(r.parent_id, r.child_id) for r in pipe.links.collect()]
    return ranks, [(p, c) for p, c in links if p in ranks and c in ranks]


def test_family_reports(spark, data_dir, pipe, shared, tmp_path):
    ranks, links = linked(pipe)
    places = by_id(pipe.places)
    same = [(p, c) for p, c in links if ranks[p].category == ranks[c].category]
    assert same and len(same) < len(links)
    pairs = q.family_rank_pairs(spark, data_dir, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in pairs) == sorted(
        (p, places[p].name, c, places[c].name, places[p].city, ranks[p].category, ranks[p].rank, ranks[c].rank) for p, c in same)
    above = q.family_rank_inversions(spark, data_dir, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in above) == sorted(
        (p, c, places[p].city, ranks[p].category, ranks[p].rank, ranks[c].rank, ranks[c].rank - ranks[p].rank)
        for p, c in same if ranks[c].rank > ranks[p].rank)


def test_family_audit(spark, data_dir, pipe, shared):
    ranks, links = linked(pipe)
    places, scores = by_id(pipe.places), by_id(pipe.scores)
    found = {r.child_id: r for r in q.family_rank_audit(spark, data_dir).collect()}
    assert {(r.parent_id, c) for c, r in found.items()} == set(links) and len(found) == len(links)
    for child, r in found.items():
        for side, place in [("parent", r.parent_id), ("child", child)]:
            assert r[f"{side}_category"] == ranks[place].category
            assert r[f"{side}_rank"] == ranks[place].rank
            assert r[f"{side}_weighted_score"] == ranks[place].weighted_score
            assert r[f"{side}_tag_score"] == scores[place].s_tag
            assert r[f"{side}_keywords"] == places[place].keywords


def test_rank_reports(spark, data_dir, pipe, shared):
    final = by_id(pipe.adjusted)
    moved = by_id(q.rank_changes_report(spark, data_dir))
    assert moved.keys() == {p for p, r in final.items() if r.final_rank != r["rank"]}
    for place, r in moved.items():
        hand, level = final[place].override_rank, final[place].level
        near = level is None or hand is None or abs(hand - level) <= 1
        assert r.cause == ("brand" if hand is None else "override" if near else "both")
        assert r.delta == final[place].final_rank - final[place]["rank"]
    tiers = q.rank_tier_summary(spark, data_dir).collect()
    assert {(r.city, r.category, r.final_rank): r.places for r in tiers} == Counter(
        (r.city, r.category, r.final_rank) for r in final.values())


def test_combined_ranks_keep_places_with_all_three(pipe):
    parts = by_id(pipe.importance), by_id(pipe.hot), by_id(pipe.hit)
    scores = by_id(pipe.scores)
    few = ranking.combine_ranks(pipe.scores, pipe.importance, pipe.hot.where("hot_rank > 1"), pipe.hit.where("hit_rank > 1"))
    expected = {p for p in scores if p in parts[0] and parts[1][p].hot_rank > 1 and parts[2][p].hit_rank > 1}
    found = by_id(few)
    assert expected and found.keys() == expected
    for place, r in found.items():
        assert (r["rank"], r.hot_rank, r.hit_rank) == (parts[0][place]["rank"], parts[1][place].hot_rank, parts[2][place].hit_rank)
        assert (r.name, r.city, r.brand) == (scores[place].name, scores[place].city, scores[place].brand)


def test_features_take_each_signal(pipe):
    places, structure = by_id(pipe.places), by_id(pipe.structure)
    mentions, traffic = by_id(pipe.mentions), by_id(pipe.popularity)
    city = Counter(r.city for r in places.values())
    hits = defaultdict(int)
    for r in pipe.table("search_hits").collect():
        hits[r.poi_id] = max(hits[r.poi_id], r.hit_count or 0)
    found = by_id(pipe.features)
    assert found.keys() == places.keys()
    for place, r in found.items():
        assert (r.name, r.city, r.grade) == (places[place].name, places[place].city, places[place].grade)
        assert r.mention_count == (mentions[place].mention_count if place in mentions else 0)
        assert r.hot_count == (traffic[place].hot_count if place in traffic else 0)
        assert r.hit_count == hits[place] and r.view_count == 0 and r.city_size == city[r.city]
        for c in ["area", "child_count", "door_count", "parking_count", "scenery_count", "building_count"]:
            assert r[c] == (structure[place][c] if place in structure else 0)


def test_positions_over_many_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    assert all(r.v + 1 == r.position for r in numbered(rows, [F.asc("v")], "position").collect())
