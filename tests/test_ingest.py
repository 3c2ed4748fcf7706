from xml.parsers import expat

import pytest
from pyspark.sql import functions as F

from placerank.plans import queries as q
from placerank.sources import place_feed
from placerank.sources.tables import read_table

from xml_oracle import ingest, parse, place_row, same

COLUMNS = place_feed.PLACE_COLUMNS


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    rows = read_table(spark, data_dir, "place_xml").collect()
    return [(r.line_id, r.feed, r.line) for r in rows]


def test_ingest_places_matches_stdlib_parser(spark, data_dir, lines):
    expected = ingest(lines)
    got = {r.poi_id: r.asDict() for r in q.ingest_places(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for pid, row in expected.items():
        for c in COLUMNS:
            assert same(got[pid][c], row[c]), (pid, c, got[pid][c], row[c])


def test_malformed_and_parsed_lines_cover_every_line_once(spark, data_dir, lines):
    bad = {r.line_id for r in q.malformed_place_lines(spark, data_dir).collect()}
    good = {r.line_id for r in q.parse_place_xml(spark, data_dir).collect()}
    assert not bad & good
    assert bad | good == {lid for lid, _, _ in lines}
    assert bad == {lid for lid, _, line in lines if parse(line) is None}


def test_provider_metrics_match(spark, data_dir, lines):
    got = {r.line_id: r.asDict() for r in q.provider_metrics(spark, data_dir).collect()}
    for line_id, feed, line in lines:
        row = place_row(line_id, feed, line)
        if row is None:
            assert line_id not in got
            continue
        for k, v in row["metrics"].items():
            assert got[line_id][k] == v, (line_id, k)


def test_duplicate_ids_report(spark, data_dir, lines):
    rows = [place_row(*t) for t in lines]
    rows = [r for r in rows if r is not None]
    by_id = {}
    for r, t in zip(rows, [t for t in lines if parse(t[2]) is not None]):
        by_id.setdefault(r["poi_id"], []).append((r, t[2]))
    got = {r.poi_id: r for r in q.duplicate_place_ids(spark, data_dir).collect()}
    expected = {k: v for k, v in by_id.items() if len(v) >= 2}
    assert set(got) == set(expected)
    order = ["base", "transit", "own"]
    for pid, items in expected.items():
        g = got[pid]
        assert g.line_count == len(items)
        assert g.distinct_lines == len({line for _, line in items})
        assert g.feeds == sorted({r["feed"] for r, _ in items}, key=order.index)
        first = min(items, key=lambda it: (order.index(it[0]["feed"]), it[0]["line_id"]))
        assert g.first_line_id == first[0]["line_id"]


def test_place_brands(spark, data_dir, lines):
    expected = {}
    for row in ingest(lines).values():
        if row["brand"] is not None:
            expected.setdefault(row["brand"], []).append(row["poi_id"])
    got = {r.brand: r for r in q.place_brands(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for b, ids in expected.items():
        assert got[b].place_count == len(ids)
        assert got[b].poi_ids == sorted(ids)


def test_handmade_lines(spark):
    # Made-up feed lines for the test: a hotel with two providers' items, a
    # repeat in a later feed, a cut-off line and a raw ampersand.
    hotel = ("<POI><SRC_NAME> 青松宾馆 </SRC_NAME><SRC_CITY>北京市</SRC_CITY><DATAID>7</DATAID>"
             "<GUID>g7</GUID><SRC_X>12940100</SRC_X><SRC_Y>4820100</SRC_Y>"
             "<SRC_TYPE>宾馆饭店;;普通;;x</SRC_TYPE><KEYWORDS>$$LS:青松$$,$$LS:松</KEYWORDS>"
             "<TAG>$$FB:住宿-快捷$$</TAG><SRC_ALIAS> </SRC_ALIAS><EXT><DEEP><![CDATA[<additional><data><items>"
             "<item source=\"ELONG\"><hotelcommentnum>120</hotelcommentnum><minPrice><hotelroomprice>288.9"
             "</hotelroomprice></minPrice><hotelrank>4.5</hotelrank></item>"
             "<item source=\"ELONG\"><hotelcommentnum>暂无</hotelcommentnum><hotelrank></hotelrank></item>"
             "</items></data></additional>]]></DEEP></EXT></POI>")
    revised = hotel.replace("青松宾馆", "青松宾馆二")
    rows = [(1, "own", revised), (2, "base", hotel), (3, "base", hotel[:-10]),
            (4, "transit", "<POI><SRC_NAME>A & B</SRC_NAME><DATAID>9</DATAID></POI>"),
            (5, "transit", "<POI><DATAID>10</DATAID><SRC_TYPE>无分隔</SRC_TYPE></POI>")]
    df = spark.createDataFrame(rows, "line_id long, feed string, line string")
    got = {r.poi_id: r for r in place_feed.ingest_places(df).collect()}
    assert set(got) == {"1_7", "1_10"}
    h = got["1_7"]
    assert h.name == " 青松宾馆 "
    assert (h.category, h.sub_category) == ("宾馆饭店", "普通;;x")
    assert h.brand == "松,"
    assert h.alias is None and h.guid == "g7"
    assert (h.price, h.grade, h.comment_count) == (288, 4, 0)
    assert h.keywords == "$$LS:青松$$,$$LS:松,$$FB:住宿-快捷$$"
    other = got["1_10"]
    assert (other.category, other.sub_category, other.x, other.name) == ("无分隔", None, None, "")
    bad = {r.line_id for r in place_feed.malformed_lines(df).collect()}
    assert bad == {3, 4}


def test_lines_that_are_not_one_document_are_quarantined(spark):
    # Made-up lines; the standard library's parser tells which are well-formed.
    good = "<POI><SRC_NAME>a</SRC_NAME><DATAID>{}</DATAID></POI>"
    kinds = ["{}", "{} text", "{}{}", "{}<X/>", "{}</POI>", "{}<", "{}&amp;", "{}&#32;", "{}<![CDATA[ ]]>", "<![CDATA[]]>{}", "text{}", "{}<!-- c -->",
             "<!-- c -->{}", " {} ", "{}<?pi x?>", '<?xml version="1.0"?>{}', ' <?xml version="1.0"?>{}', "<!DOCTYPE POI>{}", "{}\uffff", "", " ", "text",
             "<X><DATAID>5</DATAID></X>", "<POI><SRC_NAME a='1' a='2'/></POI>", "<POI><SRC_NAME>\uffff</SRC_NAME></POI>", "<POI><A></POI></A>",
             "<POI><DATAID>1</DATAID></POI></place_feed_line><place_feed_line>", "<POI><EXT><MORE><DEEP>&lt;a/></DEEP></MORE></EXT></POI>",
             "<POI><DEEP><![CDATA[<additional>]]></DEEP></POI> text", "{}]]>"]
    lines = [k.replace("{}", good.format(i)) for i, k in enumerate(kinds)]

    def well_formed(line):
        try:
            expat.ParserCreate().Parse(line, True)
            return True
        except expat.ExpatError:
            return False

    df = spark.createDataFrame([(i, "base", line) for i, line in enumerate(lines)] + [(99, "base", None)], "line_id long, feed string, line string")
    want = {i for i, line in enumerate(lines) if not well_formed(line)} | {99}
    assert {r.line_id for r in place_feed.malformed_lines(df).collect()} == want
    assert {r.line_id for r in place_feed.provider_metrics(df).collect()} == set(range(len(lines))) - want
    assert {r.poi_id for r in place_feed.ingest_places(df).collect()} >= {"1_0", "1_5", "1_11", "1_15"}


def test_reviews_are_parsed_only_when_asked_for(spark, data_dir):
    plan = q.city_sizes(spark, data_dir)._jdf.queryExecution().toString()
    assert "xpath" not in plan and "hotelcommentnum" not in plan
    # A filter below the exchange would parse all lines of a small input on one core.
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "from_xml" not in scan
