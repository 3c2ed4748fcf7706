"""Parse place and area feed lines (one XML document per line).

Each line is parsed once by ``from_xml`` in PERMISSIVE mode, inside an outer element,
so that text or a second document after the root shows up as well.  A line that is
not one well-formed document is quarantined instead of failing the job.  The nested
review document (``DEEP``, CDATA text that may sit inside ``EXT``) is parsed by a
second ``from_xml``, for jobs that need it.  Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.text import brand_of, blank_to_null, split_type
from placerank.operators.util import spread

CORRUPT = "_corrupt_record"
# Empty elements read as '' (not null); this marker only stands in for null.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "nullValue": "\u0001",
}

PLACE_ELEMENTS = [
    "SRC_NAME", "SRC_CITY", "SRC_PROVINCE", "DATAID", "GUID", "SRC_X", "SRC_Y",
    "SRC_TYPE", "KEYWORDS", "TAG", "SRC_ALIAS",
]
AREA_ELEMENTS = ["SRC_NAME", "SRC_CITY", "DATAID", "SRC_TYPE", "KEYWORDS", "TAG", "GEOMETRY"]

# Feeds in the order they are read; an earlier feed wins for a repeated place.
FEED_ORDER = ["base", "transit", "own"]


ROOT = "POI"
#: The element that a line is parsed in; no line may close it.
OUTER = "place_feed_line"


def feed_rank(feed: Column) -> Column:
    expr = F.lit(len(FEED_ORDER))
    for i, name in reversed(list(enumerate(FEED_ORDER))):
        expr = F.when(feed == name, F.lit(i)).otherwise(expr)
    return expr


def _text(doc: Column, name: str) -> Column:
    """Element text; a missing element reads as blank."""
    return F.coalesce(doc[name], F.lit(""))


def _double_or_null(text: Column) -> Column:
    """A coordinate as a double; blank or unreadable text gives null."""
    return F.when(F.trim(text) != "", text.try_cast("double"))


def _s(name):
    return T.StructField(name, T.StringType())


def parse_lines(lines: DataFrame, elements=PLACE_ELEMENTS) -> DataFrame:
    """Add ``doc`` (parsed elements) and ``well_formed`` to a table of XML lines.

    A line is well-formed if it holds exactly one XML document.  Documents that declare
    entities of their own are not supported and count as malformed.
    """
    fields = T.StructType([_s(n) for n in elements] + [_s("DEEP"), T.StructField("EXT", T.StructType([_s("DEEP")]))])
    # Text beside the root lands in _VALUE, and elements of other names in xs_any.
    schema = T.StructType([T.StructField(ROOT, T.ArrayType(fields)), _s("_VALUE"), T.StructField("xs_any", T.ArrayType(T.StringType())), _s(CORRUPT)])
    body = F.regexp_replace("line", r"^(<\?xml\s[^>]*\?>)?(\s*<!DOCTYPE[^>\[]*>)?", "")
    whole = F.from_xml(F.concat(F.lit(f"<{OUTER}>"), body, F.lit(f"</{OUTER}>")), schema, XML_OPTIONS)
    # A filter on what explode returns stays above it, so that each line is parsed once and by all cores.
    parsed = spread(lines).select("*", F.explode(F.array(whole)).alias("_whole"))
    w = F.col("_whole")
    roots = F.coalesce(F.size(w[ROOT]), F.lit(0)) + F.coalesce(F.size(w["xs_any"]), F.lit(0))
    # The parser accepts two characters that XML forbids, and blank text of any kind beside the root.
    ends = F.rtrim(F.translate("line", "\t\r\n", "   "))
    allowed = ends.endswith(">") & ~ends.endswith("]]>") & ~F.ltrim("line").startswith("<![") & ~F.col("line").rlike("[\ufffe\uffff]")
    one = w[CORRUPT].isNull() & w["_VALUE"].isNull() & (roots == 1) & allowed & ~F.contains("line", F.lit(f"</{OUTER}"))
    doc = F.when(F.size(w[ROOT]) == 1, w[ROOT][0]).otherwise(F.from_xml(body, fields, XML_OPTIONS))
    return parsed.withColumns({"well_formed": F.coalesce(one, F.lit(False)), "doc": doc}).drop("_whole")


def malformed_lines(place_xml: DataFrame) -> DataFrame:
    """Lines that are not well-formed XML, copied unchanged."""
    return (parse_lines(place_xml).filter(~F.col("well_formed"))
            .select("line_id", "feed", "line"))


def place_fields(parsed: DataFrame) -> DataFrame:
    """Typed place fields of well-formed lines; one row per line."""
    d = F.col("doc")
    cat, sub = split_type(_text(d, "SRC_TYPE"))
    keywords = F.concat(_text(d, "KEYWORDS"), F.lit(","), _text(d, "TAG"))
    return parsed.filter("well_formed").select(
        "line_id", "feed",
        F.concat(F.lit("1_"), _text(d, "DATAID")).alias("poi_id"),
        _text(d, "SRC_NAME").alias("name"),
        _text(d, "SRC_CITY").alias("city"),
        _text(d, "SRC_PROVINCE").alias("province"),
        cat.alias("category"), sub.alias("sub_category"),
        _double_or_null(_text(d, "SRC_X")).alias("x"),
        _double_or_null(_text(d, "SRC_Y")).alias("y"),
        keywords.alias("keywords"),
        blank_to_null(d["SRC_ALIAS"]).alias("alias"),
        blank_to_null(d["GUID"]).alias("guid"),
        "line", "doc",
    )


def parse_place_lines(place_xml: DataFrame) -> DataFrame:
    """Every well-formed feed line as typed place fields; repeats are kept."""
    return place_fields(parse_lines(place_xml)).drop("line", "doc")


# ---------------------------------------------------------------------------
# Provider metrics from the nested review document.

_ITEM = T.StructType([
    _s("_source"),
    T.StructField("ReviewList", T.StructType([_s("RecordCount")])),
    T.StructField("Shop", T.StructType([_s("AvgPrice"), _s("Scoremap")])),
    _s("hotelcommentnum"),
    T.StructField("minPrice", T.StructType([_s("hotelroomprice")])),
    _s("hotelrank"),
    _s("commentcount"), _s("price"), _s("praise"),
    T.StructField("poi", T.StructType([_s("selling_price")])),
])
_DEEP_SCHEMA = T.StructType([
    T.StructField("additional", T.StructType([
        T.StructField("data", T.StructType([
            T.StructField("items", T.StructType([
                T.StructField("item", T.ArrayType(_ITEM)),
            ])),
        ])),
    ])),
    _s(CORRUPT),
])

# (output column, provider source attribute, path inside an item)
METRIC_FIELDS = [
    ("dp_record_count", "DIANPING", "ReviewList.RecordCount"),
    ("dp_avg_price", "DIANPING", "Shop.AvgPrice"),
    ("dp_scoremap", "DIANPING", "Shop.Scoremap"),
    ("elong_comment_num", "ELONG", "hotelcommentnum"),
    ("elong_room_price", "ELONG", "minPrice.hotelroomprice"),
    ("elong_rank", "ELONG", "hotelrank"),
    ("tc_comment_count", "TONGCHENG", "commentcount"),
    ("tc_price", "TONGCHENG", "price"),
    ("tc_praise", "TONGCHENG", "praise"),
    ("selling_price", "58", "poi.selling_price"),
]


def _item_field(item: Column, path: str) -> Column:
    for part in path.split("."):
        item = item[part]
    return item


def metric_value(items: Column, source: str, path: str) -> Column:
    """Last non-empty value of ``source`` items, cut at its first '.', as an integer; else 0."""
    values = F.transform(F.filter(items, lambda i: i["_source"] == source),
                         lambda i: _item_field(i, path))
    last = F.try_element_at(F.filter(values, lambda v: v.isNotNull() & (F.length(v) > 0)), F.lit(-1))
    return F.coalesce(F.substring_index(last, ".", 1).try_cast("bigint"), F.lit(0).cast("bigint"))


def review_text() -> Column:
    """Text of the first ``DEEP`` element at any depth of a well-formed line; null if there is none."""
    first = F.instr("line", "<DEEP")
    usual = F.contains("line", F.lit("<DEEP><![CDATA[")) & (F.expr("locate('<DEEP', line, instr(line, '<DEEP') + 1)") == 0)
    found = F.coalesce(F.col("doc.DEEP"), F.col("doc.EXT.DEEP"))
    return F.when(first == 0, F.lit(None)).when(usual & found.isNotNull(), found).otherwise(F.xpath_string(F.col("line"), F.lit("(//DEEP)[1]")))


def with_provider_metrics(parsed: DataFrame) -> DataFrame:
    """Add the ten provider metric columns to parsed, well-formed lines."""
    deep_text = review_text()
    wrapped = F.concat(F.lit("<deep>"), deep_text, F.lit("</deep>"))
    deep = F.when(F.length(deep_text) > 0, F.from_xml(wrapped, _DEEP_SCHEMA, XML_OPTIONS))
    items = F.when(deep[CORRUPT].isNull(), deep["additional"]["data"]["items"]["item"])
    items = F.coalesce(items, F.array().cast(T.ArrayType(_ITEM)))
    out = parsed.withColumn("_items", items)
    out = out.select("*", *[metric_value(F.col("_items"), src, path).alias(name)
                            for name, src, path in METRIC_FIELDS])
    return out.drop("_items")


def provider_metrics(place_xml: DataFrame) -> DataFrame:
    parsed = with_provider_metrics(place_fields(parse_lines(place_xml)))
    return parsed.select("line_id", "poi_id", *[n for n, _, _ in METRIC_FIELDS])


# Which provider fields give price, grade and comment count, by category.
CATEGORY_METRICS = {
    "宾馆饭店": ("elong_room_price", "elong_rank", "elong_comment_num"),
    "旅游景点": ("tc_price", "tc_praise", "tc_comment_count"),
    "房地产": ("selling_price", "dp_scoremap", "dp_record_count"),
}
DEFAULT_METRICS = ("dp_avg_price", "dp_scoremap", "dp_record_count")


def _pick(category: Column, slot: int) -> Column:
    expr = F.col(DEFAULT_METRICS[slot])
    for cat, cols in CATEGORY_METRICS.items():
        expr = F.when(category == cat, F.col(cols[slot])).otherwise(expr)
    return expr


REVIEW_COLUMNS = ["price", "grade", "comment_count"]
PLACE_COLUMNS = [
    "poi_id", "name", "city", "category", "sub_category", "x", "y", "brand",
    "keywords", "alias", "guid", *REVIEW_COLUMNS,
]


PRIORITY = ["_rank", "_line"]


def place_candidates(place_xml: DataFrame, reviews: bool = True) -> DataFrame:
    """Every well-formed line as a place row with its keep-priority.

    The priority ``(_rank, _line)`` is the feed's position in FEED_ORDER, then
    the line id; the smallest priority is the row a place keeps.  Without
    ``reviews``, price, grade and comment_count are left out and no review is parsed.
    """
    return candidates_of(parse_lines(place_xml), reviews)


def candidates_of(parsed: DataFrame, reviews: bool = True) -> DataFrame:
    """As ``place_candidates``, from parsed lines."""
    lines = place_fields(parsed)
    cat = F.col("category")
    from_reviews = []
    if reviews:
        lines = with_provider_metrics(lines)
        from_reviews = [_pick(cat, slot).alias(name) for slot, name in enumerate(REVIEW_COLUMNS)]
    return lines.select(
        feed_rank(F.col("feed")).alias("_rank"), F.col("line_id").alias("_line"),
        "poi_id", "name", "city", "category", "sub_category", "x", "y",
        brand_of(F.col("keywords")).alias("brand"), "keywords", "alias", "guid", *from_reviews)


def best_per_place(candidates: DataFrame) -> DataFrame:
    """Keep the row of smallest priority per poi_id (priority columns kept).

    A grouped ``min`` over a struct led by the priority: repeats are combined
    map-side before the shuffle, so a hot id never gathers its lines in one
    place.  The rule is idempotent and order-free, which also makes it a safe
    upsert for streamed batches.
    """
    rest = [c for c in candidates.columns if c not in PRIORITY and c != "poi_id"]
    return (candidates.groupBy("poi_id")
            .agg(F.min(F.struct(*PRIORITY, *rest)).alias("b"))
            .select("poi_id", *[F.col("b")[c].alias(c) for c in PRIORITY + rest]))


def ingest_places(place_xml: DataFrame, reviews: bool = True) -> DataFrame:
    """One clean row per place id from the three feeds.

    A repeated id keeps the line of the earliest feed, then the smallest
    line_id.  Only compact typed fields are shuffled; the raw line text stays
    on the scan side.  ``reviews`` is as in ``place_candidates``.
    """
    best = best_per_place(place_candidates(place_xml, reviews))
    return best.select([c for c in PLACE_COLUMNS if c in best.columns])
