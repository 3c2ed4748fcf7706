"""Brute-force reading of feed lines with the standard-library XML parser.

Used only by tests, as an independent statement of what ingestion returns.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET

FEEDS = ["base", "transit", "own"]
CATEGORY_FIELDS = {
    "宾馆饭店": ("elong_room_price", "elong_rank", "elong_comment_num"),
    "旅游景点": ("tc_price", "tc_praise", "tc_comment_count"),
    "房地产": ("selling_price", "dp_scoremap", "dp_record_count"),
}
DEFAULT_FIELDS = ("dp_avg_price", "dp_scoremap", "dp_record_count")
METRICS = [
    ("dp_record_count", "DIANPING", "ReviewList/RecordCount"),
    ("dp_avg_price", "DIANPING", "Shop/AvgPrice"),
    ("dp_scoremap", "DIANPING", "Shop/Scoremap"),
    ("elong_comment_num", "ELONG", "hotelcommentnum"),
    ("elong_room_price", "ELONG", "minPrice/hotelroomprice"),
    ("elong_rank", "ELONG", "hotelrank"),
    ("tc_comment_count", "TONGCHENG", "commentcount"),
    ("tc_price", "TONGCHENG", "price"),
    ("tc_praise", "TONGCHENG", "praise"),
    ("selling_price", "58", "poi/selling_price"),
]


def parse(line: str):
    try:
        return ET.fromstring(line)
    except ET.ParseError:
        return None


def text(root, tag):
    el = root.find(tag)
    if el is None:
        return ""
    return "".join(el.itertext())


def blank_to_none(v):
    if v is None or v.strip() == "":
        return None
    return v


def to_double(v):
    if v.strip() == "":
        return None
    try:
        return float(v)
    except ValueError:
        return None


def to_int_or_zero(v):
    if v is None or v == "":
        return 0
    head = v.split(".", 1)[0].strip()
    if re.fullmatch(r"[+-]?\d+", head):
        n = int(head)
        return n if -2**63 <= n < 2**63 else 0
    return 0


def metrics(root) -> dict:
    out = {m[0]: 0 for m in METRICS}
    deep = root.find(".//DEEP")
    if deep is None:
        return out
    body = "".join(deep.itertext())
    if not body:
        return out
    try:
        doc = ET.fromstring("<deep>" + body + "</deep>")
    except ET.ParseError:
        return out
    items = doc.findall("additional/data/items/item")
    for name, source, path in METRICS:
        last = None
        for it in items:
            if it.get("source") != source:
                continue
            el = it.find(path)
            if el is None:
                continue
            v = "".join(el.itertext())
            if v != "":
                last = v
        out[name] = to_int_or_zero(last)
    return out


def brand(keywords):
    i = keywords.rfind("LS:")
    if i < 0:
        return None
    rest = keywords[i + 3:]
    j = rest.find("$")
    b = rest if j < 0 else rest[:j]
    return b or None


def place_row(line_id, feed, line):
    root = parse(line)
    if root is None:
        return None
    t = text(root, "SRC_TYPE")
    if ";;" in t:
        cat, sub = t.split(";;", 1)
    else:
        cat, sub = t, None
    kw = text(root, "KEYWORDS") + "," + text(root, "TAG")
    m = metrics(root)
    fields = CATEGORY_FIELDS.get(cat, DEFAULT_FIELDS)
    alias_el = root.find("SRC_ALIAS")
    guid_el = root.find("GUID")
    return {
        "line_id": line_id, "feed": feed,
        "poi_id": "1_" + text(root, "DATAID"), "name": text(root, "SRC_NAME"),
        "city": text(root, "SRC_CITY"), "category": cat, "sub_category": sub,
        "x": to_double(text(root, "SRC_X")), "y": to_double(text(root, "SRC_Y")),
        "brand": brand(kw), "keywords": kw,
        "alias": blank_to_none(None if alias_el is None else "".join(alias_el.itertext())),
        "guid": blank_to_none(None if guid_el is None else "".join(guid_el.itertext())),
        "price": m[fields[0]], "grade": m[fields[1]], "comment_count": m[fields[2]],
        "metrics": m,
    }


def ingest(lines):
    """lines: iterable of (line_id, feed, line). Returns {poi_id: row}."""
    best = {}
    for line_id, feed, line in lines:
        row = place_row(line_id, feed, line)
        if row is None:
            continue
        key = (FEEDS.index(feed) if feed in FEEDS else len(FEEDS), line_id)
        cur = best.get(row["poi_id"])
        if cur is None or key < cur[0]:
            best[row["poi_id"]] = (key, row)
    return {k: v[1] for k, v in best.items()}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b
