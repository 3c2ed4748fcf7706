"""Search-query cleaning, name normalization and romanized keys."""

import urllib.parse

from placerank.operators import names
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline

SOURCE = "com.example.mapapp"
REMOVE = set(" \t\n\x0b\f\r！。，、：；？《》（）")


def clean(source, before, candidate, after):
    before, candidate, after = before or "", candidate or "", after or ""
    if source == SOURCE and " " in before:
        before = before.split(" ", 1)[0]
    word = before + candidate + after
    if "%" in word and not word.endswith("%"):
        try:
            raw = word.replace("+", " ")
            parts = raw.split("%")
            ok = all(len(p) >= 2 and all(c in "0123456789abcdefABCDEF" for c in p[:2]) for p in parts[1:])
            if ok:
                word = urllib.parse.unquote_to_bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            pass
    word = "".join(c for c in word.lower() if c not in REMOVE)
    if word.endswith(")"):
        i = word.rfind("(")
        if i > 0:
            word = word[:i]
    return word


def test_place_names(spark, data_dir):
    pairs = dict((r.traditional, r.simplified) for r in Pipeline(spark, data_dir).table("script_pairs").collect())

    def norm(s):
        out = []
        for c in s:
            if c in pairs:
                c = pairs[c]
            elif 0xFF01 <= ord(c) <= 0xFF5E:
                c = chr(ord(c) - 65248)
            elif c == "　":
                c = " "
            elif c == "。":
                c = "."
            out.append(c)
        return "".join(out)

    got = q.normalize_place_names(spark, data_dir).collect()
    assert got
    for r in got:
        assert r.name_norm == norm(r.name)
        assert r.changed == (r.name_norm != r.name)
        assert len(r.name_norm) == len(r.name)


def test_city_keys(spark, data_dir):
    p = Pipeline(spark, data_dir)
    readings = {r.ch: r.readings[0] for r in p.table("char_readings").collect()}

    def key(name):
        if name in names.DEFAULT_KEY_OVERRIDES:
            return names.DEFAULT_KEY_OVERRIDES[name]
        out = ""
        for c in name:
            if ord(c) <= 128:
                out += c
            elif c in readings:
                r = "".join(ch for ch in readings[c].lower() if not ch.isdigit())
                i = r.find("u:")
                out += r if i < 0 else r[:i] + "v"
        return out

    got = q.city_keys(spark, data_dir).collect()
    places = p.places.collect()
    assert {(r.kind, r.name) for r in got} == (
        {("city", x.city) for x in places if x.city is not None}
        | {("category", x.category) for x in places if x.category is not None})
    for r in got:
        assert r.key == key(r.name), r
