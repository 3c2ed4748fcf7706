"""Column expressions for place text: types, brands, keyword tags, blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Null when the value is absent or only white space."""
    return F.when(c.isNotNull() & ~c.rlike(r"^\s*$"), c)


def split_type(type_text: Column) -> tuple[Column, Column]:
    """Split ``category;;sub_category`` at the first ';;'.

    Without ';;' the whole text is the category and the subcategory is null.
    """
    pos = F.instr(type_text, ";;")
    category = F.when(pos > 0, F.substring_index(type_text, ";;", 1)).otherwise(type_text)
    sub = F.when(pos > 0, type_text.substr(pos + 2, F.lit(1 << 30)))
    return category, sub


def brand_of(keywords: Column) -> Column:
    """Text after the last 'LS:' up to the next '$' (or the end); null if empty."""
    return F.nullif(F.regexp_extract(keywords, r"(?s).*LS:([^$]*)", 1), F.lit(""))


def keyword_tags(keywords: Column) -> Column:
    """Tags of a keyword string, as an array.

    Keywords split on ','; each token loses everything through its first ':'
    (a token without ':' stays whole) and a trailing '$$', then splits on '-'.
    """
    tokens = F.split(F.coalesce(keywords, F.lit("")), ",", -1)
    cleaned = F.transform(
        tokens,
        lambda t: F.regexp_replace(
            F.when(F.instr(t, ":") > 0, t.substr(F.instr(t, ":") + 1, F.lit(1 << 30))).otherwise(t),
            r"\$\$$", ""),
    )
    return F.flatten(F.transform(cleaned, lambda t: F.split(t, "-", -1)))
