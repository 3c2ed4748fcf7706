"""Step-function specs ``c1,...,cn|s0,...,sn`` as Spark array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def spec_lists(spec: Column) -> tuple[Column, Column]:
    """Raw entry lists (strings) of a spec: cuts and scores."""
    parts = F.split(spec, r"\|", -1)
    return F.split(parts[0], ",", -1), F.split(F.try_element_at(parts, F.lit(2)), ",", -1)


def entries_to_ints(entries: Column) -> Column:
    """A blank entry is 0; other entries are read as integers (null if not)."""
    return F.transform(entries, lambda e: F.when(F.trim(e) == "", F.lit(0)).otherwise(F.trim(e).try_cast("int")))


def parse_spec(spec: Column) -> tuple[Column, Column]:
    """Typed cuts and scores; both null for a blank spec."""
    cuts, scores = spec_lists(spec)
    blank = is_blank(spec)
    return (F.when(~blank, entries_to_ints(cuts)), F.when(~blank, entries_to_ints(scores)))


def step_score(value: Column, cuts: Column, scores: Column) -> Column:
    """Score at the number of cuts <= value (a value equal to a cut goes up)."""
    idx = F.size(F.filter(cuts, lambda c: c <= value))
    return F.get(scores, idx)
