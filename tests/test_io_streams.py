"""Exports, keyed folders, one-city reruns and the streaming jobs."""

import hashlib
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from placerank.plans import queries as q
from placerank.plans.pipeline import Pipeline

from compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, data_dir)


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_export_poi_tsv_round_trip(spark, data_dir, pipe):
    out = _fresh("export-")
    got = q.export_poi_tsv(spark, data_dir, out)
    files = [f for f in os.listdir(f"{out}/exports/poi_tsv") if f.endswith(".gz")]
    assert files
    places = pipe.places.select(
        "name", "poi_id",
        F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
               F.concat_ws(",", F.format_string("%.2f", "x"), F.format_string("%.2f", "y"))).alias("point"),
        "city", "category", "sub_category", "brand", "keywords", "comment_count", "price", "grade", "guid", "alias")
    expected = places.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                               for c, t in places.dtypes])
    at = got.columns.index("point")

    def same_digits(rows):
        return [(*r[:at], r[at] and ",".join(f"{float(v):.2f}" for v in r[at].split(",")), *r[at + 1:]) for r in rows]

    actual = rows_of(got, got.columns)
    assert_same_rows(same_digits(actual), rows_of(expected, got.columns))
    assert not any("E" in r[at] or r[at].endswith(".0") for r in actual if r[at])


def _snapshot(root):
    digest = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                digest[p] = hashlib.sha1(open(p, "rb").read()).hexdigest()
    return digest


def _split_to_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, mtimes rising."""
    rows = df.orderBy(order_col).collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        tmp = f"{folder}-staging/{i:03d}"
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((f"{tmp}/{part}", f"{folder}/{i:03d}.parquet"))
    return paths


def _land(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for src, dst in paths:
        os.link(src, dst)
        t = time.time()
        os.utime(dst, (t, t))
        time.sleep(0.05)
