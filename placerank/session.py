"""Session helpers: where jobs write tables and scratch data.

Output tables go under ``spark.placerank.output.dir`` when it is set, else under the
session's warehouse directory, which on a cluster is shared storage.  Scratch
tables that cut long lineages go under ``spark.checkpoint.dir``; it is only set
here when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.placerank.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/placerank"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage (so a lost executor recomputes from the written
    files, not from the raw feeds) and lets several branches share one result.
    """
    spark = spark or df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which all executors share."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)]
