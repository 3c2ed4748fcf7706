"""Headerless tab-separated text in a legacy encoding (GB18030 by default).

Jobs exchange tables as text files with no header and no quoting; null is an
empty field.  Spark's CSV source reads and writes them directly once the
session allows non-UTF charsets (``spark.sql.legacy.javaCharsets``), which
``allow_legacy_charsets`` sets on the live session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENCODING = "GB18030"
_TEXT_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escape": "",
    "header": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def allow_legacy_charsets(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_encoded_table(df: DataFrame, path: str, encoding: str = ENCODING,
                        compression: str | None = "gzip") -> None:
    """Replace ``path`` with the rows of ``df`` as encoded, tab-separated text."""
    allow_legacy_charsets(df.sparkSession)
    writer = df.write.mode("overwrite").options(**_TEXT_OPTIONS).option("encoding", encoding)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_encoded_table(spark: SparkSession, path: str, schema: T.StructType,
                       encoding: str = ENCODING) -> DataFrame:
    """Read encoded tab-separated text (a file, folder or glob) with ``schema``."""
    allow_legacy_charsets(spark)
    return (spark.read.schema(schema).options(**_TEXT_OPTIONS).option("encoding", encoding)
            .option("mode", "PERMISSIVE").csv(path))
