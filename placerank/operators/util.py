"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.session import materialize


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup table only after checking its row count.

    Lookup tables (rules, radii, weights, readings) are fixed in size, but the
    check keeps a wrongly large input on the shuffle-join path instead of
    exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def large(df: DataFrame) -> DataFrame:
    """A table that grows with the data, for a join: Spark shuffles it and never broadcasts it.

    Spark judges by compressed size, and a table of few compressed megabytes can fill
    the driver's memory once its rows are laid out for a broadcast.
    """
    return df.hint("merge")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's position (long, from 1) in a total order of all rows.

    The sort is spread over partitions; a row's position is its place in its
    partition after the rows of the partitions before.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))  # the id holds the partition above 33 bits of row number
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows")).select(
        "_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return ordered.join(F.broadcast(parts), "_part").withColumn(name, place).drop("_at", "_part", "_before")


def first_of(rows: DataFrame, group: list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their position; Spark drops the others before the shuffle too."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= most)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    A small input stored as one Parquet row group is read by one task; CPU
    heavy per-row work after it (XML parsing) would then run on one core.
    Large inputs already arrive in many splits and are left as they are, so
    no shuffle is added where the scan is parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
