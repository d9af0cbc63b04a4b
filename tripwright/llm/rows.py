"""Identity of rows without a trusted key, and running totals of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.staging import staged


def row_identity(df: DataFrame, columns: list[str], key: str, copy: str) -> DataFrame:
    """df with two columns that tell all its rows apart and are the same on every read.

    key is a hash of the columns; copy numbers rows that agree in them, from 1. Any two
    such rows are alike, so it doesn't matter which gets which number.
    """
    hashed = df.withColumn(key, F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]))
    return hashed.withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0))))


def running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """df with the sum of `value` over all earlier rows of the group, in order of chunk, then `order`.

    A group may hold most rows: it is summed by chunk, and only rows of one chunk are
    ordered together. Chunks have to be cut finely enough to fit a task.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
            .select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(within), F.lit(0))
    return df.withColumn("_inside", inside).join(sums, [group, chunk]).withColumn(out, F.col("_inside") + F.col("_before")).drop("_inside", "_before")


def numbered(df: DataFrame, group: str, order: list[str], place: str, size: str) -> DataFrame:
    """df with each row's place in its group, from 0 in the order of columns `order`, and the group's size.

    Rows are cut into ranges of near equal size, whatever their keys, and written so; then only
    rows of one range are ordered together. Rows that tie in all of `order` are
    numbered in any order. group must not be null.
    """
    cut = staged(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (cut.groupBy(group, "_range").agg(F.count("*").alias("_n"))
             .select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(group)).alias(size)))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return (cut.withColumn("_inside", inside).join(sizes, [group, "_range"])
            .withColumn(place, F.col("_inside") + F.col("_before")).drop("_range", "_inside", "_before"))
