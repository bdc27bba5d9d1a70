"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(rows: DataFrame, keys: list[str], value: str, width: float = 0.0625) -> DataFrame:
    """``keys..., median, n``: the median of ``value`` in each group, exact, with the number of its values.

    Values are counted by buckets of ``width`` first. Only those in the one or two buckets that hold the middle
    are put in order, so no task sorts a whole group. NULL values do not count; keys must not be NULL.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.floor(F.col(value) / width).alias("_bucket"))
    group = Window.partitionBy(*keys)
    up_to = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_in"))
    buckets = buckets.withColumn("_before", F.sum("_in").over(up_to) - F.col("_in")).withColumn("n", F.sum("_in").over(group))
    # Places of the two middle values from 0; the same place if the number is odd.
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = buckets.where((F.col("_before") <= high) & (F.col("_before") + F.col("_in") > low)).drop("_in")
    counted = rows.join(middle, [*keys, "_bucket"]).groupBy(*keys, "_bucket", "_before", "n", "_v").agg(F.count("*").alias("_times"))
    end = F.col("_before") + F.sum("_times").over(Window.partitionBy(*keys, "_bucket").orderBy("_v"))
    counted = counted.withColumn("_end", end).withColumn("_begin", F.col("_end") - F.col("_times"))
    hits = sum(((F.col("_begin") <= place) & (place < F.col("_end"))).cast("int") for place in (low, high))
    return counted.groupBy(*keys).agg((F.sum(hits * F.col("_v")) / 2).alias("median"), F.first("n").alias("n"))
