"""Landing raw variometer samples into a clean, partitioned sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.functions.values import valid

EARLIEST = "2000-01-01 00:00:00"
LATEST = "2100-01-01 00:00:00"


def quarantine_reason(time: str = "time"):
    """Why a sample cannot be used, or NULL when it can."""
    t = F.col(time)
    return (F.when(t.isNull(), F.lit("null_time"))
            .when((t < F.lit(EARLIEST).cast("timestamp")) | (t >= F.lit(LATEST).cast("timestamp")),
                  F.lit("time_out_of_range")))


SAMPLES = ("x double, y double, z double, time timestamp, received_at timestamp, "
           "station string, day date, delivery string")


def vector_ingest(vector: DataFrame, out_path: str, quarantine_path: str, delivery: str = "first") -> DataFrame:
    """Write usable samples partitioned by (station, day) and the rest to a quarantine with a reason.

    Each ``delivery`` has partitions of its own, which a rerun of it replaces; so
    a resumed run gives the same table, and a later delivery for the same day
    adds to the earlier ones. Returns the samples of all deliveries.
    """
    tagged = vector.withColumn("reason", quarantine_reason()).withColumn("delivery", F.lit(delivery))
    good = tagged.where(F.col("reason").isNull()).select(
        "station", "time", valid("x").alias("x"), valid("y").alias("y"), valid("z").alias("z"), "received_at",
        F.to_date("time").alias("day"), "delivery")
    (good.repartition("station", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("station", "day", "delivery").parquet(out_path))
    (tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("reason", "delivery").parquet(quarantine_path))
    return vector.sparkSession.read.schema(SAMPLES).parquet(out_path).select("station", "time", "x", "y", "z", "received_at", "day")
