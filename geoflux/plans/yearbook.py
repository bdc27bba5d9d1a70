"""Monthly means of the field, as observatory yearbooks give them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import minute_start, utc_day, valid
from geoflux.operators.quiet import RANK_DECIMALS, daily_activity


def declination_minutes(archive: DataFrame, vector: DataFrame, stations: DataFrame) -> DataFrame:
    """``station, minute, source, y``: minute means of the declination's deviation, by the source that H comes from."""
    cut = stations.select("station", "cutover")
    old = archive.join(cut, "station").where(F.col("time") < F.col("cutover")).withColumn("source", F.lit("archive"))
    new = (vector.where("time is not null").join(cut, "station", "left")
           .where(F.col("cutover").isNull() | (F.col("time") >= F.col("cutover"))).withColumn("source", F.lit("sensor")))
    columns = ["station", minute_start("time").alias("minute"), "source", valid("y").alias("y")]
    return (old.select(*columns).unionByName(new.select(*columns)).where("y is not null")
            .groupBy("station", "minute", "source").agg(F.avg("y").alias("y")))


def monthly_means(minutes: DataFrame, declination: DataFrame, baseline: DataFrame, per_month: int = 5,
                  min_points: int = 1200) -> DataFrame:
    """Mean H and declination of each station and month over all its days, the quietest and the most disturbed ones.

    ``minutes`` is the spliced minute series (``station, minute, h, source``), read twice. Every day weighs the same.
    Days without a declination are left out of ``d`` alone.
    """
    valued = minutes.where("h is not null").join(declination, ["station", "minute", "source"], "left")
    means = valued.groupBy("station", utc_day("minute").alias("day")).agg(F.avg("h").alias("h"), F.avg("y").alias("y"))
    month = Window.partitionBy("station", "month")
    activity = F.round("delta_h", RANK_DECIMALS)
    days = daily_activity(minutes, min_points).withColumn("month", F.trunc("day", "month"))
    days = days.withColumn("calm", F.row_number().over(month.orderBy(activity, "day"))).withColumn(
        "wild", F.row_number().over(month.orderBy(activity.desc(), "day")))
    sets = F.array(F.lit("all"), F.when(F.col("calm") <= per_month, F.lit("quiet")), F.when(F.col("wild") <= per_month, F.lit("disturbed")))
    listed = days.withColumn("day_set", F.explode(sets)).where("day_set is not null").join(means, ["station", "day"])
    found = listed.groupBy("station", "month", "day_set").agg(
        F.count("*").cast("int").alias("n_days"), F.avg("h").alias("h"), F.avg("y").alias("_y"))
    return found.join(baseline.select("station", "d0_min"), "station", "left").select(
        "station", "month", "day_set", "n_days", "h", ((F.col("d0_min") + F.col("_y")) / 60).alias("d"))
