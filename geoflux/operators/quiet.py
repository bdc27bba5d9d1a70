"""Day statistics and quiet-day selection.

``deltaH`` (mean absolute change between consecutive valued points of a day)
ranks days by magnetic activity; the calmest days of each calendar month are
the quiet days that the daily curves and the linear model are fitted on.
Windows are partitioned by (station, day) for minutes and by (station, hour) for samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import utc_day

RANK_DECIMALS = 6


def daily_activity(minutes: DataFrame, min_points: int = 1200, t: str = "minute", v: str = "h") -> DataFrame:
    """``station, day, delta_h, n`` for days with at least ``min_points`` valued points."""
    d = minutes.where(F.col(v).isNotNull()).withColumn("day", utc_day(t))
    w = Window.partitionBy("station", "day").orderBy(t)
    d = d.withColumn("_d", F.abs(F.col(v) - F.lag(v).over(w)))
    return (d.groupBy("station", "day").agg(F.avg("_d").alias("delta_h"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_points))


def daily_activity_weighted(series: DataFrame, min_points: int = 1200) -> DataFrame:
    """``daily_activity`` over a weighted series (``time, h, w``): a row of weight w is w equal points.

    Repeated points differ by 0, so ``delta_h = sum|diff| / (sum(w) - 1)``.
    """
    d = series.where(F.col("h").isNotNull()).withColumn("_hour", F.date_trunc("hour", "time"))
    w = Window.partitionBy("station", "_hour").orderBy("time")
    d = d.withColumn("_d", F.abs(F.col("h") - F.lag("h").over(w)))
    hours = d.groupBy("station", "_hour").agg(
        F.sum("_d").alias("_s"), F.sum("w").alias("_n"), F.sum(F.col("w") * F.col("h")).alias("_sh"),
        F.min_by("h", "time").alias("_first"), F.max_by("h", "time").alias("_end")).withColumn("day", utc_day("_hour"))
    before = F.lag("_end").over(Window.partitionBy("station", "day").orderBy("_hour"))
    hours = hours.withColumn("_step", F.abs(F.col("_first") - before))  # from the last value of the hour before
    agg = hours.groupBy("station", "day").agg(
        F.sum(F.coalesce("_s", F.lit(0.0)) + F.coalesce("_step", F.lit(0.0))).alias("_s"),
        F.sum("_n").cast("long").alias("n"), F.sum("_sh").alias("_sh"))
    return (agg.where(F.col("n") >= min_points)
            .select("station", "day", (F.col("_s") / (F.col("n") - 1)).alias("delta_h"), "n",
                    (F.col("_sh") / F.col("n")).alias("h_mean")))


def quiet_days(daily: DataFrame, per_month: int = 5) -> DataFrame:
    """The ``per_month`` lowest-``deltaH`` days of each station and calendar month (rank from 1)."""
    d = daily.withColumn("month", F.trunc("day", "month"))
    w = Window.partitionBy("station", "month").orderBy(F.round("delta_h", RANK_DECIMALS), "day")
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_month)
            .withColumn("rank", F.col("rank").cast("int")))


def daily_mean(series: DataFrame) -> DataFrame:
    """Daily mean of H over a weighted one-second series; days without values are absent."""
    return (series.where(F.col("h").isNotNull()).groupBy("station", utc_day("time").alias("day"))
            .agg((F.sum(F.col("w") * F.col("h")) / F.sum("w")).alias("h_mean"),
                 F.sum("w").cast("long").alias("n")))


def last_complete_day(series: DataFrame, min_points: int = 1200) -> DataFrame:
    """Latest day per station whose one-second series holds ``min_points`` values."""
    per_day = (series.where(F.col("h").isNotNull()).groupBy("station", utc_day("time").alias("day"))
               .agg(F.sum("w").cast("long").alias("n_points")))
    return (per_day.where(F.col("n_points") >= min_points).groupBy("station")
            .agg(F.max_by(F.struct("day", "n_points"), "day").alias("b"))
            .select("station", "b.day", "b.n_points"))


def on_days(minutes: DataFrame, days: DataFrame, t: str = "minute") -> DataFrame:
    """Semi-join: keep rows whose (station, UTC day) is listed in ``days``."""
    d = days.select("station", "day").distinct()
    return minutes.withColumn("day", utc_day(t)).join(d, ["station", "day"], "left_semi")
