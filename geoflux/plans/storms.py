"""Storms in the hourly Dst index, and how the stations' own records compare with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.functions.values import minute_start, valid
from geoflux.operators import spectral as SP
from geoflux.operators.kindex import newest_closes

STORM_DST = -50       # nT; hours at or below it belong to a storm
JOIN_HOURS = 24       # storm hours at most this far apart are one storm
LAST_K_HOURS = 4      # a storm's K closes end before this many hours after its last hour


def storms(dst: DataFrame, threshold: int = STORM_DST, join_hours: int = JOIN_HOURS) -> DataFrame:
    """``storm_start, storm_end, peak, min_dst, n_hours`` of every storm in hourly ``dst(time, dst)``."""
    # A session ends where the gap is reached, so one second more keeps hours exactly join_hours apart together.
    session = F.session_window("time", f"{join_hours * 3600 + 1} seconds")
    low = dst.where(F.col("dst") <= threshold).groupBy(session.alias("storm")).agg(
        F.min("time").alias("storm_start"), F.max("time").alias("storm_end"),
        F.min(F.struct("dst", "time")).alias("lowest"), F.count("*").cast("int").alias("n_hours"))
    return low.select("storm_start", "storm_end", F.col("lowest.time").alias("peak"),
                      F.col("lowest.dst").cast("int").alias("min_dst"), "n_hours")


def storm_report(dst: DataFrame, k_rows: DataFrame, stations: DataFrame, threshold: int = STORM_DST,
                 join_hours: int = JOIN_HOURS) -> DataFrame:
    """Every storm with the highest K that each station reached during it; NULL where it has none.

    Storms are few (Dst is one value an hour for the whole Earth), so they are turned into a list that every
    station's row gets. K rows are found by their close, which is a whole hour, not by a range join.
    """
    found = storms(dst, threshold, join_hours).orderBy("storm_start").collect()
    schema = "storm_start timestamp, storm_end timestamp, peak timestamp, min_dst int, n_hours int"
    listed = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in row.asDict().items()]) for row in found]).cast(
        f"array<struct<{schema.replace(' ', ': ').replace(',: ', ', ')}>>")
    rows = stations.select("station", F.explode(listed).alias("storm")).select("storm.*", "station")
    hours = F.sequence(F.col("storm_start") + F.expr("INTERVAL 1 HOUR"),
                       F.col("storm_end") + F.expr(f"INTERVAL {LAST_K_HOURS - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    highest = (rows.select("storm_start", "station", F.explode(hours).alias("close"))
               .join(newest_closes(k_rows), ["station", "close"])
               .groupBy("storm_start", "station").agg(F.max("k_est").alias("k_max")))
    return rows.join(highest, ["storm_start", "station"], "left").select(
        "storm_start", "storm_end", "peak", "min_dst", "n_hours", "station", "k_max")


def hourly_disturbance(history: DataFrame, stations: DataFrame) -> DataFrame:
    """``station, time, dist, index``: hourly means of the disturbance in nT and of its latitude-scaled value.

    Both come from stored minute residuals. Minutes that were only filled in for the decomposition do not count.
    Stations with less than a day of values or without a geomagnetic latitude are absent.
    """
    minutes = history.groupBy("station", minute_start("time").alias("minute")).agg(F.avg(valid("e_avg")).alias("e_avg"))
    known = stations.where("geomag_lat_deg is not null")
    series = SP.residual_series(minutes.join(known, "station", "left_semi"))
    dlat = SP.disturbance_dlat(SP.band_decomposition(series), known).where("not filled")
    return dlat.groupBy("station", F.date_trunc("hour", "minute").alias("time")).agg(
        F.avg("dist").alias("dist"), F.avg("dlat").alias("index"))


def network_disturbance_index(history: DataFrame, stations: DataFrame, dst: DataFrame, max_lat: float = 45) -> DataFrame:
    """An hourly ring-current index from all stations up to ``max_lat`` degrees of geomagnetic latitude, beside Dst.

    The mean disturbance of the stations that have the hour is divided by the mean cosine of their latitudes. Nearer
    to the poles, auroral currents prevail.
    """
    near = stations.where(F.abs("geomag_lat_deg") <= max_lat)
    values = hourly_disturbance(history, near).join(near.select("station", "geomag_lat_deg"), "station")
    index = values.groupBy("time").agg(F.count("*").cast("int").alias("n_stations"), (
        F.avg("dist") / F.avg(F.cos(F.radians("geomag_lat_deg")))).alias("network_index"))
    return index.join(dst.select("time", F.col("dst").cast("int").alias("dst")), "time", "left").withColumnRenamed("time", "hour")


def local_index_check(history: DataFrame, stations: DataFrame, dst: DataFrame) -> DataFrame:
    """Error of each station's local index against Dst by month, over the hours that have both."""
    both = hourly_disturbance(history, stations).join(dst.select("time", F.col("dst").cast("double").alias("dst")), "time")
    error = F.col("index") - F.col("dst")
    varies = (F.min("index") < F.max("index")) & (F.min("dst") < F.max("dst"))
    return both.groupBy("station", F.trunc("time", "month").alias("month")).agg(
        F.count("*").cast("int").alias("n_hours"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(varies, F.covar_pop("index", "dst") / (F.stddev_pop("index") * F.stddev_pop("dst"))).alias("correlation"))
