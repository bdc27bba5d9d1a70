"""K index: three-hour range of H after removing the regular daily curve.

Closes are rows, not loop iterations. Each sample is assigned to the (at most
three) hourly closes whose window holds it with a small ``explode`` and then
equi-joined to the pending closes, so windows are built for every station and
close in one plan without a range join. Despiking runs per (station, close),
so it sees only the window's own rows, as a live run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import minute_of_day, minute_start, valid
from geoflux.operators.series import dense_minutes, sensor_minutes

# Lower limits in nT of K = 1..9 when a station has none of its own.
DEFAULT_K_LIMITS = [3.5, 7.0, 14.0, 28.0, 49.0, 84.0, 140.0, 231.0, 350.0]
WINDOW_MINUTES = 180


def pending_closes(stations: DataFrame, k_table: DataFrame | None, start, end, step_hours: int = 3,
                   recalculate: bool = False) -> DataFrame:
    """Closes every ``step_hours`` from the floored start hour through the floored end, per station."""
    s = F.date_trunc("hour", F.lit(start).cast("timestamp"))
    e = F.date_trunc("hour", F.lit(end).cast("timestamp"))
    closes = stations.select("station", F.explode(
        F.sequence(s, e, F.expr(f"INTERVAL {int(step_hours)} HOURS"))).alias("close"))
    if recalculate or k_table is None:
        return closes
    stored = k_table.select("station", F.date_trunc("hour", "time_calc").alias("close"))
    return closes.join(stored, ["station", "close"], "left_anti")


def _assign_closes(df: DataFrame, t: str, closes: DataFrame) -> DataFrame:
    """Pair rows with every close whose window (``close - 179 min .. close``) holds their minute."""
    tm = minute_start(t)
    first = F.date_trunc("hour", tm + F.expr("INTERVAL 59 MINUTES"))
    last = F.date_trunc("hour", tm + F.expr(f"INTERVAL {WINDOW_MINUTES - 1} MINUTES"))
    df = df.withColumn("close", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
    return df.join(closes.select("station", "close"), ["station", "close"])


def window_minutes(closes: DataFrame, vector: DataFrame, archive: DataFrame, stations: DataFrame,
                   baseline: DataFrame, min_samples: int = 20, use_hampel: bool = True,
                   first_close=None, last_close=None) -> DataFrame:
    """Spliced minute H of every close's window: ``station, close, minute, h`` on a dense grid.

    ``first_close``/``last_close`` (when known) bound the sample scans so the
    time filter reaches the Parquet reader.
    """
    cut = stations.select("station", "cutover")
    if first_close is not None and last_close is not None:
        lo = F.lit(first_close).cast("timestamp") - F.expr(f"INTERVAL {WINDOW_MINUTES - 1} MINUTES")
        hi = F.lit(last_close).cast("timestamp") + F.expr("INTERVAL 1 MINUTE")
        vector = vector.where((F.col("time") >= lo) & (F.col("time") < hi))
        archive = archive.where((F.col("time") >= lo) & (F.col("time") < hi))
    v = (vector.where(F.col("time").isNotNull())
         .select("station", "time", "received_at", valid("x").alias("x")).where(F.col("x").isNotNull())
         .join(cut, "station", "left").where(F.col("cutover").isNull() | (F.col("time") >= F.col("cutover")))
         .drop("cutover"))
    v = _assign_closes(v, "time", closes)
    sens = sensor_minutes(v, baseline, ["station", "close"], min_samples, use_hampel).select(
        "station", "close", "minute", F.col("h").alias("h_s"), F.lit(True).alias("_has_s"))
    a = (archive.join(cut.where(F.col("cutover").isNotNull()), "station")
         .where(F.col("time").isNotNull() & (F.col("time") < F.col("cutover"))).drop("cutover"))
    a = _assign_closes(a, "time", closes)
    arch = _archive_minutes_by_close(a, baseline)
    both = arch.join(sens, ["station", "close", "minute"], "full")
    spliced = both.select("station", "close", "minute",
                          F.when(F.col("_has_s"), F.col("h_s")).otherwise(F.col("h_a")).alias("h"))
    return dense_minutes(spliced, "h", keys=("station", "close")).select("station", "close", "minute", "h")


def _archive_minutes_by_close(a: DataFrame, baseline: DataFrame) -> DataFrame:
    a = a.join(baseline.select("station", "h0"), "station", "left")
    value = F.coalesce(valid("h"), F.col("h0") + valid("x"))
    return a.groupBy("station", "close", minute_start("time").alias("minute")).agg(F.avg(value).alias("h_a"))


def sr_residual(windows: DataFrame, close_runs: DataFrame, curves: DataFrame) -> DataFrame:
    """``RH = H - SR_H`` for every window minute; ``close_runs``: station, close, run_id.

    ``curves``: ``station, run_id, minute_of_day, sr_h`` (1,440 rows per run).
    """
    w = (windows.join(close_runs.select("station", "close", "run_id"), ["station", "close"], "left")
         .withColumn("minute_of_day", minute_of_day("minute")))
    c = curves.select("station", "run_id", "minute_of_day", "sr_h")
    j = w.join(c, ["station", "run_id", "minute_of_day"], "left")
    return j.select("station", "close", "minute", "minute_of_day", "h", "sr_h",
                    (F.col("h") - F.col("sr_h")).alias("rh"), "run_id")


def k_range(closes: DataFrame, residual: DataFrame, close_runs: DataFrame, min_valid: int = 120) -> DataFrame:
    """Range of RH per close with status ``ok``, ``warming_up``, ``empty`` or ``no_sr``."""
    agg = residual.groupBy("station", "close").agg(
        F.count(F.lit(1)).alias("_n_min"), F.count("rh").alias("_n_valid"),
        (F.max("rh") - F.min("rh")).alias("_range"))
    j = (closes.select("station", "close")
         .join(close_runs.select("station", "close", "run_id"), ["station", "close"], "left")
         .join(agg, ["station", "close"], "left"))
    n_valid = F.coalesce("_n_valid", F.lit(0)).cast("int")
    status = (F.when(F.col("run_id").isNull(), F.lit("no_sr"))
              .when(F.coalesce("_n_min", F.lit(0)) == 0, F.lit("empty"))
              .when(n_valid < min_valid, F.lit("warming_up")).otherwise(F.lit("ok")))
    return j.select("station", "close", status.alias("status"), n_valid.alias("n_valid_h"),
                    F.when(status == "ok", F.col("_range")).alias("range_h"),
                    F.when(status == "ok", F.lit(0)).otherwise(F.lit(1)).alias("qc_flag"))


def k_scale(ranges: DataFrame, stations: DataFrame, default_limits=None) -> DataFrame:
    """K = number of the station's nine lower limits that the range reaches; NULL range stays NULL."""
    lim = F.coalesce(F.col("k_limits"), F.array(*[F.lit(float(x)) for x in (default_limits or DEFAULT_K_LIMITS)]))
    j = ranges.join(stations.select("station", "k_limits"), "station", "left")
    k = F.when(F.col("range_h").isNotNull(),
               F.size(F.filter(lim, lambda b: F.col("range_h") >= b))).cast("int")
    return j.withColumn("k_est", k).drop("k_limits")


def window_coverage(windows: DataFrame, stations: DataFrame, close) -> DataFrame:
    """Valid minutes of each station's window ending at ``close``, their ratio and values."""
    agg = (windows.where(F.col("h").isNotNull()).groupBy("station")
           .agg(F.sort_array(F.collect_list(F.struct("minute", "h"))).alias("_v")))
    j = stations.select("station").join(agg, "station", "left")
    vals = F.coalesce(F.col("_v.h"), F.array().cast("array<double>"))
    return j.select(
        "station", F.lit(close).cast("timestamp").alias("close"),
        F.size(vals).cast("int").alias("n_valid"), (F.size(vals) / F.lit(float(WINDOW_MINUTES))).alias("ratio"),
        vals.alias("h_values"),
        F.element_at("_v", 1)["minute"].alias("first_minute"),
        F.element_at("_v", -1)["minute"].alias("last_minute"))


def k_rows(kr: DataFrame, close_runs: DataFrame) -> DataFrame:
    """Full K rows (all 16 written columns plus status) from scaled ranges and run provenance."""
    j = kr.join(close_runs, ["station", "close"], "left")
    return j.select(
        "station", F.col("close").alias("time_calc"),
        (F.col("close") - F.expr(f"INTERVAL {WINDOW_MINUTES - 1} MINUTES")).alias("window_start"),
        F.col("close").alias("window_end"),
        "range_h", F.lit(None).cast("double").alias("range_d"), F.col("range_h").alias("range_used"),
        F.lit("H").alias("component_used"), F.col("k_est").cast("int"), F.col("qc_flag").cast("int"),
        F.col("n_valid_h").cast("int"), F.lit(None).cast("int").alias("n_valid_d"),
        "sr_start", (F.col("sr_end") - F.expr("INTERVAL 1 MINUTE")).alias("sr_end"),
        F.col("quiet_days_used").cast("int"), F.col("run_id").alias("sr_run_id"),
        F.col("sr_months_used").cast("int"), "status")


def latest_k(k_table: DataFrame, n: int = 24) -> DataFrame:
    w = Window.partitionBy("station").orderBy(F.col("time_calc").desc())
    return (k_table.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("station", F.col("rank").cast("int"), "time_calc", "k_est", "range_h", "qc_flag",
                    "n_valid_h", "sr_run_id"))


def newest_closes(k_rows: DataFrame) -> DataFrame:
    """``station, close, k_est``: the latest row of each close, which is ``time_calc`` cut to the hour."""
    return (k_rows.groupBy("station", F.date_trunc("hour", "time_calc").alias("close"))
            .agg(F.max(F.struct("created_at", "k_est")).alias("r")).select("station", "close", "r.k_est"))


def k_daily_summary(k_rows: DataFrame) -> DataFrame:
    """The eight three-hourly K values of each station and UTC day, in order, and their sum.

    A value belongs to the three hours that end at its close, so the close at 00:00 is the last value of
    the day before. Hourly closes in between do not count; of rows computed again for a close, the
    latest does. A missing value is NULL, and then so is the sum.
    """
    newest = newest_closes(k_rows).where(F.hour("close") % 3 == 0)
    begin = F.col("close") - F.expr("INTERVAL 3 HOURS")
    days = (newest.groupBy("station", F.to_date(begin).alias("day"))
            .agg(F.map_from_entries(F.collect_list(F.struct((F.hour(begin) / 3).cast("int").alias("place"),
                                                            F.col("k_est").alias("k")))).alias("k")))
    values = F.array(*[F.try_element_at("k", F.lit(i)) for i in range(8)]).cast("array<int>")
    days = days.select("station", "day", values.alias("k_values"))
    known = F.filter("k_values", lambda v: v.isNotNull())
    total = F.aggregate("k_values", F.lit(0).cast("long"), lambda a, v: a + v)  # NULL as soon as one is
    return days.select("station", "day", "k_values", F.size(known).alias("n_values"), total.alias("k_sum"))
