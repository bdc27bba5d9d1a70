"""Minute and second series: resampling, archive scans, upsampling, splicing, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import in_range, minute_start, ts, utc_day, valid
from geoflux.operators.despike import despike, hampel
from geoflux.operators.grid import by_instant, on_minute_grid

HAMPEL_WINDOW = 9  # rows on each side of a sample in its despiking frame


def resample_minute(vector: DataFrame, start=None, end=None, min_samples: int = 20) -> DataFrame:
    """Minute means of dH on a dense grid from each station's first to last valued minute."""
    v = (vector.where(in_range(F.col("time"), start, end))
         .select("station", "time", valid("x").alias("x")).where(F.col("x").isNotNull()))
    per_min = v.groupBy("station", minute_start("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("_mean"))
    bounds = per_min.groupBy("station").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    return on_minute_grid(per_min, bounds, ["station"], "lo", "hi").select(
        "station", "minute", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") >= min_samples, F.col("_mean")).alias("x_mean"))


def scan_minute_archive(archive: DataFrame, baseline: DataFrame, start=None, end=None,
                        inclusive_end: bool = False) -> DataFrame:
    """Archive minutes of absolute H: ``h`` when valid, else ``h0 + x``, repeated minutes averaged."""
    a = archive.where(in_range(F.col("time"), start, end, inclusive_end))
    a = a.join(baseline.select("station", "h0"), "station", "left")
    value = F.coalesce(valid("h"), F.col("h0") + valid("x"))
    # Nearly every minute has one row, so they are grouped after the shuffle only.
    a = a.select("station", minute_start("time").alias("minute"), value.alias("h")).repartition("station", "minute")
    return a.groupBy("station", "minute").agg(F.avg("h").alias("h"), F.count(F.lit(1)).alias("n_rows"))


def upsample_seconds(minutes: DataFrame) -> DataFrame:
    """Repeat each minute value over its 60 seconds on a dense grid; the last minute gives one row.

    ``minutes`` has ``station, minute, h`` (minutes with archive rows).
    """
    dense = dense_minutes(minutes, "h", keep_all=True)
    return dense.select(
        "station",
        F.explode(F.when(F.col("last"), F.array(F.col("minute")))
                  .otherwise(F.sequence(F.col("minute"), F.col("minute") + F.expr("INTERVAL 59 SECONDS"),
                                        F.expr("INTERVAL 1 SECOND")))).alias("time"),
        "h")


def dense_minutes(minutes: DataFrame, value: str, keep_all: bool = False, keys=("station",)) -> DataFrame:
    """Re-grid minute rows densely between the first and last minute of each key.

    With ``keep_all`` the bounds are the first/last minute present; otherwise
    the first/last minute whose ``value`` is not NULL. ``last`` marks the last one.
    """
    keys = list(keys)
    src = minutes if keep_all else minutes.where(F.col(value).isNotNull())
    bounds = src.groupBy(*keys).agg(F.min("minute").alias("_lo"), F.max("minute").alias("_hi"))
    return on_minute_grid(minutes, bounds, keys, "_lo", "_hi")


# ------------------------------------------------------------------ splicing
def _cutover(stations: DataFrame) -> DataFrame:
    return stations.select("station", "cutover")


def sensor_minutes(samples: DataFrame, baseline: DataFrame, keys: list[str], min_samples: int = 20,
                   use_hampel: bool = True, window: int = HAMPEL_WINDOW, n_sigmas: float = 6.0) -> DataFrame:
    """Despiked, gated minute H of sensor samples (``keys..., time, received_at, x`` with valid x)."""
    if use_hampel:
        s = despike(hampel(samples, keys, window=window, n_sigmas=n_sigmas, columns=[*keys, "time", "x", "median", "isolated"]))
    else:
        s = samples.withColumn("x_clean", F.col("x"))
    per_min = s.groupBy(*keys, minute_start("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("x_clean").alias("_x"))
    per_min = per_min.join(baseline.select("station", "h0"), "station", "left")
    return per_min.select(*keys, "minute",
                          F.when(F.col("_n") >= min_samples, F.col("h0") + F.col("_x")).alias("h"))


def _first_rows(samples: DataFrame, order: list, n: int = HAMPEL_WINDOW + 1) -> DataFrame:
    """Each station's first ``n`` rows; every task passes on no more than that."""
    w = Window.partitionBy("station").orderBy(*order)
    return samples.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def splice_minute(archive: DataFrame, vector: DataFrame, stations: DataFrame, baseline: DataFrame,
                  start=None, end=None, min_samples: int = 20, use_hampel: bool = True,
                  dense: bool = True, whole_frames: bool = False) -> DataFrame:
    """Minute H for K: archive before each station's cutover, despiked sensor minutes from it.

    Columns ``station, minute, h, source``. With ``dense`` the series is on a
    full minute grid between the first and last valued minute of a station;
    without it only minutes that hold data are returned (what day statistics need).
    With ``whole_frames`` the few samples next to a range of whole minutes take part in the despiking, so
    its values are those of the unbounded series; they are searched for without shuffling the others.
    """
    cut = _cutover(stations)
    a = archive.join(cut.where(F.col("cutover").isNotNull()), "station")
    a = a.where(in_range(F.col("time"), start, end) & (F.col("time") < F.col("cutover")))
    arch = scan_minute_archive(a.drop("cutover"), baseline).select(
        "station", "minute", F.col("h").alias("h_a"))
    v = vector.where(F.col("time").isNotNull()).join(cut, "station", "left").where(
        F.col("cutover").isNull() | (F.col("time") >= F.col("cutover")))
    every = v.select("station", "time", "received_at", valid("x").alias("x")).where(F.col("x").isNotNull())
    v = every.where(in_range(F.col("time"), start, end))
    if whole_frames and use_hampel:
        order = [F.col("time"), F.col("received_at"), F.col("x")]
        if start is not None:
            v = v.unionByName(_first_rows(every.where(F.col("time") < ts(start)), [c.desc() for c in order]))
        if end is not None:
            v = v.unionByName(_first_rows(every.where(F.col("time") >= ts(end)), order))
    sens = sensor_minutes(v, baseline, ["station"], min_samples, use_hampel).where(
        in_range(F.col("minute"), start, end) if whole_frames else F.lit(True)).select(
        "station", "minute", F.col("h").alias("h_s"), F.lit(True).alias("_has_s"))
    both = arch.join(sens, ["station", "minute"], "full")
    out = both.select(
        "station", "minute",
        F.when(F.col("_has_s"), F.col("h_s")).otherwise(F.col("h_a")).alias("h"),
        F.when(F.col("_has_s"), F.lit("sensor")).otherwise(F.lit("archive")).alias("_src"))
    out = out.select("station", "minute", "h", F.when(F.col("h").isNotNull(), F.col("_src")).alias("source"))
    if not dense:
        return out
    return dense_minutes(out, "h").select("station", "minute", "h", "source")


def _bounded(df: DataFrame, start, end, bounds: DataFrame | None) -> DataFrame:
    """Closed time range: global ``[start, end]`` or per-station ``bounds(station, lo, hi)``."""
    df = df.where(in_range(F.col("time"), start, end, inclusive_end=True))
    if bounds is not None:
        df = (df.join(F.broadcast(bounds.select("station", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))), "station")
              .where((F.col("time") >= F.col("_lo")) & (F.col("time") <= F.col("_hi"))).drop("_lo", "_hi"))
    return df


def splice_second_weighted(archive: DataFrame, vector: DataFrame, stations: DataFrame, baseline: DataFrame,
                           start=None, end=None, bounds: DataFrame | None = None) -> DataFrame:
    """The one-second H series in compact form: ``station, time, h, w, source``.

    An archive minute stands for its 60 repeated seconds with weight ``w = 60``
    (the last archive minute in range has ``w = 1``); a sensor instant has
    ``w = 1``. Every day statistic and the least-squares fit are weighted sums,
    so they equal those over the expanded series without a 60x explosion.
    NULL archive minutes are omitted (they only give NULL seconds). The range
    is closed, global or per station (``bounds``).
    """
    cut = _cutover(stations)
    a = archive.join(cut.where(F.col("cutover").isNotNull()), "station")
    a = _bounded(a, start, end, bounds).where(F.col("time") <= F.col("cutover") - F.expr("INTERVAL 1 SECOND"))
    arch = scan_minute_archive(a.drop("cutover"), baseline).select("station", "minute", "h")
    # One small row for each station; a window or a shuffle by station would put its whole archive into one task.
    last = a.groupBy("station").agg(F.max(minute_start("time")).alias("_last"))
    arch = (arch.join(F.broadcast(last), "station")
            .withColumn("w", F.when(F.col("minute") == F.col("_last"), F.lit(1)).otherwise(F.lit(60)))
            .where(F.col("h").isNotNull())
            .select("station", F.col("minute").alias("time"), "h", "w", F.lit("archive").alias("source")))
    v = vector.join(cut, "station", "left")
    v = _bounded(v, start, end, bounds).where(F.col("cutover").isNull() | (F.col("time") >= F.col("cutover")))
    sens = (by_instant(v).agg(F.avg(valid("x")).alias("_x"))
            .join(baseline.select("station", "h0"), "station", "left")
            .select("station", "time", (F.col("h0") + F.col("_x")).alias("h"), F.lit(1).alias("w"),
                    F.lit("sensor").alias("source")))
    return arch.unionByName(sens)


def splice_second(archive: DataFrame, vector: DataFrame, stations: DataFrame, baseline: DataFrame,
                  start=None, end=None) -> DataFrame:
    """One-second H series for the linear model: upsampled archive, then de-duplicated sensor.

    A station's last archive minute begins before its cutover and gives one second only, so no second comes from both.
    """
    cut = _cutover(stations)
    a = archive.join(cut.where(F.col("cutover").isNotNull()), "station")
    a = a.where(in_range(F.col("time"), start, end, inclusive_end=True)
                & (F.col("time") <= F.col("cutover") - F.expr("INTERVAL 1 SECOND")))
    arch = upsample_seconds(scan_minute_archive(a.drop("cutover"), baseline)).withColumn(
        "source", F.lit("archive"))
    v = vector.join(cut, "station", "left").where(
        in_range(F.col("time"), start, end, inclusive_end=True)
        & (F.col("cutover").isNull() | (F.col("time") >= F.col("cutover"))))
    sens = (by_instant(v).agg(F.avg(valid("x")).alias("_x"))
            .join(baseline.select("station", "h0"), "station", "left")
            .select("station", "time", (F.col("h0") + F.col("_x")).alias("h"),
                    F.lit("sensor").alias("source")))
    return arch.unionByName(sens)


# ------------------------------------------------------------------ gap filling
def next_valued(df: DataFrame, keys: list[str], t: str, v: str) -> DataFrame:
    """Add ``_nt, _nv``: time and value of the next row of the same key.

    Bucketed by day so long series never sit in one task: ``lead`` inside a
    day, and the first row of the next non-empty day for a day's last row.
    """
    d = df.withColumn("_day", utc_day(t))
    w = Window.partitionBy(*keys, "_day").orderBy(t)
    d = d.withColumn("_nt", F.lead(t).over(w)).withColumn("_nv", F.lead(v).over(w))
    firsts = d.groupBy(*keys, "_day").agg(F.min_by(F.struct(F.col(t).alias("t"), F.col(v).alias("v")), t).alias("_f"))
    wd = Window.partitionBy(*keys).orderBy("_day")
    firsts = firsts.select(*keys, "_day", F.lead("_f").over(wd).alias("_nf"))
    d = d.join(firsts, [*keys, "_day"], "left")
    return d.select(*[c for c in df.columns],
                    F.coalesce("_nt", "_nf.t").alias("_nt"),
                    F.when(F.col("_nt").isNotNull(), F.col("_nv")).otherwise(F.col("_nf.v")).alias("_nv"))


def interpolate_limited(minutes: DataFrame, value: str = "value", limit: int = 120,
                        keys=("station",)) -> DataFrame:
    """Fill the first ``limit`` minutes of each gap on the line to the gap's far end.

    ``minutes`` has ``keys..., minute, <value>`` with non-NULL values. Adds
    ``filled``; the rest of a long gap stays absent.
    """
    keys = list(keys)
    m = minutes.select(*keys, "minute", F.col(value).alias("_v"))
    n = next_valued(m, keys, "minute", "_v")
    gap = ((F.unix_seconds("_nt") - F.unix_seconds("minute")) / 60).cast("long")
    n = n.withColumn("_g", gap)
    fill_n = F.when(F.col("_g") > 1, F.least(F.col("_g") - 1, F.lit(limit))).otherwise(F.lit(0))
    steps = F.sequence(F.lit(0).cast("long"), fill_n.cast("long"))
    e = n.select(*keys, "minute", "_v", "_nv", "_g", F.explode(steps).alias("_j"))
    return e.select(
        *keys,
        (F.col("minute") + F.make_dt_interval(mins=F.col("_j").cast("int"))).alias("minute"),
        F.when(F.col("_j") == 0, F.col("_v"))
        .otherwise(F.col("_v") + (F.col("_nv") - F.col("_v")) * F.col("_j") / F.col("_g")).alias(value),
        (F.col("_j") > 0).alias("filled"))


def interpolate_both_array(arr_col: str, n: int):
    """Complete an array of ``n`` values: linear inside, nearest known value at the ends.

    Returns a Column holding the filled array. Index ``n-1`` and ``0`` are not neighbours.
    """
    y = F.col(arr_col)
    known = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.element_at(y, i + 1).isNotNull())

    def fill(i):
        prev = F.array_max(F.filter(known, lambda k: k <= i))
        nxt = F.array_min(F.filter(known, lambda k: k >= i))
        yp = F.element_at(y, prev + 1)
        yn = F.element_at(y, nxt + 1)
        inner = yp + (yn - yp) * (i - prev) / (nxt - prev)
        return (F.when(F.element_at(y, i + 1).isNotNull(), F.element_at(y, i + 1))
                .when(prev.isNull(), yn).when(nxt.isNull(), yp).otherwise(inner))

    return F.when(F.size(known) > 0, F.transform(F.sequence(F.lit(0), F.lit(n - 1)), fill))
