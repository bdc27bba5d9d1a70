"""The regular daily curve (SR) used to take the daily variation out of H for K.

Per (station, day): choose the shortest look-back with enough quiet days, take
24 hourly anchors from those days (three levels of exact medians), fit 13
candidate curves through them (a periodic cubic spline, and least-squares
polynomials of degree 3-8 in two bases) and keep the best-scoring one.

Everything after the anchors works on 24- and 1,440-element arrays with
array functions and small matrix products, so each (station, day) is one row; the fits
run on Arrow batches of such rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.functions.values import utc_day
from geoflux.session import ship_package
from geoflux.operators.quiet import RANK_DECIMALS
from geoflux.operators.series import interpolate_both_array

MINUTES = 1440
MAX_MONTHS = 6                     # longest look-back
HOURS = 24
ANCHOR_MINUTE_OFFSET = 30          # anchor h sits at minute 60h + 30
DEGREES = list(range(3, 9))        # polynomial / Chebyshev degrees tried
ROUGHNESS_WEIGHT = 0.001
SCORE_DECIMALS = 9


# ------------------------------------------------------------------ look-back
def sr_lookback(days: DataFrame, daily: DataFrame, max_months: int = MAX_MONTHS, min_quiet: int = 3,
                per_month: int = 5) -> DataFrame:
    """Shortest look-back of 1..``max_months`` months holding ``min_quiet`` quiet days.

    ``days``: ``station, day``. ``daily``: eligible days ``station, day, delta_h``.
    Eligible days are grouped into one small array per (station, month), and
    each candidate look-back joins the months it spans on (station, month):
    an equi-join, never a range join over all day pairs.
    Returns ``station, day, status, months_used, sr_start, sr_end, n_quiet, quiet_days``.
    """
    months = (daily.withColumn("month", F.trunc("day", "month"))
              .groupBy("station", "month")
              .agg(F.collect_list(F.struct(F.round("delta_h", RANK_DECIMALS).alias("r"), "day")).alias("cands")))
    t = (days.select("station", "day").distinct()
         .withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(max_months))))
         .withColumn("_start", F.add_months("day", -F.col("m")))
         .withColumn("_end", F.date_add("day", 1)))
    t = t.withColumn("month", F.explode(F.sequence(F.trunc("_start", "month"), F.trunc("day", "month"),
                                                   F.expr("INTERVAL 1 MONTH"))))
    j = t.join(months, ["station", "month"])
    j = j.withColumn("_q", F.slice(F.sort_array(F.filter(
        "cands", lambda c: (c["day"] >= F.col("_start")) & (c["day"] < F.col("_end")))), 1, per_month))
    per_m = j.groupBy("station", "day", "m").agg(
        F.sum(F.size("_q")).alias("n_quiet"),
        F.flatten(F.collect_list(F.col("_q.day"))).alias("_qd"),
        F.first("_start").alias("_start"))
    best = (per_m.where(F.col("n_quiet") >= min_quiet).groupBy("station", "day")
            .agg(F.min_by(F.struct("m", "n_quiet", "_qd", "_start"), "m").alias("b")))
    out = days.select("station", "day").distinct().join(best, ["station", "day"], "left")
    ok = F.col("b").isNotNull()
    return out.select(
        "station", "day",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_sr")).alias("status"),
        F.col("b.m").cast("int").alias("months_used"),
        F.col("b._start").cast("timestamp").alias("sr_start"),
        F.when(ok, F.date_add("day", 1).cast("timestamp")).alias("sr_end"),
        F.col("b.n_quiet").cast("int").alias("n_quiet"),
        F.array_sort(F.col("b._qd")).alias("quiet_days"))


# ------------------------------------------------------------------ anchors
def day_profiles(minutes: DataFrame, days: DataFrame) -> DataFrame:
    """Per (station, day) listed in ``days``: the day's median H and 24 hourly medians of deviations."""
    m = (minutes.where(F.col("h").isNotNull()).withColumn("day", utc_day("minute"))
         .join(days.select("station", "day").distinct(), ["station", "day"], "left_semi"))
    med = m.groupBy("station", "day").agg(F.median("h").alias("day_median"))
    hourly = (m.join(med, ["station", "day"]).withColumn("hour", F.hour("minute"))
              .groupBy("station", "day", "hour").agg(F.median(F.col("h") - F.col("day_median")).alias("hv")))
    return med, hourly


def sr_anchors(lookback: DataFrame, minutes: DataFrame) -> DataFrame:
    """24 anchors, reference level and quiet-day count per (station, day) with status ok.

    Returns ``station, day, raw (array of 24, NULL where no data), anchors (filled), level, n_days``.
    """
    ok = lookback.where(F.col("status") == "ok").select(
        "station", "day", F.explode("quiet_days").alias("qday"))
    return anchors_of_profiles(lookback, *day_profiles(minutes, ok.select("station", F.col("qday").alias("day"))))


def anchors_of_profiles(lookback: DataFrame, med: DataFrame, hourly: DataFrame) -> DataFrame:
    """``sr_anchors`` from the profiles of all quiet days (see ``day_profiles``)."""
    ok = lookback.where(F.col("status") == "ok").select(
        "station", "day", F.explode("quiet_days").alias("qday"))
    lvl = (ok.join(med.withColumnRenamed("day", "qday"), ["station", "qday"], "left")
           .groupBy("station", "day").agg(F.median("day_median").alias("level"),
                                          F.count(F.lit(1)).cast("int").alias("n_days")))
    anchors = (ok.join(hourly.withColumnRenamed("day", "qday"), ["station", "qday"])
               .groupBy("station", "day", "hour").agg(F.median("hv").alias("a")))
    prof = anchors.groupBy("station", "day").agg(F.map_from_entries(F.collect_list(F.struct("hour", "a"))).alias("_m"))
    prof = prof.select("station", "day", F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                                                     lambda h: F.element_at("_m", h)).alias("raw"))
    out = lvl.join(prof, ["station", "day"], "left")
    return out.select("station", "day", "raw", interpolate_both_array("raw", HOURS).alias("anchors"),
                      "level", "n_days")


def anchors_long(anchors: DataFrame) -> DataFrame:
    """One row per (station, day, hour) of an anchors table."""
    return anchors.select("station", "day", "level", "n_days", F.posexplode("anchors").alias("hour", "anchor"),
                          "raw").select(
        "station", "day", F.col("hour").cast("int"), "anchor",
        F.element_at("raw", F.col("hour") + 1).isNull().alias("filled"), "level", "n_days")


# ------------------------------------------------------------------ candidate curves
def _spline_kernel() -> np.ndarray:
    """Inverse of the periodic (1, 4, 1) system of a 24-knot cubic spline, by index distance."""
    q = math.sqrt(3.0) - 2.0
    d = np.arange(HOURS)
    return (q ** d + q ** (HOURS - d)) / (2.0 * math.sqrt(3.0) * (1.0 - q ** HOURS))


def spline_values(y: np.ndarray) -> np.ndarray:
    """Periodic cubic spline through ``y[..., h]`` at minutes 60h+30, sampled at minutes 0..1439.

    Closed form: second derivatives ``M = G * r`` with ``r`` the scaled second
    differences and ``G`` the circulant inverse above (knot spacing 60).
    """
    y = np.asarray(y, dtype="float64")
    r = (np.roll(y, 1, axis=-1) - 2 * y + np.roll(y, -1, axis=-1)) / 600.0
    g = _spline_kernel()
    idx = (np.arange(HOURS)[:, None] - np.arange(HOURS)[None, :]) % HOURS
    mm = r @ g[idx].T
    m = np.arange(MINUTES)
    k = ((m - ANCHOR_MINUTE_OFFSET) % MINUTES) // 60
    u = ((m - ANCHOR_MINUTE_OFFSET) % 60) / 60.0
    k1 = (k + 1) % HOURS
    v = 1.0 - u
    return (v * y[..., k] + u * y[..., k1]
            + 600.0 * ((v ** 3 - v) * mm[..., k] + (u ** 3 - u) * mm[..., k1]))


def _lsq_operator(degree: int) -> np.ndarray:
    """Matrix (1440 x 24) of the least-squares polynomial fit of ``degree``, sampled at every minute.

    Built in the Chebyshev basis of ``u = 2m/1439 - 1`` (domain 0..1439) for
    conditioning; the fitted polynomial is the same in any basis.
    """
    x = np.arange(HOURS) * 60.0 + ANCHOR_MINUTE_OFFSET
    u = 2.0 * x / (MINUTES - 1) - 1.0
    pinv = np.linalg.pinv(np.polynomial.chebyshev.chebvander(u, degree))
    um = 2.0 * np.arange(MINUTES) / (MINUTES - 1) - 1.0
    return np.polynomial.chebyshev.chebvander(um, degree) @ pinv


MODEL_ORDER = ["spline"] + [f"poly_{k}" for k in DEGREES] + [f"cheb_{k}" for k in DEGREES]
_FAMILY = {"spline": 0, "poly": 1, "cheb": 2}

CURVE_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("family", T.IntegerType()),
    T.StructField("degree", T.IntegerType()),
    T.StructField("curve", T.ArrayType(T.DoubleType())),
    T.StructField("anchors", T.ArrayType(T.DoubleType())),
    T.StructField("level", T.DoubleType()),
    T.StructField("n_days", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("roughness", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])


def score_curves(curves: np.ndarray, anchors: np.ndarray):
    """RMSE at the anchor minutes, mean squared second difference, and their combined score."""
    at = curves[..., np.arange(HOURS) * 60 + ANCHOR_MINUTE_OFFSET]
    rmse = np.sqrt(np.mean((at - anchors) ** 2, axis=-1))
    d2 = curves[..., :-2] - 2 * curves[..., 1:-1] + curves[..., 2:]
    rough = np.mean(d2 ** 2, axis=-1)
    return rmse, rough, rmse + ROUGHNESS_WEIGHT * rough


FIT_ROWS = 64  # station days fitted at once; each gives 150 kB of curves


def _fit_batches(batches):
    ops = {k: _lsq_operator(k) for k in DEGREES}
    for pdf in (batch[i:i + FIT_ROWS] for batch in batches for i in range(0, len(batch), FIT_ROWS)):
        y = np.stack(pdf["anchors"].map(lambda a: np.asarray(a, dtype="float64")).to_numpy())
        fits = [("spline", 0, None, spline_values(y))]
        for k in DEGREES:
            c = y @ ops[k].T
            fits.append((f"poly_{k}", 1, k, c))
        for k in DEGREES:
            fits.append((f"cheb_{k}", 2, k, fits[DEGREES.index(k) + 1][3]))
        out = []
        for model, fam, deg, c in fits:
            rmse, rough, score = score_curves(c, y)
            out.append(pd.DataFrame({
                "station": pdf["station"].to_numpy(), "day": pdf["day"].to_numpy(), "model": model,
                "family": fam, "degree": deg, "curve": list(c), "anchors": list(y),
                "level": pdf["level"].to_numpy(), "n_days": pdf["n_days"].to_numpy(),
                "rmse": rmse, "roughness": rough, "score": score}))
        yield pd.concat(out, ignore_index=True)


def candidate_curves(anchors: DataFrame) -> DataFrame:
    """All 13 candidates per (station, day) with their scores.

    Every candidate is a fixed linear map of the 24 anchors (the anchor minutes
    never change), so the fits are two small matrix products per Arrow batch
    of (station, day) rows: a spline operator and six least-squares operators.
    """
    ship_package(anchors.sparkSession)
    base = anchors.where(F.col("anchors").isNotNull()).select("station", "day", "anchors", "level", "n_days")
    return base.mapInPandas(_fit_batches, CURVE_SCHEMA)


def curves_long(curves: DataFrame) -> DataFrame:
    return curves.select("station", "day", "model", "degree",
                         F.posexplode("curve").alias("minute_of_day", "value")).withColumn(
        "minute_of_day", F.col("minute_of_day").cast("int"))


def sr_scores(curves: DataFrame) -> DataFrame:
    """Anchor RMSE plus 0.001 x mean squared second difference, per candidate (computed with the fit)."""
    return curves


def sr_best_model(scored: DataFrame) -> DataFrame:
    """The winner per (station, day): lowest rounded score, then spline, poly, cheb, lower degree.

    Returns ``station, day, model, score, rmse, roughness, level, n_days, sr_curve`` where
    ``sr_curve`` is the winner's 1,440 values plus the level.
    """
    key = F.struct(F.round("score", SCORE_DECIMALS).alias("s"), F.col("family").alias("f"),
                   F.coalesce("degree", F.lit(0)).alias("d"))
    best = scored.groupBy("station", "day").agg(
        F.min_by(F.struct("model", "score", "rmse", "roughness", "level", "n_days", "curve"), key).alias("b"))
    return best.select("station", "day", "b.model", "b.score", "b.rmse", "b.roughness", "b.level", "b.n_days",
                       F.transform("b.curve", lambda v: v + F.col("b.level")).alias("sr_curve"))


def sr_build(lookback: DataFrame, best: DataFrame) -> DataFrame:
    """Summary per (station, day) of the look-back: winning model, scores, level, provenance."""
    j = lookback.join(best, ["station", "day"], "left")
    ok = (F.col("status") == "ok") & F.col("model").isNotNull()
    return j.select(
        "station", "day", F.when(ok, F.lit("ok")).otherwise(F.lit("no_sr")).alias("status"),
        F.when(ok, F.col("model")).alias("model"), F.when(ok, F.col("score")).alias("score"),
        F.when(ok, F.col("rmse")).alias("rmse"), F.when(ok, F.col("roughness")).alias("roughness"),
        F.when(ok, F.col("level")).alias("level"), F.when(ok, F.col("n_days")).alias("n_days"),
        F.when(ok, F.col("months_used")).alias("months_used"),
        F.when(ok, F.col("sr_start")).alias("sr_start"), F.when(ok, F.col("sr_end")).alias("sr_end"),
        F.when(ok, F.lit(13)).otherwise(F.lit(0)).alias("n_candidates"),
        F.when(ok, F.col("n_quiet")).alias("n_quiet"),
        F.when(ok, F.col("sr_curve")).alias("sr_curve"))
