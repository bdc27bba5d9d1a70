"""The linear quiet-day model ``I(m) = a0 + a1*m`` over the minute of day ``m``.

The fit is weighted least squares over all points of the quiet days, computed
from per-station sums in two passes (means first, then centred sums) so the
cancellation of the textbook normal equations never bites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.functions.values import minute_of_day


def fit_linear_model(points: DataFrame) -> DataFrame:
    """``station, a0, a1, n_points`` from weighted points ``station, time, h, w``."""
    p = points.where(F.col("h").isNotNull()).select(
        "station", minute_of_day("time").cast("double").alias("m"), "h", F.col("w").cast("double").alias("w"))
    means = p.groupBy("station").agg(
        (F.sum(F.col("w") * F.col("m")) / F.sum("w")).alias("_mm"),
        (F.sum(F.col("w") * F.col("h")) / F.sum("w")).alias("_mh"),
        F.countDistinct("m").alias("_nm"))
    c = p.join(means, "station")
    dm = F.col("m") - F.col("_mm")
    dh = F.col("h") - F.col("_mh")
    s = c.groupBy("station", "_mm", "_mh", "_nm").agg(
        F.sum(F.col("w") * dm * dm).alias("_sxx"), F.sum(F.col("w") * dm * dh).alias("_sxy"),
        F.sum("w").cast("long").alias("n_points"))
    a1 = F.col("_sxy") / F.col("_sxx")
    return (s.where(F.col("_nm") >= 2)
            .select("station", (F.col("_mh") - a1 * F.col("_mm")).alias("a0"), a1.alias("a1"), "n_points"))


def model_continuity(new: DataFrame, old: DataFrame, m_ref: int = 60) -> DataFrame:
    """Shift a new intercept so old and new lines agree at ``m_ref``; the slope is kept."""
    o = old.where("usable").select("station", F.col("a0").alias("_a0o"), F.col("a1").alias("_a1o"))
    j = new.join(o, "station", "left")
    shifted = F.col("_a0o").isNotNull()
    return j.select(
        "station",
        F.when(shifted, F.col("_a0o") + (F.col("_a1o") - F.col("a1")) * F.lit(float(m_ref)))
        .otherwise(F.col("a0")).alias("a0_out"),
        F.col("a1").alias("a1_out"),
        shifted.alias("shifted"))
