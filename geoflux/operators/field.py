"""Sample-level field products: cleaning, calibration, components, residuals, as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import in_range, minute_of_day, minute_start, utc_day, valid
from geoflux.operators.grid import by_instant


def clean_vector(vector: DataFrame) -> DataFrame:
    """Samples with a time; x, y, z that are NULL, NaN or 99999-like become NULL."""
    return vector.where(F.col("time").isNotNull()).select(
        "station", "time", valid("x").alias("x"), valid("y").alias("y"), valid("z").alias("z"),
        "received_at")


def scan_time_range(vector: DataFrame, start=None, end=None, inclusive_end: bool = False,
                    require_values: bool = False) -> DataFrame:
    """Samples of every station in ``[start, end)`` or ``[start, end]``, bad numbers as NULL.

    The time filter sits directly on the scan so Parquet row groups outside
    the range are skipped.
    """
    df = vector.where(in_range(F.col("time"), start, end, inclusive_end))
    df = clean_vector(df)
    if require_values:
        df = df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    return df.select("station", "time", "x", "y", "z")


def apply_baseline(vector: DataFrame, baseline: DataFrame) -> DataFrame:
    """Absolute H, D (arc-minutes) and Z: baseline plus variometer deltas.

    ``baseline`` has one row per station (``station_baseline``); the join is
    left so stations without a baseline keep their rows with NULL values.
    """
    v = clean_vector(vector)
    b = baseline.select("station", "h0", "d0_min", "z0")
    return v.join(b, "station", "left").select(
        "station", "time",
        (F.col("h0") + F.col("x")).alias("h"),
        (F.col("d0_min") + F.col("y")).alias("d_min"),
        (F.col("z0") + F.col("z")).alias("z_abs"),
        "received_at")


def component_columns(h="h", d_min="d_min", z_abs="z_abs"):
    """Declination in degrees, geographic X/Y and inclination from H, D (arc-min), Z."""
    h, d_min, z_abs = F.col(h), F.col(d_min), F.col(z_abs)
    d_deg = d_min / 60.0
    return {
        "d_deg": d_deg,
        "x_north": h * F.cos(F.radians(d_deg)),
        "y_east": h * F.sin(F.radians(d_deg)),
        "incl_deg": F.when(h == 0, F.lit(0.0)).otherwise(F.degrees(F.atan2(z_abs, h))),
    }


def derive_components(calibrated: DataFrame) -> DataFrame:
    c = component_columns()
    return calibrated.select(
        "station", "time", "h", c["d_deg"].alias("d_deg"), "z_abs",
        c["x_north"].alias("x_north"), c["y_east"].alias("y_east"),
        F.when(F.col("h").isNotNull() & F.col("z_abs").isNotNull(), c["incl_deg"]).alias("incl_deg"))


def linear_model_residual(calibrated: DataFrame, model: DataFrame) -> DataFrame:
    """Model value ``I = a0 + a1*m`` at each sample's minute of day and ``E = H - I``.

    A station without a usable model gets NULL (E is never set to H).
    """
    m = model.where("usable").select("station", "a0", "a1")
    df = calibrated.join(m, "station", "left").withColumn("m", minute_of_day("time"))
    i_model = F.col("a0") + F.col("a1") * F.col("m")
    return df.select("station", "time", "h", "m", i_model.alias("i_model"),
                     (F.col("h") - i_model).alias("e"))


def dedupe_mean(vector: DataFrame) -> DataFrame:
    """One row per (station, time): mean of each component over rows sharing the instant."""
    return by_instant(clean_vector(vector)).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z"),
        F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("received_at"))


def latest_n(vector: DataFrame, n: int = 300) -> DataFrame:
    """Newest ``n`` samples per station (rank 1 newest). A per-group limit, no global sort."""
    w = Window.partitionBy("station").orderBy(F.col("time").desc(), F.col("received_at").desc())
    return (clean_vector(vector).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("station", "time", "x", "y", "z", F.col("rank").cast("int")))


def scalar_readings(scalar: DataFrame) -> DataFrame:
    """Total-field readings: valid f averaged over rows sharing (station, time)."""
    return (scalar.where(F.col("time").isNotNull())
            .select("station", "time", valid("f").alias("f"))
            .where(F.col("f").isNotNull())
            .groupBy("station", "time").agg(F.avg("f").alias("f")))


def asof_total_field(vector: DataFrame, scalar: DataFrame) -> DataFrame:
    """Backward as-of join: each sample gets its station's latest reading at or before it.

    Work is split by (station, day). Within a day a running ``last`` over the
    union of samples and readings finds the reading; the carry-in from earlier
    days comes from a small per-day table of each day's last reading.
    """
    v = vector.where(F.col("time").isNotNull()).select(
        "station", "time", valid("x").alias("x"), F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("f"))
    r = scalar_readings(scalar).select(
        "station", "time", F.lit(None).cast("double").alias("x"), F.lit(0).alias("_kind"), "f")
    u = v.unionByName(r).withColumn("day", utc_day("time"))
    w = (Window.partitionBy("station", "day").orderBy("time", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reading = F.when(F.col("_kind") == 0, F.struct(F.col("time").alias("t"), F.col("f").alias("v")))
    u = u.withColumn("_last", F.last(reading, ignorenulls=True).over(w))
    # Each day's last reading, then the latest one strictly before every day.
    day_last = (r.withColumn("day", utc_day("time")).groupBy("station", "day")
                .agg(F.max_by(F.struct(F.col("time").alias("t"), F.col("f").alias("v")), "time").alias("dl")))
    days = v.select("station", utc_day("time").alias("day")).distinct()
    carry_src = days.select("station", "day", F.lit(None).alias("dl").cast(day_last.schema["dl"].dataType)) \
        .unionByName(day_last).groupBy("station", "day").agg(F.first("dl", ignorenulls=True).alias("dl"))
    wd = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry_src.select("station", "day", F.last("dl", ignorenulls=True).over(wd).alias("carry"))
    out = (u.where(F.col("_kind") == 1).join(carry, ["station", "day"], "left")
           .withColumn("_r", F.coalesce("_last", "carry")))
    return out.select("station", "time", "x", F.col("_r.v").alias("f"), F.col("_r.t").alias("f_time"))


def daily_coverage(vector: DataFrame, min_samples: int = 20, gate_minutes: int = 1200) -> DataFrame:
    """Per station and UTC day: rows, valid rows, minutes passing the sample gate, late rows.

    Two-level aggregation: per minute first (map-side partial aggregation
    shrinks the data ~60x before the shuffle), then per day.
    """
    v = vector.where(F.col("time").isNotNull())
    per_min = v.groupBy("station", minute_start("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(valid("x")).alias("n_valid"),
        F.count_if(F.col("received_at") > F.col("time") + F.expr("INTERVAL 1 HOUR")).alias("n_late"))
    return per_min.groupBy("station", utc_day("minute").alias("day")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_valid").alias("n_valid"),
        F.count_if(F.col("n_valid") >= min_samples).alias("n_minutes"),
        F.sum("n_late").alias("n_late"),
    ).withColumn("passes_gate", F.col("n_minutes") >= gate_minutes).select(
        "station", "day", "n_rows", "n_valid", "n_minutes", "passes_gate", "n_late")
