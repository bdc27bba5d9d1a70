"""Disturbance-index jobs: minute residuals into the disturbance table, then their decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import in_range, minute_of_day, minute_start
from geoflux.operators import spectral as S
from geoflux.operators.field import apply_baseline, linear_model_residual
from geoflux.sinks.store import Store, update_decomposition_rows, upsert_minute_residual
from geoflux.sources.observatory_files import latest_model, model_json_load, station_baseline


def sample_residuals(tables) -> DataFrame:
    """Per-sample ``e = H - I`` with each station's current model."""
    baseline = station_baseline(tables.baseline_files)
    model = latest_model(model_json_load(tables.model_files))
    return linear_model_residual(apply_baseline(tables.vector_samples, baseline), model)


def minute_residual(samples: DataFrame, start=None, end=None) -> DataFrame:
    """Minute mean of E per station over a closed range; minutes without a residual are absent."""
    e = samples.where(in_range(F.col("time"), start, end, inclusive_end=True) & F.col("e").isNotNull())
    return e.groupBy("station", minute_start("time").alias("minute")).agg(
        F.avg("e").alias("e_avg"), F.count(F.lit(1)).alias("n"))


def minute_residual_backfill(store: Store, tables, start=None, end=None) -> DataFrame:
    """Upsert minute residuals of a range into the disturbance table; returns the table."""
    upsert_minute_residual(store, minute_residual(sample_residuals(tables), start, end))
    return disturbance_table(store)


def disturbance_table(store: Store) -> DataFrame:
    from geoflux.sinks.store import DISTURBANCE
    return store.read("disturbance").select(*DISTURBANCE.fieldNames())


def decomposition(disturbance: DataFrame, stations: DataFrame, last_n: int | None = None) -> DataFrame:
    """Sq, SC, Dist and DLAT for every series minute (filled ones included)."""
    series = S.residual_series(disturbance, last_n)
    return S.disturbance_dlat(S.band_decomposition(series), stations)


def scope_filter(scope: str):
    """Rows of the disturbance table a decomposition may write: all, newest, or recent."""
    if scope == "all":
        return None

    def with_newest(d: DataFrame) -> DataFrame:
        return d.join(d.groupBy("station").agg(F.max("minute").alias("_newest")), "station")

    if scope == "newest":
        return lambda d: with_newest(d).where("minute = _newest").drop("_newest")
    if scope == "recent":
        return lambda d: with_newest(d).where("sq is null or minute >= _newest - INTERVAL 2 HOURS").drop("_newest")
    raise ValueError(f"unknown scope {scope!r}")


def disturbance_decomposition(store: Store, tables, last_n: int | None = None, scope: str = "all") -> DataFrame:
    """Decompose each station's residual series and store the values on existing rows only."""
    d = disturbance_table(store)
    values = decomposition(d, tables.stations, last_n).where(~F.col("filled"))
    update_decomposition_rows(store, values, scope_filter(scope))
    return disturbance_table(store)


def disturbance_series(store: Store, tables, n: int = 300) -> DataFrame:
    """Latest ``n`` minutes with a residual per station, with the current model value at that minute."""
    d = disturbance_table(store).where(F.col("e_avg").isNotNull())
    w = Window.partitionBy("station").orderBy(F.col("minute").desc())
    d = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    m = latest_model(model_json_load(tables.model_files)).where("usable").select("station", "a0", "a1")
    j = d.join(m, "station", "left")
    return j.select("station", F.col("rank").cast("int"), "minute", "e_avg", "sq", "sc", "dist", "dlat",
                    (F.col("a0") + F.col("a1") * minute_of_day("minute")).alias("i_model"))
