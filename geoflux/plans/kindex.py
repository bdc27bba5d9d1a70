"""K index jobs: one close at every station, backfills over ranges, reports and the K table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.operators import kindex as K
from geoflux.plans.daily_curve import SrInputs, run_for_day, sr_daily_build, stored_runs
from geoflux.sinks.store import Store, upsert_k_rows
from geoflux.sources.observatory_files import station_baseline


def compute_k(store: Store, tables, closes: DataFrame, force_sr: bool = False,
              inputs: SrInputs | None = None, use_hampel: bool = True, close_range=None) -> DataFrame:
    """K rows with status for ``closes`` (``station, close``), building missing SR runs first."""
    first, last = close_range if close_range else (None, None)
    inputs = inputs or SrInputs(tables, store=store, first=first, last=last)
    sr_daily_build(store, inputs, closes, force=force_sr)
    return k_of_closes(store, tables, closes, inputs.baseline, close_range, use_hampel)


def k_of_closes(store: Store, tables, closes: DataFrame, baseline: DataFrame, close_range=None,
                use_hampel: bool = True, vector: DataFrame | None = None) -> DataFrame:
    """K rows with status for ``closes``, with the SR runs that are stored; ``vector`` may hold the samples needed."""
    first, last = close_range if close_range else (None, None)
    close_runs = run_for_day(closes, stored_runs(store))
    windows = K.window_minutes(closes, tables.vector_samples if vector is None else vector, tables.minute_archive,
                               tables.stations, baseline, use_hampel=use_hampel, first_close=first, last_close=last)
    resid = K.sr_residual(windows, close_runs, store.read("sr_curve"))
    kr = K.k_range(closes, resid, close_runs)
    ks = K.k_scale(kr, tables.stations)
    return K.k_rows(ks, close_runs)


def k_index_recompute_one(store: Store, tables, close="2026-01-01 03:00:00", recalculate: bool = False) -> DataFrame:
    """K for one close at every station; ok rows are upserted into the K table."""
    closes = K.pending_closes(tables.stations, None, close, close)
    rows = materialize(store, compute_k(store, tables, closes, force_sr=recalculate,
                                        close_range=(_hour(close), _hour(close))), "k_one")
    upsert_k_rows(store, rows.where(F.col("status") == "ok"))
    return rows


def _hour(value):
    """A close parameter floored to the hour, as a Python datetime."""
    import datetime as dt
    t = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return t.replace(minute=0, second=0, microsecond=0)


def materialize(store: Store, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the store and read it back: cuts lineage and fixes one result."""
    return store.materialize(df, name)


def k_index_backfill(store: Store, tables, start="2026-01-01 00:00:00", end="2026-01-02 12:00:00",
                     recalculate: bool = False, inputs: SrInputs | None = None) -> tuple[DataFrame, DataFrame]:
    """K for every pending three-hourly close; returns (K table after the job, per-close statuses).

    Closes already stored are skipped unless recalculating, so a stopped
    backfill resumes where it left off. Several backfills over the same tables can share
    ``inputs`` that cover all their days; the minute history is then despiked once.
    """
    all_closes = K.pending_closes(tables.stations, None, start, end)
    closes = K.pending_closes(tables.stations, store.read("k_index"), start, end, recalculate=recalculate)
    closes = materialize(store, closes, "closes")
    rows = materialize(store, compute_k(store, tables, closes, force_sr=recalculate, inputs=inputs,
                                        close_range=(_hour(start), _hour(end))), "k_rows")
    upsert_k_rows(store, rows.where(F.col("status") == "ok"))
    status = all_closes.join(rows.select("station", F.col("time_calc").alias("close"), "status"),
                             ["station", "close"], "left")
    return k_table(store), status


def k_table(store: Store) -> DataFrame:
    from geoflux.sinks.store import K_INDEX
    return store.read("k_index").select(*K_INDEX.fieldNames())


def backfill_report(status: DataFrame, stations: DataFrame, max_errors: int = 20) -> DataFrame:
    """Per station: closes, skipped, processed, stored, warming up and failed, plus the first failures."""
    s = status.withColumn("_fail", F.col("status").isin("empty", "no_sr"))
    agg = s.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_closes"),
        F.count_if(F.col("status").isNull()).alias("n_skipped"),
        F.count_if(F.col("status") == "ok").alias("n_stored"),
        F.count_if(F.col("status") == "warming_up").alias("n_warming_up"),
        F.count_if(F.col("_fail")).alias("n_failed"),
        F.sort_array(F.collect_list(F.when(F.col("_fail"), F.struct("close", "status")))).alias("_e"))
    j = stations.select("station").join(agg, "station", "left")
    z = F.lit(0)
    errs = F.transform(F.slice(F.coalesce("_e", F.array()), 1, max_errors),
                       lambda e: F.concat(F.date_format(e["close"], "yyyy-MM-dd HH:mm:ss"), F.lit(" "), e["status"]))
    return j.select(
        "station", F.coalesce("n_closes", z).cast("int").alias("n_closes"),
        F.coalesce("n_skipped", z).cast("int").alias("n_skipped"),
        (F.coalesce("n_closes", z) - F.coalesce("n_skipped", z)).cast("int").alias("n_processed"),
        F.coalesce("n_stored", z).cast("int").alias("n_stored"),
        F.coalesce("n_warming_up", z).cast("int").alias("n_warming_up"),
        F.coalesce("n_failed", z).cast("int").alias("n_failed"),
        F.when(F.col("_e").isNotNull(), errs).otherwise(F.array().cast("array<string>")).alias("errors"))


def window_coverage(tables, as_of="2026-01-02 12:00:00") -> DataFrame:
    """Coverage of each station's current three-hour window ending at the floored hour of ``as_of``."""
    closes = K.pending_closes(tables.stations, None, as_of, as_of)
    baseline = station_baseline(tables.baseline_files)
    c = _hour(as_of)
    w = K.window_minutes(closes, tables.vector_samples, tables.minute_archive, tables.stations, baseline,
                         first_close=c, last_close=c)
    return K.window_coverage(w, tables.stations, F.date_trunc("hour", F.lit(as_of).cast("timestamp")))
