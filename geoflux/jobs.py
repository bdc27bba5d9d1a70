"""Ready-to-run jobs: each takes a session and a data folder and returns the result DataFrame.

The data folder holds the input tables as ``<name>.parquet``. Jobs that keep
state (the K table, SR runs, the disturbance table, model documents) write it
to a fresh store under the session's shared folder (``spark.checkpoint.dir``),
so every run starts from empty tables as the job descriptions assume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux import session as S
from geoflux.operators import curves as C
from geoflux.operators import despike as D
from geoflux.operators import field as FL
from geoflux.operators import kindex as K
from geoflux.operators import linear_model as LM
from geoflux.operators import quiet as Q
from geoflux.operators import series as SE
from geoflux.operators import spectral as SP
from geoflux.plans import daily_curve as PD
from geoflux.plans import disturbance as PDist
from geoflux.plans import intake as PI
from geoflux.plans import kindex as PK
from geoflux.plans import linear_model as PL
from geoflux.plans import minute_files as PM
from geoflux.plans import record_checks as PR
from geoflux.plans import storms as PS
from geoflux.plans import yearbook as PY
from geoflux.sinks import exports as EX
from geoflux.sinks.store import Store
from geoflux.sources import feeds as FD
from geoflux.sources import observatory_files as OF
from geoflux.tables import Tables

CUTOVER_DAY = "2026-01-01"
BACKFILL_START = "2026-01-01 00:00:00"
BACKFILL_END = "2026-01-02 12:00:00"


def _t(spark: SparkSession, root: str) -> Tables:
    S.apply_conf(spark)
    return Tables(spark, root)


def new_store(spark: SparkSession, name: str = "store") -> Store:
    """A fresh, empty store under the shared folder (``spark.checkpoint.dir``).

    A local-mode session without the setting gets its own scratch folder;
    on a cluster the setting is required, since executors cannot see a
    folder local to the driver machine.
    """
    base = S.shared_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        base = S.shared_dir(spark)
    return Store(spark, f"{base}/geoflux-{name}-{uuid.uuid4().hex}")


def _baseline(t: Tables) -> DataFrame:
    return OF.station_baseline(t.baseline_files)


def _valid_x(t: Tables) -> DataFrame:
    return (t.vector_samples.where(F.col("time").isNotNull())
            .select("station", "time", "received_at", FL.valid("x").alias("x")).where(F.col("x").isNotNull()))


# ------------------------------------------------------------------ files
def baseline_load(spark, root):
    return OF.baseline_load(_t(spark, root).baseline_files)


def baseline_mean(spark, root):
    return OF.baseline_mean(OF.baseline_load(_t(spark, root).baseline_files))


def iaga_folder_load(spark, root):
    return OF.iaga_folder_load(_t(spark, root).iaga_files)


def model_json_load(spark, root):
    return OF.model_json_load(_t(spark, root).model_files)


def latest_model(spark, root):
    return OF.latest_model(OF.model_json_load(_t(spark, root).model_files))


# ------------------------------------------------------------------ samples
def scan_time_range(spark, root, start=BACKFILL_START, end="2026-01-01 03:00:00", inclusive_end=False,
                    require_values=False):
    return FL.scan_time_range(_t(spark, root).vector_samples, start, end, inclusive_end, require_values)


def apply_baseline(spark, root):
    t = _t(spark, root)
    return FL.apply_baseline(t.vector_samples, _baseline(t)).drop("received_at")


def derive_components(spark, root):
    t = _t(spark, root)
    return FL.derive_components(FL.apply_baseline(t.vector_samples, _baseline(t)))


def linear_model_residual(spark, root):
    t = _t(spark, root)
    return PDist.sample_residuals(t)


def asof_total_field(spark, root):
    t = _t(spark, root)
    return FL.asof_total_field(t.vector_samples, t.scalar_samples)


def dedupe_mean(spark, root):
    return FL.dedupe_mean(_t(spark, root).vector_samples)


def latest_n(spark, root, n=300):
    return FL.latest_n(_t(spark, root).vector_samples, n)


def daily_coverage(spark, root):
    return FL.daily_coverage(_t(spark, root).vector_samples)


def calibrated_series(spark, root, n=300):
    t = _t(spark, root)
    from pyspark.sql import Window
    v = FL.clean_vector(t.vector_samples).where("x is not null and y is not null and z is not null")
    w = Window.partitionBy("station").orderBy(F.col("time").desc(), F.col("received_at").desc())
    v = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    sc = t.scalar_samples.where(F.col("time").isNotNull()).select("station", "time", FL.valid("f").alias("f")).where("f is not null")
    ws = Window.partitionBy("station").orderBy(F.col("time").desc())
    sc = sc.withColumn("_r", F.row_number().over(ws)).where(F.col("_r") <= n).drop("_r")
    asof = FL.asof_total_field(v.select("station", "time", "x", "y", "z", "received_at"),
                               sc.select("station", "time", "f")).select("station", "time", "f").distinct()
    cal = v.join(_baseline(t).select("station", "h0", "d0_min", "z0"), "station", "left").select(
        "station", "rank", "time", (F.col("h0") + F.col("x")).alias("h"), (F.col("d0_min") + F.col("y")).alias("d_min"),
        (F.col("z0") + F.col("z")).alias("z_abs"))
    comp = FL.component_columns()
    model = OF.latest_model(OF.model_json_load(t.model_files)).where("usable").select("station", "a0", "a1")
    j = cal.join(asof, ["station", "time"], "left").join(model, "station", "left")
    m = FL.minute_of_day("time")
    i_model = F.col("a0") + F.col("a1") * m
    return j.select("station", F.col("rank").cast("int"), "time", "h", comp["d_deg"].alias("d_deg"), "z_abs",
                    comp["x_north"].alias("x_north"), comp["y_east"].alias("y_east"), comp["incl_deg"].alias("incl_deg"),
                    "f", m.alias("m"), i_model.alias("i_model"), (F.col("h") - i_model).alias("e"))


def resample_minute(spark, root):
    return SE.resample_minute(_t(spark, root).vector_samples)


def scan_minute_archive(spark, root):
    t = _t(spark, root)
    return SE.scan_minute_archive(t.minute_archive, _baseline(t))


def upsample_seconds(spark, root):
    t = _t(spark, root)
    return SE.upsample_seconds(SE.scan_minute_archive(t.minute_archive, _baseline(t)))


def splice_minute(spark, root):
    t = _t(spark, root)
    return SE.splice_minute(t.minute_archive, t.vector_samples, t.stations, _baseline(t))


def splice_second(spark, root):
    t = _t(spark, root)
    return SE.splice_second(t.minute_archive, t.vector_samples, t.stations, _baseline(t))


def hampel_flags(spark, root):
    h = D.hampel(_valid_x(_t(spark, root)), ["station"])
    return h.select("station", "pos", "time", "x", "median", "threshold", "flag")


def isolated_spikes(spark, root):
    h = D.hampel(_valid_x(_t(spark, root)), ["station"])
    return h.select("station", "pos", "time", "flag", "isolated")


def despike(spark, root, only_isolated=True, replace_mode="median"):
    d = D.despike(D.hampel(_valid_x(_t(spark, root)), ["station"]), only_isolated=only_isolated,
                  replace_mode=replace_mode)
    n = d.groupBy("station").agg(F.count_if("replaced").alias("n_replaced"))
    return d.join(n, "station").select("station", "pos", "time", "x", "x_clean", "replaced", "n_replaced")


# ------------------------------------------------------------------ days
def _minutes(t):
    return SE.splice_minute(t.minute_archive, t.vector_samples, t.stations, _baseline(t), dense=False)


def daily_activity(spark, root, min_points=1200):
    return Q.daily_activity(_minutes(_t(spark, root)), min_points)


def quiet_days(spark, root, per_month=5):
    q = Q.quiet_days(Q.daily_activity(_minutes(_t(spark, root))), per_month)
    return q.select("station", "month", "rank", "day", "delta_h")


def monthly_quiet_days(spark, root):
    t = _t(spark, root)
    v = t.vector_samples.select("station", "time", FL.valid("x").alias("x")).where(
        F.col("time").isNotNull() & F.col("x").isNotNull())
    per_min = v.groupBy("station", F.date_trunc("minute", "time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("x_mean")).where(F.col("n") >= 20)
    m = per_min.join(_baseline(t).select("station", "h0"), "station").select(
        "station", "minute", (F.col("h0") + F.col("x_mean")).alias("h"))
    q = Q.quiet_days(Q.daily_activity(m))
    return q.select("station", "month", "rank", "day", "delta_h", "n")


def quiet_day_samples(spark, root):
    t = _t(spark, root)
    b = _baseline(t)
    dense = SE.splice_minute(t.minute_archive, t.vector_samples, t.stations, b)
    q = Q.quiet_days(Q.daily_activity(_minutes(t)))
    return Q.on_days(dense, q).select("station", "minute", "h", "day")


def _seconds(t, start=None, end=None):
    return SE.splice_second_weighted(t.minute_archive, t.vector_samples, t.stations, _baseline(t), start, end)


def daily_mean(spark, root):
    return Q.daily_mean(_seconds(_t(spark, root)))


def last_complete_day(spark, root, today="2026-01-02"):
    return PL.target_days(_t(spark, root), today)


def fit_linear_model(spark, root, today="2026-01-02"):
    t = _t(spark, root)
    targets = PL.target_days(t, today)
    _, s = PL.model_series(t, targets, today)
    q = Q.quiet_days(Q.daily_activity_weighted(s))
    return LM.fit_linear_model(Q.on_days(s, q, t="time"))


def model_continuity(spark, root, m_ref=60):
    t = _t(spark, root)
    new = fit_linear_model(spark, root)
    old = OF.latest_model(OF.model_json_load(t.model_files))
    return LM.model_continuity(new, old, m_ref)


def linear_model_recompute(spark, root, today="2026-01-02", m_ref=60):
    return PL.linear_model_recompute(new_store(spark, "model"), _t(spark, root), today, m_ref)


def linear_model_daily_history(spark, root, first="2025-12-25", last="2026-01-01", m_ref=60):
    return PL.linear_model_daily_history(_t(spark, root), first, last, m_ref)


# ------------------------------------------------------------------ SR
def _sr_days(t):
    closes = K.pending_closes(t.stations, None, BACKFILL_START, BACKFILL_END)
    return closes.select("station", F.to_date("close").alias("day")).distinct()


def _sr_inputs(t, store):
    return PD.SrInputs(t, store=store, first=BACKFILL_START, last=BACKFILL_END)


def _sr(spark, root):
    t = _t(spark, root)
    return PD.build_sr(_sr_inputs(t, new_store(spark, "sr")), _sr_days(t))


def sr_lookback(spark, root):
    return _sr(spark, root)["lookback"].drop("quiet_days")


def sr_anchors(spark, root):
    return C.anchors_long(_sr(spark, root)["anchors"]).select(
        "station", "day", "hour", "anchor", "filled", "level", "n_days")


def interpolate_both(spark, root):
    a = C.anchors_long(_sr(spark, root)["anchors"])
    return a.select("station", "day", "hour", F.col("anchor").alias("value"), "filled")


def _curves(spark, root, family):
    c = _sr(spark, root)["curves"].where(F.col("family") == family)
    return C.curves_long(c)


def sr_spline(spark, root):
    return _curves(spark, root, 0).select("station", "day", "minute_of_day", "value")


def sr_polynomial(spark, root):
    return _curves(spark, root, 1).select("station", "day", "degree", "minute_of_day", "value")


def sr_chebyshev(spark, root):
    return _curves(spark, root, 2).select("station", "day", "degree", "minute_of_day", "value")


def sr_scores(spark, root):
    return _sr(spark, root)["scores"].select("station", "day", "model", "rmse", "roughness", "score")


def sr_best_model(spark, root):
    b = _sr(spark, root)["best"]
    return b.select("station", "day", F.posexplode("sr_curve").alias("minute_of_day", "sr_h"), "model", "score").select(
        "station", "day", F.col("minute_of_day").cast("int"), "sr_h", "model", "score")


def sr_build(spark, root):
    return _sr(spark, root)["build"].drop("sr_curve", "n_quiet")


def sr_daily_build(spark, root, force=False):
    t = _t(spark, root)
    store = new_store(spark, "sr")
    closes = K.pending_closes(t.stations, None, BACKFILL_START, BACKFILL_END)
    out = PD.sr_daily_build(store, _sr_inputs(t, store), closes, force)
    return out.select("run_id", "station", "day", "run_time", "sr_start", "sr_end", "quiet_days_used",
                      "sr_months_used", "source", "minute_of_day", "sr_h")


def _store_with_runs(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "sr")
    closes = K.pending_closes(t.stations, None, BACKFILL_START, BACKFILL_END)
    PD.sr_daily_build(store, _sr_inputs(t, store), closes)
    return t, store, closes


def sr_run_for_day(spark, root):
    t, store, closes = _store_with_runs(spark, root)
    return PD.run_for_day(closes, PD.stored_runs(store))


def sr_curve_lookup(spark, root, run_id=None):
    t, store, closes = _store_with_runs(spark, root)
    return PD.sr_curve_lookup(store, run_id)


# ------------------------------------------------------------------ K
def pending_closes(spark, root, start=BACKFILL_START, end=BACKFILL_END, recalculate=False):
    return K.pending_closes(_t(spark, root).stations, None, start, end, recalculate=recalculate)


def _k_parts(spark, root):
    t, store, closes = _store_with_runs(spark, root)
    close_runs = PD.run_for_day(closes, PD.stored_runs(store))
    windows = K.window_minutes(closes, t.vector_samples, t.minute_archive, t.stations, _baseline(t),
                               first_close=BACKFILL_START, last_close=BACKFILL_END)
    resid = K.sr_residual(windows, close_runs, store.read("sr_curve"))
    return t, closes, close_runs, resid


def sr_residual(spark, root):
    t, closes, close_runs, resid = _k_parts(spark, root)
    return resid.select("station", "close", "minute", "minute_of_day", "h", "sr_h", "rh")


def k_range(spark, root):
    t, closes, close_runs, resid = _k_parts(spark, root)
    return K.k_range(closes, resid, close_runs)


def k_scale(spark, root):
    t, closes, close_runs, resid = _k_parts(spark, root)
    return K.k_scale(K.k_range(closes, resid, close_runs), t.stations).select("station", "close", "range_h", "k_est")


def window_coverage(spark, root, as_of="2026-01-02 12:00:00"):
    return PK.window_coverage(_t(spark, root), as_of)


def k_index_recompute_one(spark, root, close="2026-01-01 03:00:00", recalculate=False):
    return PK.k_index_recompute_one(new_store(spark, "k"), _t(spark, root), close, recalculate)


def k_index_backfill(spark, root, start=BACKFILL_START, end=BACKFILL_END, recalculate=False):
    kt, _status = PK.k_index_backfill(new_store(spark, "k"), _t(spark, root), start, end, recalculate)
    return kt.drop("created_at")


def backfill_report(spark, root, start=BACKFILL_START, end=BACKFILL_END):
    t = _t(spark, root)
    _kt, status = PK.k_index_backfill(new_store(spark, "k"), t, start, end)
    return PK.backfill_report(status, t.stations)


def upsert_k(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "k")
    history = PD.SrInputs(t, store=store, first="2026-01-01 00:00:00", last="2026-01-02 12:00:00")
    PK.k_index_backfill(store, t, "2026-01-01 00:00:00", "2026-01-01 12:00:00", inputs=history)
    kt, _ = PK.k_index_backfill(store, t, "2026-01-01 06:00:00", "2026-01-02 12:00:00", recalculate=True, inputs=history)
    return kt


def k_latest(spark, root, n=24):
    t = _t(spark, root)
    kt, _ = PK.k_index_backfill(new_store(spark, "k"), t)
    return K.latest_k(kt, n)


# ------------------------------------------------------------------ disturbance
def k_daily_summary(spark, root):
    return K.k_daily_summary(_t(spark, root).k_history)


def minute_residual(spark, root, start=None, end=None):
    return PDist.minute_residual(PDist.sample_residuals(_t(spark, root)), start, end)


def minute_residual_backfill(spark, root, start=None, end=None):
    return PDist.minute_residual_backfill(new_store(spark, "dist"), _t(spark, root), start, end)


def _disturbance(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "dist")
    PDist.minute_residual_backfill(store, t)
    return t, store


def interpolate_limited(spark, root, limit=120):
    t = _t(spark, root)
    m = PDist.minute_residual(PDist.sample_residuals(t))
    return SE.interpolate_limited(m.select("station", "minute", F.col("e_avg").alias("value")), "value", limit)


def _series(spark, root, last_n=None):
    t, store = _disturbance(spark, root)
    return t, store, SP.residual_series(PDist.disturbance_table(store), last_n)


def harmonic_mask(spark, root, last_n=None):
    t, store, s = _series(spark, root, last_n)
    return SP.harmonic_mask(s)


def sq_bandpass(spark, root, last_n=None):
    t, store, s = _series(spark, root, last_n)
    return SP.band_decomposition(s).select("station", "minute", "e", "filled", "sq")


def secular_lowpass(spark, root, last_n=None):
    t, store, s = _series(spark, root, last_n)
    return SP.band_decomposition(s).select("station", "minute", "e", "filled", "sc")


def disturbance_dlat(spark, root, last_n=None):
    t, store, s = _series(spark, root, last_n)
    return SP.disturbance_dlat(SP.band_decomposition(s), t.stations).select("station", "minute", "dist", "dlat")


def disturbance_decomposition(spark, root, last_n=None):
    t, store = _disturbance(spark, root)
    return PDist.disturbance_decomposition(store, t, last_n)


def update_decomposition(spark, root, scope="all"):
    t, store = _disturbance(spark, root)
    return PDist.disturbance_decomposition(store, t, None, scope)


def disturbance_series(spark, root, n=300):
    t, store = _disturbance(spark, root)
    PDist.disturbance_decomposition(store, t)
    return PDist.disturbance_series(store, t, n)


# ------------------------------------------------------------------ variables and exports
def _rows(spark, root, var, start, end, with_state=False):
    t = _t(spark, root)
    dist = kt = None
    if var in ("e", "sq", "dlat"):
        t, store = _disturbance(spark, root)
        PDist.disturbance_decomposition(store, t)
        dist = PDist.disturbance_table(store)
    if var == "k":
        kt, _ = PK.k_index_backfill(new_store(spark, "k"), t)
    return EX.select_variable(var, t.vector_samples, t.scalar_samples, _baseline(t), dist, kt, start, end)


def select_variable(spark, root, var="h", start=None, end=None):
    return _rows(spark, root, var, start, end)


def _day_range(date_from, date_to):
    return f"{date_from} 00:00:00", f"{date_to} 23:59:59"


def export_csv(spark, root, var="h", date_from=CUTOVER_DAY, date_to=CUTOVER_DAY, out=None):
    s, e = _day_range(date_from, date_to)
    docs = EX.export_csv(_rows(spark, root, var, s, e), var)
    if out is None:
        out = new_store(spark, "export").path("csv")
    EX.write_documents(docs, out, ["station"])
    return docs


def export_iaga_text(spark, root, var="h", date_from=CUTOVER_DAY, date_to=CUTOVER_DAY, out=None):
    s, e = _day_range(date_from, date_to)
    docs = EX.export_iaga_text(_rows(spark, root, var, s, e), var)
    if out is None:
        out = new_store(spark, "export").path("iaga")
    EX.write_documents(docs, out, ["station", "day"])
    return docs


def preview_sample(spark, root, var="h", date_from=CUTOVER_DAY, date_to=CUTOVER_DAY):
    s, e = _day_range(date_from, date_to)
    return EX.preview_sample(_rows(spark, root, var, s, e), s, e)


# ------------------------------------------------------------------ feeds
def dst_pages_parse(spark, root):
    return FD.dst_pages_parse(_t(spark, root).dst_pages)


def dst_recent(spark, root, as_of="2026-01-02 12:00:00"):
    return FD.dst_recent(_t(spark, root).dst_pages, as_of)


def flatten_news(spark, root):
    return FD.flatten_news(_t(spark, root).news_responses)


def news_filter(spark, root):
    return FD.news_filter(FD.flatten_news(_t(spark, root).news_responses))


def news_dedup(spark, root):
    return FD.news_dedup(FD.news_filter(FD.flatten_news(_t(spark, root).news_responses)))


def news_tag(spark, root):
    d = FD.news_dedup(FD.news_filter(FD.flatten_news(_t(spark, root).news_responses)))
    return FD.news_tag(d).select("fetch_id", "pos", "tag", "priority", "title", "url", "date")


def news_top(spark, root, k=2):
    d = FD.news_dedup(FD.news_filter(FD.flatten_news(_t(spark, root).news_responses)))
    return FD.news_top(FD.news_tag(d), k).select("fetch_id", "rank", "pos", "tag", "priority", "url", "date")


def news_digest(spark, root):
    return FD.news_digest(_t(spark, root).news_responses)


def aurora_reports(spark, root):
    return FD.aurora_reports(_t(spark, root).aurora_responses)


def news_archive(spark, root):
    return FD.news_archive(new_store(spark, "news"), _t(spark, root).news_responses)


def document_intake(spark, root):
    """Counts per source and sender; the rejected documents themselves are written as table ``rejected_documents``."""
    store = new_store(spark, "intake")
    checked = store.materialize(PI.checked_documents(_t(spark, root)), "checked_documents")
    checked.where("reason is not null").write.parquet(store.path("rejected_documents"))
    return PI.document_intake(checked)


# ------------------------------------------------------------------ storms, minute files and the completed archive
def storm_report(spark, root):
    t = _t(spark, root)
    return PS.storm_report(FD.dst_hours(t.dst_pages), t.k_history, t.stations)


def local_index_check(spark, root):
    t = _t(spark, root)
    return PS.local_index_check(t.disturbance_history, t.stations, FD.dst_hours(t.dst_pages))


def minute_file_build(spark, root, out=None):
    t = _t(spark, root)
    store = new_store(spark, "minute-files")
    rows = store.materialize(PM.minute_components(t.vector_samples, t.scalar_samples, _baseline(t)), "minutes")
    PM.write_iaga_files(PM.iaga_documents(rows, t.stations), out or store.path("iaga"))
    return rows


def archive_gap_fill(spark, root):
    t = _t(spark, root)
    return PM.archive_gap_fill(new_store(spark, "archive"), t.minute_archive, _baseline(t), OF.iaga_folder_load(t.iaga_files))


def network_disturbance_index(spark, root, max_lat=45):
    t = _t(spark, root)
    return PS.network_disturbance_index(t.disturbance_history, t.stations, FD.dst_hours(t.dst_pages), max_lat)


# ------------------------------------------------------------------ checks of the records, monthly means
def sensor_outages(spark, root, max_gap=60):
    t = _t(spark, root)
    return PR.sensor_outages(t.vector_samples, t.scalar_samples, max_gap)


def source_offsets(spark, root):
    t = _t(spark, root)
    return PR.source_offsets(new_store(spark, "offsets"), t.minute_archive, t.vector_samples, OF.iaga_folder_load(t.iaga_files), _baseline(t))


def k_history_check(spark, root):
    return PR.k_history_check(new_store(spark, "k-check"), _t(spark, root))


def monthly_means(spark, root):
    t = _t(spark, root)
    minutes = new_store(spark, "yearbook").materialize(_minutes(t), "minutes")
    return PY.monthly_means(minutes, PY.declination_minutes(t.minute_archive, t.vector_samples, t.stations), _baseline(t))


# ------------------------------------------------------------------ ingest and streams
def vector_ingest(spark, root):
    from geoflux.sinks.ingest import vector_ingest as ingest
    store = new_store(spark, "ingest")
    return ingest(_t(spark, root).vector_samples, store.path("vector_clean"), store.path("vector_quarantine"))


def _source(root):
    return f"{root.rstrip('/')}/vector_samples.parquet"


def minute_residual_stream(spark, root):
    from geoflux.streaming import live
    return live.minute_residual_stream(spark, _source(root), _t(spark, root), new_store(spark, "stream"))


def decomposition_stream(spark, root):
    from geoflux.streaming import live
    return live.decomposition_stream(spark, _source(root), _t(spark, root), new_store(spark, "stream"))


def k_index_hourly_stream(spark, root):
    from geoflux.streaming import live_k
    return live_k.k_index_hourly_stream(spark, _source(root), _t(spark, root), new_store(spark, "stream"))
