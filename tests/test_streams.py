"""Streams over samples arriving in several files, stopped and restarted from the checkpoint."""

import datetime as dt
import math
import os
import types

from pyspark.sql import functions as F

from geoflux import jobs
from geoflux.streaming import live, live_k
from geoflux.tables import Tables


def _split_arrivals(spark, root, out, parts=3):
    """Write the sample table as ``parts`` files cut by arrival time (test input staging)."""
    v = Tables(spark, root).vector_samples
    lo, hi = v.agg(F.min("received_at"), F.max("received_at")).collect()[0]
    step = (hi - lo) / parts
    paths = []
    for i in range(parts):
        a, b = lo + step * i, lo + step * (i + 1)
        cond = (F.col("received_at") >= a) & ((F.col("received_at") < b) if i < parts - 1 else F.lit(True))
        p = os.path.join(out, f"part{i}")
        v.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_minute_residual_stream_restart(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    staged = _split_arrivals(spark, root, str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    t = Tables(spark, root)
    store = jobs.new_store(spark, "stream-test")

    def land(i):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[i], f), landing / f"p{i}-{f}")

    land(0)
    land(1)
    live.minute_residual_stream(spark, str(landing), t, store, max_files_per_trigger=1)
    land(2)  # arrives after the stop; the restart must pick it up once
    live.minute_residual_stream(spark, str(landing), t, store, max_files_per_trigger=1)
    live.minute_residual_stream(spark, str(landing), t, store, max_files_per_trigger=1)  # nothing new
    got = {(r.station, r.minute): r.e_avg for r in store.read("disturbance").collect()}
    want = {(r.station, r.minute): r.e_avg for r in jobs.minute_residual_backfill(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


def test_k_hourly_stream_matches_batch_over_due_closes(spark, data_dir, tmp_path):
    from geoflux.operators import kindex as K
    from geoflux.plans.kindex import compute_k
    root = os.path.join(data_dir, "sf0.01")
    staged = _split_arrivals(spark, root, str(tmp_path / "staged"), parts=2)
    landing = tmp_path / "landing"
    landing.mkdir()
    t = Tables(spark, root)
    store = jobs.new_store(spark, "kstream-test")
    for i, p in enumerate(staged):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), landing / f"p{i}-{f}")
        live_k.k_index_hourly_stream(spark, str(landing), t, store, max_files_per_trigger=1)  # restart each time
    got = {(r.station, r.time_calc): (r.k_est, r.n_valid_h, round(r.range_h, 9))
           for r in store.read("k_index").collect()}
    # Due closes over all rows: whole hours with a sample in their window, closed by a later sample.
    v = t.vector_samples.where(F.col("time").isNotNull())
    mx = v.groupBy("station").agg(F.max("time").alias("mx"))
    hours = v.select("station", F.explode(F.sequence(
        F.date_trunc("hour", F.date_trunc("minute", "time") + F.expr("INTERVAL 59 MINUTES")),
        F.date_trunc("hour", F.date_trunc("minute", "time") + F.expr("INTERVAL 179 MINUTES")),
        F.expr("INTERVAL 1 HOUR"))).alias("close")).distinct()
    due = hours.join(mx, "station").where(F.col("close") + F.expr("INTERVAL 1 MINUTE") <= F.col("mx")).select("station", "close")
    batch = compute_k(jobs.new_store(spark, "kbatch-test"), t, due).where(F.col("status") == "ok")
    want = {(r.station, r.time_calc): (r.k_est, r.n_valid_h, round(r.range_h, 9)) for r in batch.collect()}
    assert got == want and len(want) > 0


def _made_up_station(spark):
    """Two days of samples after an archive of December; hours 2-9 of the first day arrive a day late.

    The values are made up: a daily wave with noise that is weaker on some days. Without the late hours, the first
    day is too short to be a quiet day.
    """
    noise = "(5 + day % 4) * sin(37 * m * (1 + day % 3))"
    archive = spark.range(20 * 1440).selectExpr("id % 1440 as m", "id div 1440 as day").selectExpr(
        "'AAA' as station", "timestamp'2025-12-12' + make_dt_interval(cast(day as int), 0, cast(m as int)) as time",
        f"30 * sin(m / 229) + {noise} as x", "0D as y", "cast(null as double) as h")
    samples = spark.range(2 * 1440 * 20).selectExpr("id div 20 as i", "3 * (id % 20) as s").selectExpr("i % 1440 as m", "i div 1440 as day", "s")
    samples = samples.selectExpr(
        "'AAA' as station", "timestamp'2026-01-01' + make_dt_interval(cast(day as int), 0, cast(m as int), s) as time",
        "35 * sin(m / 229) + 0.5 * sin(17 * m) * (1 + 30 * day) + if(m % 200 = 7 and s = 9, 400, 0) as x", "0D as y", "0D as z",
        "if(day = 0 and m between 120 and 599, 1, 0) as late")
    arrived = "time + make_dt_interval(late) as received_at"
    samples = samples.selectExpr("station", "time", "x", "y", "z", arrived, "late")
    stations = spark.createDataFrame([("AAA", dt.datetime(2026, 1, 1), None)], "station string, cutover timestamp, k_limits array<double>")
    lines = "HDZF 1 2 AAA 2025\n" + "".join(f"{d} 27000.0 100.0 15000.0 0.0\n" for d in range(310, 343))
    files = spark.createDataFrame([("blv/AAA/aaa2025.blv", lines)], "path string, content string")
    return types.SimpleNamespace(vector_samples=samples.drop("late"), minute_archive=archive, stations=stations,
                                 baseline_files=files), samples


def test_late_samples_renew_the_curves_and_k_that_rest_on_them(spark, tmp_path):
    from geoflux.operators import kindex as K
    from geoflux.plans.kindex import compute_k
    t, samples = _made_up_station(spark)
    order = ["late = 0 and time < '2026-01-01 13:00'", "late = 0 and time between '2026-01-01 13:00' and '2026-01-02 12:30'",
             "late = 1 and minute(time) < 30", "time > '2026-01-02 12:30' or late = 1 and minute(time) >= 30"]

    def table(name, parts):
        landing = tmp_path / name
        landing.mkdir()
        store, before = jobs.new_store(spark, name), None
        for i, part in enumerate(parts):
            samples.where(part).drop("late").coalesce(1).write.parquet(str(tmp_path / f"{name}-{i}"))
            for f in (tmp_path / f"{name}-{i}").glob("*.parquet"):
                os.link(f, landing / f"{i}.parquet")
            live_k.k_index_hourly_stream(spark, str(landing), t, store, max_files_per_trigger=1)
            rows = {r.time_calc: r for r in store.read("k_index").collect()}
            before = before or rows
        return rows, before, store

    many, first, store = table("many", order)
    one, _, _ = table("one", ["true"])
    closes = K.pending_closes(t.stations, None, "2026-01-01 00:00:00", "2026-01-02 23:00:00", step_hours=1)
    # The close at 00:00 has one minute of samples; its other minutes are the archive's.
    want = {r.time_calc: r for r in compute_k(jobs.new_store(spark, "want"), t, closes).where("status = 'ok'").collect()}
    assert len(want) > 40 and many.keys() == one.keys() == want.keys()
    for close, row in want.items():
        for got in (many[close], one[close]):
            assert (got.k_est, got.n_valid_h, got.quiet_days_used) == (row.k_est, row.n_valid_h, row.quiet_days_used)
            assert math.isclose(got.range_h, row.range_h, abs_tol=1e-6)
    changed = [c for c, r in first.items() if not math.isclose(r.range_h, many[c].range_h, abs_tol=1e-3)]
    assert changed  # K of the first batch was renewed
    runs = store.read("sr_run")
    assert {r.sr_run_id for r in many.values()} == {r.m for r in runs.groupBy("day").agg(F.max("run_id").alias("m")).collect()}
