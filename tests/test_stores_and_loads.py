"""Job state after stops and repeats, update scopes, damaged files and second deliveries."""
import datetime as dt
import pathlib
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from geoflux.operators.kindex import k_daily_summary
from geoflux.plans import daily_curve, disturbance, kindex
from geoflux.sinks.ingest import vector_ingest
from geoflux.sinks.store import Store
from geoflux.sources.observatory_files import iaga_folder_load
from geoflux.tables import SCHEMAS, VECTOR_SAMPLES

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"file://{tmp_path}/store")


def test_points_of_a_stopped_run_are_replaced(spark, store):
    points = spark.range(1440).select(F.lit(7).cast("long").alias("run_id"), F.col("id").cast("int").alias("minute_of_day"),
                                      F.lit(1.0).alias("sr_h"), F.lit("AAA").alias("station"))
    daily_curve.replace_runs(store, "sr_curve", points.where("minute_of_day < 1000"))  # the run that stopped
    daily_curve.replace_runs(store, "sr_curve", points)
    daily_curve.replace_runs(store, "sr_curve", points.withColumn("run_id", F.lit(8).cast("long")))
    assert {r["run_id"]: r["count"] for r in store.read("sr_curve").groupBy("run_id").count().collect()} == {7: 1440, 8: 1440}


def test_backfills_share_one_minute_history(spark, tmp_path):
    """Made-up archive days; two overlapping backfills give the same K with a common history and with their own."""
    minute = F.timestamp_seconds(F.lit(1766880000) + F.col("id") * 60)  # from 2025-12-28 on
    archive = spark.range(6 * 1440).select(F.lit("AAA").alias("station"), minute.alias("time"), F.lit(None).cast("double").alias("x"),
                                           (25000 + F.pmod(F.col("id") * 7, F.lit(13 + F.col("id") / 1440))).alias("h"))
    stations = spark.createDataFrame([("AAA", T0 + dt.timedelta(days=9), None)], "station string, cutover timestamp, k_limits array<double>")
    tables = SimpleNamespace(minute_archive=archive, stations=stations, vector_samples=spark.createDataFrame([], VECTOR_SAMPLES),
                             baseline_files=spark.createDataFrame([], SCHEMAS["baseline_files"]))
    found = []
    for name in ("common", "own"):
        store = Store(spark, f"file://{tmp_path}/{name}")
        inputs = daily_curve.SrInputs(tables, store=store, first=T0, last="2026-01-02 06:00:00") if name == "common" else None
        kindex.k_index_backfill(store, tables, T0, "2026-01-01 12:00:00", inputs=inputs)
        table, _ = kindex.k_index_backfill(store, tables, "2026-01-01 06:00:00", "2026-01-02 06:00:00", recalculate=True, inputs=inputs)
        found.append(sorted(map(str, table.drop("created_at").collect())))
    assert len(found[0]) == 11 and found[0] == found[1]
    assert len(list(pathlib.Path(tmp_path, "common", "_results").glob("sr_minutes-*"))) == 1


def test_run_ids_differ_beyond_256_revisions(spark):
    rows = spark.createDataFrame([(s, r) for s in ("AAA", "AAB") for r in (0, 255, 256, 257)], "station string, revision int")
    ids = rows.select(daily_curve.run_id(F.col("station"), F.lit(T0.date()), F.col("revision")).alias("i"), "revision")
    assert ids.select("i").distinct().count() == 8
    assert ids.where(F.pmod("i", F.lit(daily_curve.REVISIONS)) != F.col("revision")).count() == 0


@pytest.mark.parametrize("scope, expected", [("newest", [300]), ("recent", [10, 200, 300])])
def test_update_scopes(spark, scope, expected):
    rows = spark.createDataFrame([("AAA", T0 + dt.timedelta(minutes=m), sq) for m, sq in
                                  ((0, 1.0), (10, None), (200, 1.0), (300, 1.0))], "station string, minute timestamp, sq double")
    got = disturbance.scope_filter(scope)(rows)
    assert got.columns == rows.columns
    assert sorted((r.minute - T0).seconds // 60 for r in got.collect()) == expected


def test_cut_iaga_lines_do_not_stop_the_load(spark):
    # Made-up file whose last lines were cut off.
    text = "DATE TIME DOY AAAX AAAY AAAZ AAAG |\n2026-01-01 00:00:00.000 001 1.0 2.0 3.0 4.0\n2026-01-01 00:01:00.000 001 5.0\n2026-01-01\n"
    got = iaga_folder_load(spark.createDataFrame([("iaga/AAA/a.min", text)], "path string, content string")).orderBy("time")
    assert [(r.x, r.z) for r in got.where("x is not null").collect()] == [(1.0, 3.0), (5.0, None)]


def test_a_second_delivery_keeps_the_first(spark, tmp_path):
    def delivery(hours):
        return spark.createDataFrame([("007", T0 + dt.timedelta(hours=h), 1.0, 2.0, 3.0, T0) for h in hours],
                                     "station string, time timestamp, x double, y double, z double, received_at timestamp")
    where = (f"file://{tmp_path}/clean", f"file://{tmp_path}/bad")
    vector_ingest(delivery([1, 2]), *where)
    vector_ingest(delivery([3]), *where, delivery="second")
    got = vector_ingest(delivery([3]), *where, delivery="second")
    assert sorted(r.time.hour for r in got.collect()) == [1, 2, 3] and {r.station for r in got.collect()} == {"007"}


def test_daily_summary_of_k(spark):
    rows = [("AAA", T0 + dt.timedelta(hours=3 * i), i, T0) for i in range(1, 9)]
    rows += [("AAA", T0 + dt.timedelta(hours=3, seconds=4), 9, T0 + dt.timedelta(1)), ("AAA", T0 + dt.timedelta(hours=4), 5, T0),
             ("BBB", T0, None, T0)]
    got = {(r.station, str(r.day)): (r.k_values, r.n_values, r.k_sum) for r in k_daily_summary(spark.createDataFrame(
        rows + rows[:3], "station string, time_calc timestamp, k_est int, created_at timestamp")).collect()}
    assert got == {("AAA", "2026-01-01"): ([9, 2, 3, 4, 5, 6, 7, 8], 8, 44), ("BBB", "2025-12-31"): ([None] * 8, 0, None)}
