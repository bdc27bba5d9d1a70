"""Storms, minute files, the completed archive, the article archive and rejected documents, on hand-made rows."""
import datetime as dt
import json
import math
import types

import pytest
from pyspark.sql import functions as F

from geoflux.plans import minute_files, storms
from geoflux.sinks.store import Store
from geoflux.sources.observatory_files import iaga_folder_load

T0 = dt.datetime(2026, 1, 1)


def hour(h):
    return T0 + dt.timedelta(hours=h)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"file://{tmp_path}/store")


def day_line(day, values):
    """A line of a Dst page; values of four characters touch their neighbours."""
    fields = [f"{v:4d}" for v in values]
    return f"{day:2d} " + " ".join("".join(fields[i:i + 8]) for i in (0, 8, 16))


def pages(spark, rows):
    text = "fetch_id long, year int, month int, fetched_at timestamp, html string"
    return spark.createDataFrame([(i, 2026, m, hour(i), "<pre>\nDAY\n" + "\n".join(lines) + "\n</pre>") for i, m, lines in rows], text)


def test_storms_join_at_24_hours_and_count_hourly_closes(spark):
    low = {0: -60, 24: -50, 49: -80, 50: -80, 100: -49}  # 24 hours apart: one storm; 25: another
    dst = spark.createDataFrame([(hour(h), v) for h, v in low.items()], "time timestamp, dst int")
    stations = spark.createDataFrame([("AAA",), ("BBB",)], "station string")
    k = [(0, 9, 0), (1, 3, 0), (27, 5, 0), (27, 4, 1), (28, 8, 0), (53, 2, 0), (54, 9, 0)]  # (close, K, created)
    k = spark.createDataFrame([("AAA", hour(c) + dt.timedelta(seconds=5), v, hour(n)) for c, v, n in k],
                              "station string, time_calc timestamp, k_est int, created_at timestamp")
    got = {(r.storm_start, r.station): r for r in storms.storm_report(dst, k, stations).collect()}
    assert {key: r.k_max for key, r in got.items()} == {
        (hour(0), "AAA"): 4, (hour(49), "AAA"): 2, (hour(0), "BBB"): None, (hour(49), "BBB"): None}
    one, two = got[hour(0), "AAA"], got[hour(49), "AAA"]
    assert (one.storm_end, one.peak, one.min_dst, one.n_hours) == (hour(24), hour(0), -60, 2)
    assert (two.storm_end, two.peak, two.min_dst, two.n_hours) == (hour(50), hour(49), -80, 2)
    assert storms.storm_report(dst.where("dst > 0"), k, stations).count() == 0


def test_local_index_errors_by_month(spark):
    # A day and a half of residuals: hours 0-35; the second station is too short, the third has no latitude.
    rows = [("AAA", T0 + dt.timedelta(minutes=m), 50.0 * (m // 60 % 7)) for m in range(2160)]
    rows += [("BBB", T0 + dt.timedelta(minutes=m), 1.0) for m in range(1439)] + [("CCC", r[1], 1.0) for r in rows]
    history = spark.createDataFrame(rows + [("AAA", T0, float("nan")), ("AAA", T0, 99999.0)], "station string, time timestamp, e_avg double")
    stations = spark.createDataFrame([("AAA", 0.0), ("BBB", 0.0), ("CCC", None)], "station string, geomag_lat_deg double")
    local = {r.time: r["index"] for r in storms.hourly_disturbance(history, stations).collect()}
    assert len(local) == 36

    def check(dst):
        frame = spark.createDataFrame(list(dst.items()), "time timestamp, dst int")
        return storms.local_index_check(history, stations, frame).collect()

    dst = {hour(h): h * h % 11 - 40 for h in range(30)}
    row, = check(dst)
    error = [local[t] - v for t, v in dst.items()]
    assert (row.station, row.month, row.n_hours) == ("AAA", T0.date(), 30)
    assert math.isclose(row.bias, sum(error) / 30) and math.isclose(row.rmse, math.sqrt(sum(e * e for e in error) / 30))
    assert -1 <= row.correlation <= 1
    assert check({hour(3): -5})[0].correlation is None and check({hour(3): -5, hour(4): -5})[0].correlation is None


@pytest.fixture
def baseline(spark):
    return spark.createDataFrame([("AAA", 27000.0, 60.0, 15000.0), ("BBB", None, 1.0, 1.0)], "station string, h0 double, d0_min double, z0 double")


def test_minute_files_load_with_the_same_values(spark, baseline, tmp_path):
    samples = [(s, T0 + dt.timedelta(minutes=5, seconds=i), 10.0 + i, 0.0, 20.0) for s in ("AAA", "BBB") for i in range(20)]
    samples += [("AAA", T0 + dt.timedelta(minutes=6, seconds=i), 1.0, 1.0, None if i else 1.0) for i in range(30)]
    samples.append(("AAA", dt.datetime(1970, 1, 1), 1.0, 1.0, 1.0))
    vector = spark.createDataFrame(samples, "station string, time timestamp, x double, y double, z double")
    scalar = spark.createDataFrame([("AAA", T0 + dt.timedelta(minutes=5), 30000.0), ("AAA", T0 + dt.timedelta(minutes=5, seconds=9), 99999.0)],
                                   "station string, time timestamp, f double")
    rows = minute_files.minute_components(vector, scalar, baseline)
    got = {r.time: r for r in rows.collect()}
    h, z = 27019.5, 15020.0
    row = got[T0 + dt.timedelta(minutes=5)]
    assert len(got) == 1440 and sum(r.x is not None for r in got.values()) == 1 and row.doy == 1
    assert math.isclose(row.x, h * math.cos(math.radians(1))) and math.isclose(row.y, h * math.sin(math.radians(1)))
    assert math.isclose(row.g, math.hypot(h, z) - 30000) and row.z == z

    stations = spark.createDataFrame([("AAA", " Made-up Hill ", 1.5, 2.5, None)],
                                     "station string, name string, latitude double, longitude double, elevation_m double")
    minute_files.write_iaga_files(minute_files.iaga_documents(rows, stations), f"file://{tmp_path}/files")
    files = minute_files.read_iaga_files(spark, f"file://{tmp_path}/files")
    assert [r.path for r in files.collect()] == ["iaga/AAA/aaa20260101vmin.min"]
    text = files.first().content
    assert "Station Name           Made-up Hill" in text and "99999.00" in text
    loaded = {r.time: r for r in iaga_folder_load(files).collect()}
    assert loaded.keys() == got.keys()
    for time, want in got.items():
        for c in ("x", "y", "z", "g"):
            a, b = loaded[time][c], want[c]
            assert (a is None and b is None) or abs(a - b) <= 0.00501


def test_archive_gaps_are_filled_once(spark, store, baseline):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    archive = spark.createDataFrame([("AAA", at(0), 5.0, None), ("AAA", at(1), None, 27100.0), ("AAA", at(2), None, None)],
                                    "station string, time timestamp, x double, h double")
    files = spark.createDataFrame([("AAA", at(1), None, 3.0, 4.0), ("AAA", at(2), None, 3.0, 4.0), ("AAA", at(2), 7.0, None, None),
                                   ("AAA", at(3), None, 3.0, None), ("CCC", at(0) + dt.timedelta(seconds=20), 9.0, 3.0, 4.0)],
                                  "station string, time timestamp, h double, x double, y double")
    want = [("AAA", at(0), 27005.0, "archive"), ("AAA", at(1), 27100.0, "archive"), ("AAA", at(2), 6.0, "file"), ("CCC", at(0), 9.0, "file")]

    def fill(rows):
        return sorted(map(tuple, minute_files.archive_gap_fill(store, archive, baseline, rows).collect()))

    assert fill(files) == want and fill(files) == want
    more = files.where("false").unionByName(spark.createDataFrame([("AAA", at(1), 1.0), ("AAA", at(9), 2.0)], "station string, time timestamp, h double"),
                                            allowMissingColumns=True)
    assert fill(more) == sorted([*want, ("AAA", at(9), 2.0, "file")])  # a later delivery adds; nothing kept is replaced
