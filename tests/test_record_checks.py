"""Sensor outages, steps between sources, stored K values and network index, on hand-made rows and small data."""
import datetime as dt
import math
import os

import numpy as np
import pytest

from geoflux import jobs
from geoflux.operators.medians import medians
from geoflux.plans import record_checks, storms
from geoflux.sinks.store import Store

T0 = dt.datetime(2026, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("width", [0.0625, 1e-3, 1e6])
def test_medians_equal_numpy(spark, width):
    rng = np.random.default_rng(5)
    groups = {"a": rng.normal(size=101), "b": rng.integers(-2, 2, 40).astype(float), "c": np.array([7.0]), "d": np.array([-9.0, 1e5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    got = {r.g: (r.median, r.n) for r in medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", width).collect()}
    assert got == {g: (float(np.median(v)), len(v)) for g, v in groups.items()}


def test_outages_across_hours_and_open_ones(spark):
    nan = float("nan")
    vector = [("AAA", at(0), 1.0), ("AAA", at(60), 1.0), ("AAA", at(121), 1.0), ("AAA", at(121), None),  # 60 seconds are no outage, 61 are
              ("AAA", at(200), nan), ("AAA", at(4000), 99999.0), ("AAA", at(4000), None), ("AAA", at(9000), None), ("AAA", at(9000), 2.0),
              ("AAA", at(9000.5), None), ("AAA", at(20000), 99999.0), ("AAA", at(20001), None), ("AAA", dt.datetime(1970, 1, 1), 1.0),
              ("AAA", None, 1.0), ("CCC", at(5), None)]
    scalar = [("BBB", at(20000), 1.0), ("BBB", at(19970.25), 1.0)]
    frames = spark.createDataFrame(vector * 2, "station string, time timestamp, x double"), spark.createDataFrame(scalar, "station string, time timestamp, f double")
    got = sorted(map(tuple, record_checks.sensor_outages(*frames).collect()))
    assert got == [("AAA", "vector", at(60), at(121), 61.0, 0), ("AAA", "vector", at(121), at(9000), 8879.0, 6),
                   ("AAA", "vector", at(9000), None, 11000.0, 4)]
    assert record_checks.sensor_outages(*[f.where("false") for f in frames]).count() == 0


def test_a_constant_moves_only_the_offset(spark, tmp_path):
    def minute(m):
        return at(60 * m)

    archive = spark.createDataFrame([("AAA", minute(m), None, 100.0 + m) for m in range(4)] + [("AAA", minute(9), None, None)],
                                    "station string, time timestamp, x double, h double")
    vector = spark.createDataFrame([("AAA", minute(m) + dt.timedelta(seconds=s), 5.0 + m + (50 if m == 3 else 0)) for m in range(1, 5) for s in range(20)]
                                   + [("AAA", minute(0), 1.0)], "station string, time timestamp, x double")  # one sample is too few
    baseline = spark.createDataFrame([("AAA", 90.0)], "station string, h0 double")

    def offsets(name, shift):
        files = spark.createDataFrame([("AAA", minute(m), None, 3.0 * k + shift, 0.0) for m, k in ((2, 1), (3, 2), (4, 5))],
                                      "station string, time timestamp, h double, x double, y double")
        found = record_checks.source_offsets(Store(spark, f"file://{tmp_path}/{name}"), archive, vector, files, baseline)
        return {(r.source_a, r.source_b): tuple(r)[3:] for r in found.collect()}

    got = offsets("a", 100.0)
    assert got == {("archive", "file"): (2, minute(2), minute(3), 2.0, 1.0), ("archive", "sensor"): (3, minute(1), minute(3), -5.0, 0.0),
                   ("file", "sensor"): (3, minute(2), minute(4), -6.0, 10.0)}
    moved = offsets("b", 107.0)
    assert moved["archive", "file"] == (2, minute(2), minute(3), 9.0, 1.0) and moved["file", "sensor"][3:] == (-13.0, 10.0)


def test_network_index_leaves_out_high_latitudes(spark):
    latitudes = {"AAA": 0.0, "BBB": -45.0, "CCC": 60.0, "DDD": None}
    stations = spark.createDataFrame(list(latitudes.items()), "station string, geomag_lat_deg double")
    rows = [(s, at(60 * m), float((m // 60 * (i + 3)) % 11)) for i, s in enumerate(latitudes) for m in range(1500) if s != "BBB" or m < 1450]
    history = spark.createDataFrame(rows, "station string, time timestamp, e_avg double")
    dst = spark.createDataFrame([(at(0), -30), (at(3600 * 99), -1)], "time timestamp, dst int")
    got = {r.hour: r for r in storms.network_disturbance_index(history, stations, dst).collect()}
    own = {(r.station, r.time): r.dist for r in storms.hourly_disturbance(history, stations).collect()}
    assert len(got) == 25 and got[at(0)].dst == -30 and got[at(3600)].dst is None
    first, last = got[at(0)], got[at(3600 * 24)]
    assert (first.n_stations, last.n_stations) == (2, 2)
    assert math.isclose(first.network_index, (own["AAA", at(0)] + own["BBB", at(0)]) / (1 + math.sqrt(0.5)), abs_tol=1e-9)


def test_stored_k_is_checked_against_single_closes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = jobs.k_history_check(spark, root).where("status = 'ok'")
    rows = found.collect()
    assert rows and all(r.differs == (None if r.k_stored is None else r.k_stored != r.k_new) for r in rows)
    close = max(r.close for r in rows)
    one = {r.station: r for r in jobs.k_index_recompute_one(spark, root, str(close)).collect()}
    for row in (r for r in rows if r.close == close):
        assert one[row.station].k_est == row.k_new and math.isclose(one[row.station].range_h, row.range_new, abs_tol=1e-6)
