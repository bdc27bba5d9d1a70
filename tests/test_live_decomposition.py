"""The live decomposition over batches that end inside a minute, and after a stop."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoflux import jobs
from geoflux.sources.observatory_files import latest_model, model_json_load, station_baseline
from geoflux.streaming import live
from geoflux.tables import VECTOR_SAMPLES, Tables

MINUTES = 1460


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """Made-up samples, two a minute with a gap; the second file begins inside a minute."""
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    known = station_baseline(t.baseline_files).join(latest_model(model_json_load(t.model_files)), "station")
    station = known.agg(F.min("station")).first()[0]
    start = dt.datetime(2026, 1, 1)
    rows = [(station, start + dt.timedelta(minutes=m + (200 if m > 700 else 0), seconds=s),
             40 * math.sin(m / 229) + m % 7 + s, 1.0, 1.0, start)
            for m in range(MINUTES) for s in (10, 40)]
    cut = 2 * 1450 + 1
    folder = tmp_path_factory.mktemp("arrivals")
    for name, part in (("a", rows[:cut]), ("b", rows[cut:])):
        spark.createDataFrame(part, VECTOR_SAMPLES).coalesce(1).write.parquet(str(folder / name))
    return t, [next((folder / n).glob("*.parquet")) for n in "ab"]


def _table(store):
    return {r.minute: (r.e_avg, r.sq, r.sc, r.dist) for r in store.read("disturbance").collect()}


def _same(got, want):
    assert got.keys() == want.keys() and len(want) == MINUTES
    for minute, values in want.items():
        assert [v is None for v in got[minute]] == [v is None for v in values]
        assert np.allclose([v or 0 for v in got[minute]], [v or 0 for v in values], atol=1e-7)


def test_batches_and_a_stop_give_the_table_of_one_batch(spark, arrivals, tmp_path, monkeypatch):
    tables, files = arrivals
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    whole.mkdir(), parts.mkdir()
    for i, f in enumerate(files):
        os.link(f, whole / f"{i}.parquet")
    one = jobs.new_store(spark, "live-one")
    live.decomposition_stream(spark, str(whole), tables, one)
    want = _table(one)
    assert sum(v[1] is not None for v in want.values()) == MINUTES - 1439
    assert all(math.isclose(v[0], v[1] + v[2] + v[3], abs_tol=1e-7) for v in want.values() if v[1] is not None)

    store = jobs.new_store(spark, "live-parts")
    os.link(files[0], parts / "0.parquet")
    live.decomposition_stream(spark, str(parts), tables, store)
    os.link(files[1], parts / "1.parquet")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(live, "update_decomposition_rows", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            live.decomposition_stream(spark, str(parts), tables, store)
    live.decomposition_stream(spark, str(parts), tables, store)
    _same(_table(store), want)


def test_blocks_do_not_change_the_values(spark, arrivals):
    rows = [("AAA", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m + (300 if m > 900 else 0)), math.cos(m / 150) + m % 5)
            for m in range(1500)]
    table = spark.createDataFrame(rows, "station string, minute timestamp, e_avg double")
    new = table.where("minute >= '2026-01-02 05:02:00'").select("station", "minute")
    one, many = ({r.minute: (r.sq, r.sc) for r in live.live_decomposition(table, new, block_rows=n).collect()}
                 for n in (10_000, 11))
    assert one.keys() == many.keys() and len(one) > 40
    assert all(np.allclose(one[m], many[m], atol=1e-9) for m in one)
