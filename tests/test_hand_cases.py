"""Small hand-checkable cases for the operators, on rows built here."""

import datetime as dt
import math
import re
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from geoflux import session as S
from geoflux.operators import curves as C
from geoflux.operators import despike as D
from geoflux.operators import field as FL
from geoflux.operators import kindex as K
from geoflux.operators import linear_model as LM
from geoflux.operators import quiet as Q
from geoflux.operators import series as SE
from geoflux.sources import observatory_files as OF

T0 = dt.datetime(2026, 1, 1)


def ts(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_k_scale_default_limits(spark):
    ranges = spark.createDataFrame(
        [("ABC", T0, r) for r in [0.0, 3.49, 3.5, 49.0, 349.99, 350.0, None]],
        "station string, close timestamp, range_h double")
    st = spark.createDataFrame([("ABC", None)], "station string, k_limits array<double>")
    got = [r.k_est for r in K.k_scale(ranges, st).orderBy(F.col("range_h").asc_nulls_last()).collect()]
    assert got == [0, 0, 1, 5, 8, 9, None]


def test_resample_gate(spark):
    rows = [("ABC", ts(0, s), 1.0) for s in range(19)] + [("ABC", ts(1, s), 2.0) for s in range(20)]
    v = spark.createDataFrame(rows, "station string, time timestamp, x double")
    got = SE.resample_minute(v).orderBy("minute").collect()
    assert [(r.n, r.x_mean) for r in got] == [(19, None), (20, 2.0)]


def test_isolated_flags(spark):
    flags = [False, True, False, True, True, False]
    rows = [("ABC", ts(i), float(i), f) for i, f in enumerate(flags)]
    df = spark.createDataFrame(rows, "station string, time timestamp, x double, flag boolean")
    from pyspark.sql import Window
    w = Window.partitionBy("station").orderBy("time")
    iso = df.withColumn("iso", F.col("flag") & ~F.coalesce(F.lag("flag").over(w), F.lit(False))
                        & ~F.coalesce(F.lead("flag").over(w), F.lit(False)))
    assert [r.iso for r in iso.orderBy("time").collect()] == [False, True, False, False, False, False]


def test_hampel_constant_series_has_no_flags(spark):
    # A single spike in an otherwise constant series: MAD is 0, so nothing is flagged.
    xs = [5.0] * 40
    xs[20] = 500.0
    v = spark.createDataFrame([("ABC", ts(0, i), ts(1), x) for i, x in enumerate(xs)],
                              "station string, time timestamp, received_at timestamp, x double")
    assert D.hampel(v, ["station"]).where("flag").count() == 0


def test_hampel_edges_and_blocks(spark):
    rng = np.random.RandomState(1)
    xs = list(rng.normal(0, 1, 300))
    xs[3] = 80.0    # inside the first 9 rows: never flagged
    xs[150] = 80.0  # isolated spike
    v = spark.createDataFrame([("ABC", ts(0, i), ts(10), float(x)) for i, x in enumerate(xs)],
                              "station string, time timestamp, received_at timestamp, x double")
    small = D.hampel(v, ["station"], block_rows=17).select("pos", "median", "flag", "isolated")
    whole = D.hampel(v, ["station"]).select("pos", "median", "flag", "isolated")
    assert small.exceptAll(whole).count() == 0
    flagged = {r.pos for r in whole.where("isolated").collect()}
    assert 151 in flagged and 4 not in flagged
    # Brute-force medians of the centred 19-row frames.
    med = {r.pos: r.median for r in whole.collect()}
    for p in (10, 151, 291):
        assert med[p] == float(np.median(xs[p - 10:p + 9]))


def test_hampel_returns_only_the_columns_asked_for(spark):
    t0 = dt.datetime(2026, 1, 1)
    v = spark.createDataFrame([("AAA", t0 + dt.timedelta(seconds=i), t0, 900.0 if i == 30 else float(i % 7)) for i in range(60)],
                              "station string, time timestamp, received_at timestamp, x double")
    names = ["station", "time", "x", "median", "isolated"]
    few = D.hampel(v, ["station"], columns=names)
    assert few.columns == names
    assert sorted(map(str, few.collect())) == sorted(map(str, D.hampel(v, ["station"]).select(names).collect()))
    assert few.where("isolated").count() == 1


def test_interpolate_limited_example(spark):
    m = spark.createDataFrame([("ABC", ts(0), 0.0), ("ABC", ts(5), 10.0)], "station string, minute timestamp, value double")
    got = SE.interpolate_limited(m, "value", limit=2).orderBy("minute").collect()
    assert [r.value for r in got] == [0.0, 2.0, 4.0, 10.0]
    assert [r.filled for r in got] == [False, True, True, False]


def test_interpolate_both_example(spark):
    df = spark.createDataFrame([([None, 1.0, None, 3.0, None],)], "a array<double>")
    got = df.select(SE.interpolate_both_array("a", 5).alias("f")).collect()[0].f
    assert got == [1.0, 1.0, 2.0, 3.0, 3.0]


def test_upsample_seconds_181_rows(spark):
    m = spark.createDataFrame([("ABC", ts(0), 1.0), ("ABC", ts(1), None), ("ABC", ts(2), 3.0), ("ABC", ts(3), 4.0)],
                              "station string, minute timestamp, h double")
    got = SE.upsample_seconds(m).collect()
    assert len(got) == 181
    vals = [r.h for r in sorted(got, key=lambda r: r.time)]
    assert vals[:60] == [1.0] * 60 and vals[60:120] == [None] * 60 and vals[120:180] == [3.0] * 60 and vals[180] == 4.0


def test_upsampled_seconds_are_made_last(spark, capsys):
    m = spark.createDataFrame([("ABC", ts(0), 1.0), ("ABC", ts(3), 4.0)], "station string, minute timestamp, h double")
    SE.upsample_seconds(m).explain()
    seconds, minutes, _ = capsys.readouterr().out.split("Generate explode", 2)
    assert "Exchange" not in seconds + minutes  # neither the seconds nor the minutes between the rows are shuffled


def test_resampling_makes_empty_minutes_after_the_shuffle(spark, capsys):
    # Valued minutes 23:58 and, two days later, 00:01, with a row without a value before and one after them.
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = [day + dt.timedelta(minutes=m) for m in (1430, 1438, 1438, 2881, 2890)]
    v = spark.createDataFrame([("ABC", t, x) for t, x in zip(at, (None, 1.0, 3.0, 5.0, None))], "station string, time timestamp, x double")
    found = SE.resample_minute(v, min_samples=1)
    got = [(r.minute.astimezone(dt.timezone.utc), r.n, r.x_mean) for r in found.orderBy("minute").collect()]
    known = {1438: (2, 2.0), 2881: (1, 5.0)}
    assert got == [(day + dt.timedelta(minutes=m), *known.get(m, (0, None))) for m in range(1438, 2882)]
    assert_made_last(found, capsys)


def assert_made_last(frame, capsys):
    """The rows made by the last explode do not go through a shuffle."""
    capsys.readouterr()
    frame.explain()
    assert "Exchange" not in capsys.readouterr().out.split("Generate explode")[0]


def test_spliced_seconds_are_not_shuffled(spark, capsys):
    # The cutover lies within minute 2, whose archive row gives its first second only.
    a = spark.createDataFrame([("ABC", ts(0), None, None, 1.0), ("ABC", ts(2), None, None, 2.0), ("ABC", ts(3), None, None, 9.0)],
                              "station string, time timestamp, x double, y double, h double")
    v = spark.createDataFrame([("ABC", ts(2, 20), 7.0), ("ABC", ts(2, 30), 3.0), ("ABC", ts(2, 30), 5.0)], "station string, time timestamp, x double")
    stations = spark.createDataFrame([("ABC", ts(2, 30))], "station string, cutover timestamp")
    found = SE.splice_second(a, v, stations, spark.createDataFrame([("ABC", 100.0)], "station string, h0 double"))
    got = [(r.h, r.source) for r in found.orderBy("time").collect()]
    assert got == [(1.0, "archive")] * 60 + [(None, "archive")] * 60 + [(2.0, "archive"), (104.0, "sensor")]
    assert_made_last(found, capsys)


def test_daily_activity_example(spark):
    m = spark.createDataFrame([("ABC", ts(i), v) for i, v in enumerate([1.0, None, 4.0, 2.0])],
                              "station string, minute timestamp, h double")
    r = Q.daily_activity(m, min_points=3).collect()[0]
    assert (r.delta_h, r.n) == (2.5, 3)


def test_daily_activity_weighted_equals_expanded(spark):
    # Weighted rows stand for repeated seconds: compare with the expanded series.
    rows = [("ABC", ts(0), 10.0, 60), ("ABC", ts(1), 12.0, 60), ("ABC", ts(2), 11.0, 1)]
    w = spark.createDataFrame(rows, "station string, time timestamp, h double, w int")
    exp = [("ABC", ts(0, s), 10.0, 1) for s in range(60)] + [("ABC", ts(1, s), 12.0, 1) for s in range(60)] \
        + [("ABC", ts(2), 11.0, 1)]
    e = spark.createDataFrame(exp, "station string, time timestamp, h double, w int")
    a = Q.daily_activity_weighted(w, 1).collect()[0]
    b = Q.daily_activity_weighted(e, 1).collect()[0]
    assert a.n == b.n == 121 and math.isclose(a.delta_h, b.delta_h) and math.isclose(a.delta_h, 3.0 / 120)


def test_model_continuity_example(spark):
    new = spark.createDataFrame([("ABC", 90.0, 2.0)], "station string, a0 double, a1 double")
    old = spark.createDataFrame([("ABC", 100.0, 1.0, True)], "station string, a0 double, a1 double, usable boolean")
    r = LM.model_continuity(new, old, m_ref=30).collect()[0]
    assert (r.a0_out, r.a1_out, r.shifted) == (70.0, 2.0, True)


def test_fit_linear_model_weighted(spark):
    pts = [("ABC", ts(m), 5.0 + 0.5 * m, 1 + m % 3) for m in range(10)]
    df = spark.createDataFrame(pts, "station string, time timestamp, h double, w int")
    r = LM.fit_linear_model(df).collect()[0]
    assert math.isclose(r.a0, 5.0, abs_tol=1e-9) and math.isclose(r.a1, 0.5, abs_tol=1e-12)


def test_asof_example(spark):
    v = spark.createDataFrame([("ABC", ts(0, s), 0.0, ts(1)) for s in (1, 2, 4, 6)],
                              "station string, time timestamp, x double, received_at timestamp")
    f = spark.createDataFrame([("ABC", ts(0, 2), 100.0), ("ABC", ts(0, 5), 200.0)], "station string, time timestamp, f double")
    got = [r.f for r in FL.asof_total_field(v, f).orderBy("time").collect()]
    assert got == [None, 100.0, 100.0, 200.0]


def test_asof_carries_across_days(spark):
    v = spark.createDataFrame([("ABC", ts(3 * 1440), 0.0, ts(1))], "station string, time timestamp, x double, received_at timestamp")
    f = spark.createDataFrame([("ABC", ts(10), 7.0)], "station string, time timestamp, f double")
    r = FL.asof_total_field(v, f).collect()[0]
    assert (r.f, r.f_time) == (7.0, ts(10))


def test_pending_closes_step_from_start(spark):
    st = spark.createDataFrame([("ABC",)], "station string")
    got = [r.close for r in K.pending_closes(st, None, "2026-01-01 01:30:00", "2026-01-01 08:10:00").orderBy("close").collect()]
    assert got == [dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 4), dt.datetime(2026, 1, 1, 7)]


def test_spline_passes_through_anchors():
    y = np.random.RandomState(3).normal(size=24)
    s = C.spline_values(y)
    assert np.allclose(s[np.arange(24) * 60 + 30], y, atol=1e-12)


def test_polynomial_operator_matches_polyfit():
    y = np.random.RandomState(4).normal(size=24)
    x = np.arange(24) * 60 + 30
    for k in C.DEGREES:
        ref = np.polyval(np.polyfit(x, y, k), np.arange(1440))
        assert np.allclose(C._lsq_operator(k) @ y, ref, atol=1e-8)


def test_reading_an_empty_store_keeps_shared_schemas(spark, tmp_path):
    from geoflux.sinks.store import DISTURBANCE, K_INDEX, Store
    before = (list(K_INDEX.fieldNames()), list(DISTURBANCE.fieldNames()))
    s = Store(spark, str(tmp_path / "store"))
    assert "day" in s.read("k_index").columns and "day" in s.read("disturbance").columns
    assert (list(K_INDEX.fieldNames()), list(DISTURBANCE.fieldNames())) == before


def test_candidate_curves_come_in_small_batches():
    days = pd.DataFrame({"station": "ABC", "day": T0.date(), "anchors": [[float(i + h) for h in range(24)] for i in range(150)],
                         "level": 1.0, "n_days": 3})
    found = list(C._fit_batches([days, days[:0]]))
    assert max(map(len, found)) <= C.FIT_ROWS * len(C.MODEL_ORDER)
    spline = pd.concat(found).query("model == 'spline'")
    assert [a[0] for a in spline.anchors] == list(range(150)) and len(pd.concat(found)) == 150 * len(C.MODEL_ORDER)


def test_task_sizes_do_not_follow_the_tables(spark):
    S.apply_conf(spark)
    assert spark.range(10).repartition("id").rdd.getNumPartitions() <= 10  # few rows: few tasks
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_instants_are_grouped_after_the_shuffle_only(spark, capsys):
    v = spark.createDataFrame([("ABC", ts(0), 1.0, 2.0, 3.0, ts(1)), ("ABC", ts(0), 3.0, 2.0, 3.0, ts(2))],
                              "station string, time timestamp, x double, y double, z double, received_at timestamp")
    found = FL.dedupe_mean(v)
    capsys.readouterr()
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out.split("Exchange")[1]
    assert [(r.x, r.n_rows) for r in found.collect()] == [(2.0, 2)]


def test_samples_of_a_station_need_not_meet_in_one_task(spark, capsys):
    a = spark.createDataFrame([("ABC", ts(0), None, 1.0), ("ABC", ts(1), None, 2.0)], "station string, time timestamp, x double, h double")
    v = spark.createDataFrame([("ABC", ts(3), 7.0)], "station string, time timestamp, x double")
    stations = spark.createDataFrame([("ABC", ts(2))], "station string, cutover timestamp")
    files = spark.createDataFrame([("blv/ABC/ABC2025.blv", "")], "path string, content string")
    found = SE.splice_second_weighted(a, v, F.broadcast(stations), OF.station_baseline(files))
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "SortMergeJoin [station" not in plan
    assert [(r.h, r.w) for r in found.where("source = 'archive'").orderBy("time").collect()] == [(1.0, 60), (2.0, 1)]


def test_activity_of_samples_spans_hours_but_not_days(spark, capsys):
    at = [(0, 1.0), (59, 2.0), (60, 5.0), (200, 4.0), (1440, 50.0), (1441, 52.0)]
    s = spark.createDataFrame([("ABC", ts(m), h, 1) for m, h in at], "station string, time timestamp, h double, w int")
    found = Q.daily_activity_weighted(s, 1)
    assert [(r.delta_h, r.n, r.h_mean) for r in found.orderBy("day").collect()] == [(5 / 3, 4, 3.0), (2.0, 2, 51.0)]
    capsys.readouterr()
    found.explain()
    assert re.search(r"lag\(h#.*windowspecdefinition\(station#\d+, _hour#", capsys.readouterr().out)


def test_frames_are_sorted_in_parts():
    x = np.random.RandomState(3).normal(size=200_000)
    tracemalloc.start()
    median, *_ = D.flags(x, np.ones(len(x), dtype=bool), 9, 6.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * x.nbytes  # all frames at once take 19 times the values, several times over
    assert median[D.FRAMES + 9] == np.median(x[D.FRAMES:D.FRAMES + 19]) and median[-10] == np.median(x[-19:])
