"""Spark jobs against direct pandas/numpy computations on the same rows."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from geoflux.operators import kindex as K
from geoflux.sources.observatory_files import station_baseline
from geoflux.tables import Tables


def _valid(s):
    s = s.astype("float64")
    return s.where(s.notna() & (s.abs() < 99999))


def _hampel_replace(x, window=9, n_sigmas=6.0):
    n = len(x)
    flag = np.zeros(n, dtype=bool)
    med = np.full(n, np.nan)
    for i in range(window, n - window):
        fr = x[i - window:i + window + 1]
        m = np.median(fr)
        mad = np.median(np.abs(fr - m))
        med[i] = m
        flag[i] = mad > 0 and abs(x[i] - m) > n_sigmas * 1.4826 * mad
    iso = flag.copy()
    iso[1:] &= ~flag[:-1]
    iso[:-1] &= ~flag[1:]
    return np.where(iso, med, x)


def _window_h(vec, arch, h0, cutover, close):
    lo, hi = close - dt.timedelta(minutes=179), close + dt.timedelta(minutes=1)
    v = vec[(vec.time >= lo) & (vec.time < hi)].copy()
    if cutover is not None:
        v = v[v.time >= cutover]
    v["x"] = _valid(v.x)
    v = v[v.x.notna()].sort_values(["time", "received_at", "x"], kind="stable")
    out = {}
    if len(v):
        v["xc"] = _hampel_replace(v.x.to_numpy())
        g = v.groupby(v.time.dt.floor("min"))["xc"].agg(["count", "mean"])
        for m, r in g.iterrows():
            out[m] = (h0 + r["mean"]) if (r["count"] >= 20 and h0 is not None) else None
    if cutover is not None:
        a = arch[(arch.time >= lo) & (arch.time < hi) & (arch.time < cutover)].copy()
        if len(a):
            val = _valid(a.h)
            if h0 is not None:
                val = val.fillna(h0 + _valid(a.x))
            a["v"] = val
            for m, grp in a.groupby(a.time.dt.floor("min")):
                if m not in out:
                    vv = grp.v.dropna()
                    out[m] = vv.mean() if len(vv) else None
    valued = sorted(m for m, h in out.items() if h is not None)
    if not valued:
        return {}
    grid = pd.date_range(valued[0], valued[-1], freq="min")
    return {m: out.get(m) for m in grid}


def test_k_window_series_matches_brute_force(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    close = dt.datetime(2026, 1, 1, 3)
    closes = K.pending_closes(t.stations, None, close, close)
    b = station_baseline(t.baseline_files)
    got = K.window_minutes(closes, t.vector_samples, t.minute_archive, t.stations, b).toPandas()
    vec = t.vector_samples.where(F.col("time").isNotNull()).toPandas()
    arch = t.minute_archive.toPandas()
    base = {r.station: r.h0 for r in b.collect()}
    st = {r.station: r.cutover for r in t.stations.collect()}
    n_checked = 0
    for s, cut in st.items():
        want = _window_h(vec[vec.station == s], arch[arch.station == s], base.get(s), cut, close)
        mine = got[got.station == s]
        mine = {pd.Timestamp(r.minute): r.h for r in mine.itertuples()}
        assert set(mine) == set(want), s
        for m, h in want.items():
            if h is None or (isinstance(h, float) and np.isnan(h)):
                assert mine[m] is None or np.isnan(mine[m])
            else:
                assert abs(mine[m] - h) < 1e-6
                n_checked += 1
    assert n_checked > 100


def _add_months(d, m):
    import calendar
    y, mo = d.year, d.month - m
    while mo <= 0:
        y, mo = y - 1, mo + 12
    return dt.date(y, mo, min(d.day, calendar.monthrange(y, mo)[1]))


def test_sr_lookback_and_anchors_match_pandas(spark, data_dir):
    from geoflux.operators import curves as C
    from geoflux.plans import daily_curve as PD
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    inp = PD.SrInputs(t)
    closes = K.pending_closes(t.stations, None, "2026-01-01 00:00:00", "2026-01-02 12:00:00")
    days = closes.select("station", F.to_date("close").alias("day")).distinct()
    st = PD.build_sr(inp, days)
    lb = {(r.station, r.day): r for r in st["lookback"].collect()}
    an = {(r.station, r.day): r for r in st["anchors"].collect()}
    mins = inp.minutes.where(F.col("h").isNotNull()).toPandas()
    mins["day"] = mins.minute.dt.date
    n_ok = 0
    for (s, d), r in lb.items():
        m = mins[mins.station == s]
        daily = {}
        for day, g in m.groupby("day"):
            g = g.sort_values("minute")
            if len(g) >= 1200:
                daily[day] = float(np.mean(np.abs(np.diff(g.h.to_numpy()))))
        chosen = None
        for mm in range(1, 7):
            lo, hi = _add_months(d, mm), d + dt.timedelta(days=1)
            q = []
            for month in sorted({(x.year, x.month) for x in daily if lo <= x < hi}):
                c = sorted((round(v, 6), x) for x, v in daily.items() if lo <= x < hi and (x.year, x.month) == month)
                q += [x for _, x in c[:5]]
            if len(q) >= 3:
                chosen = (mm, sorted(q))
                break
        if chosen is None:
            assert r.status == "no_sr"
            continue
        assert (r.status, r.months_used, sorted(r.quiet_days)) == ("ok", chosen[0], chosen[1])
        meds, hourly = [], {h: [] for h in range(24)}
        for qd in chosen[1]:
            g = m[m.day == qd]
            med = float(np.median(g.h))
            meds.append(med)
            for h, gh in g.groupby(g.minute.dt.hour):
                hourly[h].append(float(np.median(gh.h - med)))
        raw = [float(np.median(v)) if v else None for h, v in sorted(hourly.items())]
        a = an[(s, d)]
        assert abs(a.level - float(np.median(meds))) < 1e-9
        for x, y in zip(a.raw, raw):
            assert (x is None and y is None) or abs(x - y) < 1e-9
        n_ok += 1
    assert n_ok > 0
