"""A bounded minute history has the values of the unbounded one, up to its edges."""

import datetime as dt

from geoflux.operators.series import splice_minute
from geoflux.tables import MINUTE_ARCHIVE, STATIONS, VECTOR_SAMPLES


def test_despiking_at_the_edges_of_a_range(spark):
    """Made-up samples with a spike on each side of both bounds."""
    begin = dt.datetime(2026, 1, 1, 23, 50)
    rows = []
    for i in range(240):
        at = begin + dt.timedelta(seconds=10 * i)
        spike = 500.0 if i in (58, 61, 177, 182) else 0.0  # the bounds are rows 60 and 180
        rows.append(("AAA", at, i % 5 + spike, 1.0, 1.0, at))
    samples = spark.createDataFrame(rows, VECTOR_SAMPLES)
    archive = spark.createDataFrame([], MINUTE_ARCHIVE)
    stations = spark.createDataFrame([("AAA",) + (None,) * (len(STATIONS) - 1)], STATIONS)
    baseline = spark.createDataFrame([("AAA", 25000.0)], "station string, h0 double")

    def minutes(**bounds):
        found = splice_minute(archive, samples, stations, baseline, min_samples=1, dense=False, **bounds)
        return {r.minute: r.h for r in found.collect()}

    lo, hi = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2, 0, 20)
    want = {m: h for m, h in minutes().items() if lo <= m < hi}
    assert len(want) == 20 and max(want.values()) < 25010  # all spikes replaced
    assert minutes(start=str(lo), end=str(hi), whole_frames=True) == want
