"""Jobs compared with the DuckDB reference SQL and with each other, on the small data sets."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from geoflux import jobs
from geoflux import reference_sql as R

TABLES = ["vector_samples", "scalar_samples", "minute_archive", "stations", "dst_pages", "news_responses", "aurora_responses", "baseline_files", "model_files", "k_history"]


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(R.QUERIES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if name in ("dst_pages_parse", "storm_report") and not os.path.exists(f"{root}/dst_pages.parquet"):
        pytest.skip("no saved Dst pages in this folder")
    df = getattr(jobs, name)(spark, root)
    got = _rows(df.collect())
    con = _duck(root)
    want = _rows(con.execute(R.QUERIES[name]).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_stream_equals_backfill(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    live = jobs.minute_residual_stream(spark, root).select("station", "minute", "e_avg")
    batch = jobs.minute_residual_backfill(spark, root).select("station", "minute", "e_avg")
    a = {(r.station, r.minute): r.e_avg for r in live.collect()}
    b = {(r.station, r.minute): r.e_avg for r in batch.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=0, abs_tol=1e-9) for k in a)


def test_backfill_rerun_writes_nothing_new(spark, data_dir):
    from geoflux.plans import kindex as PK
    from geoflux.tables import Tables
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    store = jobs.new_store(spark, "k")
    k1, _ = PK.k_index_backfill(store, t)
    first = sorted(map(tuple, k1.drop("created_at").collect()))
    k2, status = PK.k_index_backfill(store, t)
    assert sorted(map(tuple, k2.drop("created_at").collect())) == first
    # Stored closes are skipped; only closes that were never stored (not ok) are tried again.
    assert status.where(F.col("status") == "ok").count() == 0
    assert status.where(F.col("status").isNull()).count() == len(first)
