"""Live jobs over a stream of variometer samples.

Each job reads the sample table as a file stream with the declared schema and
writes in ``foreachBatch``. Every write is keyed by the micro-batch id
or is a merge on the table key, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch on restart from the checkpoint) leaves the
same tables: no row is lost or counted twice.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.operators import spectral as SP
from geoflux.operators.field import apply_baseline, linear_model_residual
from geoflux.operators.grid import number_rows
from geoflux.session import ship_package
from geoflux.sinks.store import Store, update_decomposition_rows, upsert_minute_residual
from geoflux.sources.observatory_files import latest_model, model_json_load, station_baseline
from geoflux.tables import VECTOR_SAMPLES

LIVE_ROWS = 70000
BACKLOG_ROWS = 10000  # new minutes that one task decomposes at most


def sample_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    import os
    r = spark.readStream.schema(VECTOR_SAMPLES)
    if not path.endswith("/") and os.path.splitext(path)[1] == ".parquet":
        # A single table file: stream it from its folder, restricted to its name.
        folder, name = os.path.split(path)
        r = r.option("basePath", folder)
        path = os.path.join(folder, name.replace(".parquet", "*.parquet")[:-len("*.parquet")] + "[.]parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def run_stream(stream: DataFrame, fn, checkpoint: str, available_now: bool = True, output: str = "append"):
    w = stream.writeStream.outputMode(output).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------ minute residuals
def minute_means(samples: DataFrame, tables, store: Store) -> DataFrame:
    """Running ``station, minute, e_avg`` of a sample stream.

    Spark keeps the sum and number of every minute as keyed state in the checkpoint. A batch reads and writes the
    state of its own minutes only, and samples count however late they are, so no watermark drops state.
    """
    baseline = store.materialize(station_baseline(tables.baseline_files), "baseline")
    model = store.materialize(latest_model(model_json_load(tables.model_files)), "model")
    e = linear_model_residual(apply_baseline(samples, baseline), model).where(F.col("e").isNotNull())
    return e.groupBy("station", F.date_trunc("minute", "time").alias("minute")).agg(F.avg("e").alias("e_avg"))


def residual_batch_fn(store: Store, on_new_minutes=None):
    """The ``foreachBatch`` body that keeps ``disturbance.e_avg`` current."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = store.materialize(batch, "minute_means")
        new = None if on_new_minutes is None else _new_minutes(store, batch, batch_id)
        upsert_minute_residual(store, batch)
        if on_new_minutes is not None:
            on_new_minutes(new, batch_id)

    return run


def _new_minutes(store: Store, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's minutes that were not closed before it: those without a row, and the station's newest one.

    A minute is open until a batch has brought a later one. Both the newest minutes and the result are kept by
    batch, so a batch that is run again after a stop finds what its first attempt found.
    """
    earlier = f"_stream/newest-{batch_id - 1}"
    newest = (store.spark.read.parquet(store.path(earlier)) if store.exists(earlier)
              else store.read("disturbance").groupBy("station").agg(F.max("minute").alias("newest")))
    store.once(newest.unionByName(batch.select("station", F.col("minute").alias("newest")))
               .groupBy("station").agg(F.max("newest").alias("newest")), f"_stream/newest-{batch_id}")
    days = batch.select("station", F.to_date("minute").alias("day")).distinct()
    held = store.read("disturbance").join(days, ["station", "day"], "left_semi").select("station", "minute")
    closed = held.join(newest, "station").where(F.col("minute") < F.col("newest")).select("station", "minute")
    return store.once(batch.select("station", "minute").join(closed, ["station", "minute"], "left_anti"), f"_stream/new-{batch_id}")


def _run_minutes(spark: SparkSession, source_path: str, tables, store: Store, name: str, on_new_minutes,
                 max_files_per_trigger: int | None) -> DataFrame:
    means = minute_means(sample_stream(spark, source_path, max_files_per_trigger), tables, store)
    run_stream(means, residual_batch_fn(store, on_new_minutes), f"{store.root}/_checkpoints/{name}", output="update")
    return store.read("disturbance").select("station", "minute", "e_avg", "sq", "sc", "dist", "dlat")


def minute_residual_stream(spark: SparkSession, source_path: str, tables, store: Store,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live minute-residual job until the source is consumed; returns the disturbance table."""
    return _run_minutes(spark, source_path, tables, store, "minute_residual", None, max_files_per_trigger)


# ------------------------------------------------------------------ live decomposition
LIVE_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("minute", T.TimestampType()),
                            T.StructField("sq", T.DoubleType()), T.StructField("sc", T.DoubleType())])


def _filled(minutes: np.ndarray, values: np.ndarray, limit: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Fill the first ``limit`` minutes of each gap between valued minutes (epoch minutes, sorted).

    Returns the filled values and the place of every given minute among them. A gap is filled from its
    two edges alone, so the filled series of any stretch is a slice of this one.
    """
    gaps = np.diff(minutes)
    places = np.r_[0, np.cumsum(np.minimum(gaps, limit + 1))]
    before = np.repeat(np.arange(len(minutes)), np.diff(np.r_[places, places[-1] + 1]))
    step = np.arange(places[-1] + 1) - places[before]
    slope = np.r_[np.diff(values) / gaps, 0.0]
    return values[before] + slope[before] * step, places


@lru_cache(maxsize=4)
def last_point_weights(n: int) -> np.ndarray:
    """What each of ``n`` equally spaced values adds to Sq and SC at the last one (two rows).

    Both are band filters, that is sums over the series with weights that depend on the distance only, so one
    transform for each length replaces one for each minute.
    """
    bins = np.arange(n // 2 + 1)
    low = ((bins <= n // SP.SECULAR_PERIOD_MINUTES) & (2 * bins < n)) | (bins == 0)
    return np.stack([np.fft.irfft(keep.astype(float), n=n)[::-1] for keep in (SP.selected_bins(n), low)])


def _live_points(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sq and SC of each new minute, at the end of the ``LIVE_ROWS`` rows that lead to it."""
    pdf = pdf.sort_values("minute").reset_index(drop=True)
    values, places = _filled(pdf["epoch_minute"].to_numpy(), pdf["e_avg"].to_numpy(dtype="float64"))
    end = np.flatnonzero(pdf["is_new"].to_numpy(dtype=bool))
    begin = np.maximum(0, end + 1 - LIVE_ROWS)
    end, begin = end[end + 1 - begin >= SP.MIN_POINTS], begin[end + 1 - begin >= SP.MIN_POINTS]
    size = places[end] - places[begin] + 1
    found = np.empty((len(end), 2))
    for i in np.argsort(size, kind="stable"):  # equal lengths share their weights
        found[i] = last_point_weights(int(size[i])) @ values[places[begin[i]]:places[end[i]] + 1]
    return pd.DataFrame({"station": pdf["station"].to_numpy()[end], "minute": pdf["minute"].to_numpy()[end],
                         "sq": found[:, 0], "sc": found[:, 1]})


def live_decomposition(disturbance: DataFrame, new_keys: DataFrame, block_rows: int = BACKLOG_ROWS) -> DataFrame:
    """``station, minute, sq, sc`` of the minutes ``new_keys``, each from its own trailing series.

    A station's series is cut into blocks of ``block_rows`` rows. Each block with new minutes is one task
    that also gets the rows leading to it, so a long backlog is shared out.
    """
    d = (disturbance.where(F.col("e_avg").isNotNull()).select("station", "minute", "e_avg")
         .join(new_keys.select("station").distinct(), "station", "left_semi"))
    d = number_rows(d, ["station"], [F.col("minute")], F.to_date("minute")).drop("n_total")
    d = d.join(new_keys.select("station", "minute", F.lit(True).alias("is_new")), ["station", "minute"], "left")
    d = d.withColumn("own", F.floor((F.col("pos") - 1) / block_rows))
    wanted = d.where("is_new").select("station", F.col("own").alias("block")).distinct()
    last = F.floor((F.col("pos") + (LIVE_ROWS - 2)) / block_rows)
    copies = d.withColumn("block", F.explode(F.sequence("own", last))).join(wanted, ["station", "block"])
    return copies.select(
        "station", "block", "minute", "e_avg", F.floor(F.unix_timestamp("minute") / 60).alias("epoch_minute"),
        (F.coalesce("is_new", F.lit(False)) & (F.col("own") == F.col("block"))).alias("is_new"),
    ).groupBy("station", "block").applyInPandas(_live_points, LIVE_SCHEMA)


def decomposition_batch_fn(store: Store, tables):
    """Hook run after each residual batch: decompose the trailing series of each new minute."""
    stations = tables.stations

    def on_new(new_keys: DataFrame, batch_id: int) -> None:
        ship_package(store.spark)
        d = store.read("disturbance").select("station", "minute", F.col("e_avg").alias("e"))
        pts = live_decomposition(store.read("disturbance"), new_keys)
        update_decomposition_rows(store, SP.disturbance_dlat(pts.join(d, ["station", "minute"]), stations))

    return on_new


def decomposition_stream(spark: SparkSession, source_path: str, tables, store: Store,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Live residuals plus, for each newly closed minute, its own trailing decomposition."""
    return _run_minutes(spark, source_path, tables, store, "decomposition", decomposition_batch_fn(store, tables),
                        max_files_per_trigger)
