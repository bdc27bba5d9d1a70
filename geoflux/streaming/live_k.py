"""Hourly K over a sample stream, with the daily curve renewed whenever late samples change it.

The regular daily curve (SR) of a day rests on quiet days of up to six months before it. The job keeps one small row
per station and day with all that the curve needs: activity, median and hourly medians. A batch recomputes
these rows for the days whose values its samples change. Curves that rest on such a day are fitted again from the stored rows,
without a look at older samples, and if a curve differs, it becomes a new revision and K is computed again
for its day. The result is the same however the samples are cut into batches.

The row table is written last. A batch that is run again after a stop therefore starts from the state before
it, and every other write replaces what the first attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.functions.values import valid
from geoflux.operators import curves as C
from geoflux.operators.quiet import daily_activity
from geoflux.operators.series import HAMPEL_WINDOW, splice_minute
from geoflux.plans.daily_curve import save_runs, stored_runs
from geoflux.plans.kindex import k_of_closes, k_table
from geoflux.sinks.store import Store, upsert_k_rows
from geoflux.sources.observatory_files import station_baseline
from geoflux.streaming.live import run_stream, sample_stream
from geoflux.tables import VECTOR_SAMPLES

MIN_POINTS = 1200  # valued minutes of a day that may be a quiet day
NEAR_ROWS = HAMPEL_WINDOW + 1  # samples on each side that take part in the despiking of one

LIVE_DAYS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("newest", T.TimestampType()),                  # latest sample of the day
    T.StructField("closes", T.ArrayType(T.TimestampType())),     # of the day, with a sample in their window
    T.StructField("samples", T.LongType()),                      # that count for H
    T.StructField("delta_h", T.DoubleType()),                    # this and the rest: NULL below MIN_POINTS
    T.StructField("day_median", T.DoubleType()),
    T.StructField("hours", T.ArrayType(T.StructType([T.StructField("hour", T.IntegerType()),
                                                     T.StructField("hv", T.DoubleType())]))),
])
KEYS = ["station", "day"]


def day_rows(minutes: DataFrame) -> DataFrame:
    """What daily curves need of each day with enough valued minutes."""
    daily = daily_activity(minutes, MIN_POINTS)
    median, hourly = C.day_profiles(minutes, daily)
    hours = hourly.groupBy(*KEYS).agg(F.collect_list(F.struct(F.col("hour").cast("int").alias("hour"), "hv")).alias("hours"))
    return daily.join(median, KEYS).join(hours, KEYS).select(*KEYS, "delta_h", "day_median", "hours")


def near_days(days: DataFrame, changed: DataFrame, rows: int = NEAR_ROWS) -> DataFrame:
    """The days of a station that have one of the ``rows`` samples before or after a changed day, and that day."""
    placed = days.where("samples > 0").select(
        *KEYS, "samples", F.sum("samples").over(Window.partitionBy("station").orderBy("day")).alias("_end"))
    placed = placed.withColumn("_begin", F.col("_end") - F.col("samples"))
    spans = placed.join(changed.select(*KEYS), KEYS).select(
        "station", (F.col("_begin") - rows).alias("_from"), (F.col("_end") + rows).alias("_to"))
    return (placed.join(spans, "station").where((F.col("_end") > F.col("_from")) & (F.col("_begin") < F.col("_to")))
            .select(*KEYS).distinct())


def _touched_closes(samples: DataFrame) -> DataFrame:
    """The whole hours whose three-hour window holds one of the samples."""
    minute = F.date_trunc("minute", "time")
    hours = F.sequence(F.date_trunc("hour", minute + F.expr("INTERVAL 59 MINUTES")),
                       F.date_trunc("hour", minute + F.expr("INTERVAL 179 MINUTES")), F.expr("INTERVAL 1 HOUR"))
    return samples.select("station", minute.alias("time")).distinct().select("station", F.explode(hours).alias("close")).distinct()


class LiveK:
    """The ``foreachBatch`` body and the state it keeps in ``store``."""

    def __init__(self, store: Store, tables):
        self.store, self.tables = store, tables
        self.baseline = station_baseline(tables.baseline_files)
        self.cutover = tables.stations.select("station", "cutover")

    def _of_days(self, table: DataFrame, days: DataFrame) -> DataFrame:
        """Rows of ``table(station, time)`` on the given days; calendar days reach the scan as a filter."""
        span = days.agg(F.min("day").alias("a"), F.date_add(F.max("day"), 1).alias("b")).first()
        if span.a is None:
            return table.limit(0)
        found = table.where((F.col("time") >= F.lit(span.a).cast("timestamp")) & (F.col("time") < F.lit(span.b).cast("timestamp")))
        if "day" in table.columns:
            calendar = [r.day for r in days.select("day").distinct().collect()]  # one per calendar day at most
            return found.where(F.col("day").isin(calendar)).join(days, KEYS, "left_semi").drop("day")
        return found.withColumn("day", F.to_date("time")).join(days, KEYS, "left_semi").drop("day")

    def _samples(self, batch_id: int) -> DataFrame:
        schema = T.StructType([*VECTOR_SAMPLES.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
        return (self.store.spark.read.schema(schema).parquet(self.store.path("live_samples"))
                .where(F.col("batch_id") <= batch_id).drop("batch_id"))

    def _for_h(self, samples: DataFrame) -> DataFrame:
        """The samples that the minute series of H is made of."""
        return (samples.where(valid("x").isNotNull()).join(self.cutover, "station", "left")
                .where(F.col("cutover").isNull() | (F.col("time") >= F.col("cutover"))).drop("cutover"))

    def _known_days(self) -> DataFrame:
        if self.store.exists("live_days"):
            return self.store.read("live_days", LIVE_DAYS)
        t = self.tables
        archive = splice_minute(t.minute_archive, t.vector_samples.limit(0), t.stations, self.baseline, dense=False)
        rows = self.store.materialize(archive, "live_archive")
        rows = day_rows(rows).withColumn("samples", F.lit(0).cast("long"))
        self.store.overwrite_partitions("live_days", self.store.spark.createDataFrame([], LIVE_DAYS).unionByName(
            rows, allowMissingColumns=True))
        return self.store.read("live_days", LIVE_DAYS)

    def _renewed_days(self, known: DataFrame, batch: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The day rows that the batch changes, and the days among them whose H it changes."""
        changed = self._for_h(batch).select(*KEYS).distinct()
        counts = self._for_h(self._of_days(samples, changed)).groupBy("station", F.to_date("time").alias("day")).agg(
            F.count("*").alias("_samples"))
        newest = batch.groupBy(*KEYS).agg(F.max("time").alias("_newest"))
        closes = _touched_closes(batch).groupBy("station", F.to_date("close").alias("day")).agg(
            F.collect_set("close").alias("_closes"))
        seen = known.join(newest.join(closes, KEYS, "full").join(counts, KEYS, "full"), KEYS, "full").select(
            *KEYS, F.greatest("newest", "_newest").alias("newest"),
            F.array_union(F.coalesce("closes", F.array().cast("array<timestamp>")),
                          F.coalesce("_closes", F.array().cast("array<timestamp>"))).alias("closes"),
            F.coalesce("_samples", "samples", F.lit(0)).cast("long").alias("samples"), "delta_h", "day_median", "hours",
            (F.col("_newest").isNotNull() | F.col("_closes").isNotNull()).alias("_touched"))
        seen = self.store.materialize(seen, "live_seen")
        values = self.store.materialize(near_days(seen, changed), "live_changed")
        t = self.tables
        minutes = splice_minute(self._of_days(t.minute_archive, values), self._of_days(samples, near_days(seen, values)),
                                t.stations, self.baseline, dense=False)
        minutes = minutes.withColumn("day", F.to_date("minute")).join(values, KEYS, "left_semi").drop("day")
        rows = day_rows(self.store.materialize(minutes, "live_minutes"))
        fresh = seen.join(values, KEYS, "left_semi").drop("delta_h", "day_median", "hours", "_touched").join(rows, KEYS, "left")
        kept = seen.where("_touched").drop("_touched").join(values, KEYS, "left_anti")
        return self.store.materialize(fresh.unionByName(kept), "live_rows"), values

    def _renewed_curves(self, days: DataFrame, changed: DataFrame, wanted: DataFrame) -> DataFrame:
        """Fit the curves of days with due closes (``wanted``) that rest on a changed day or are missing; store those that differ."""
        held = stored_runs(self.store).select("station", F.to_date("run_time").alias("day")).distinct()
        resting = wanted.join(changed.select("station", F.col("day").alias("_day")), "station").where(
            (F.col("_day") <= F.col("day")) & (F.col("_day") >= F.add_months("day", -C.MAX_MONTHS))).select(*KEYS)
        due = self.store.materialize(resting.unionByName(wanted.join(held, KEYS, "left_anti").select(*KEYS)).distinct(), "live_due")
        lookback = C.sr_lookback(due, days.where("delta_h is not null").select(*KEYS, "delta_h"))
        hourly = days.select(*KEYS, F.explode("hours").alias("h")).select(*KEYS, "h.hour", "h.hv")
        anchors = C.anchors_of_profiles(lookback, days.where("day_median is not null").select(*KEYS, "day_median"), hourly)
        fitted = C.sr_build(lookback, C.sr_best_model(C.candidate_curves(anchors)))
        return save_runs(self.store, due.withColumn("run_time", F.col("day").cast("timestamp")), fitted, only_changed=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        (batch.where(F.col("time").isNotNull()).withColumn("day", F.to_date("time"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(store.path("live_samples")))
        known = self._known_days()
        if not store.exists("live_samples"):
            return
        samples = self._samples(batch_id)
        batch = batch.where(F.col("time").isNotNull()).withColumn("day", F.to_date("time"))
        rows, changed = self._renewed_days(known, batch, samples)
        days = known.join(rows.select(*KEYS), KEYS, "left_anti").unionByName(rows)

        before = known.groupBy("station").agg(F.max("newest").alias("_before"))
        now = days.groupBy("station").agg(F.max("newest").alias("_now"))
        after = F.col("close") + F.expr("INTERVAL 1 MINUTE")
        closes = (days.select(*KEYS, F.explode("closes").alias("close")).join(now, "station").where(after <= F.col("_now"))
                  .join(before, "station", "left"))
        closes = store.materialize(closes.withColumn("_new", F.col("_before").isNull() | (after > F.col("_before"))), "live_closes")
        curves = self._renewed_curves(days, changed, closes.select(*KEYS).distinct())
        touched = _touched_closes(batch).withColumn("_touched", F.lit(True))
        wanted = (closes.join(touched, ["station", "close"], "left")
                  .join(curves.select(*KEYS, F.lit(True).alias("_renewed")), KEYS, "left")
                  .where(F.col("_new") | F.col("_touched") | F.col("_renewed")))
        held = stored_runs(store).select("station", F.to_date("run_time").alias("day")).distinct()
        wanted = store.materialize(wanted.join(held, KEYS, "left_semi").select("station", "close"), "live_wanted")
        span = wanted.agg(F.min("close").alias("a"), F.max("close").alias("b")).first()
        if span.a is not None:
            on = wanted.select("station", F.explode(F.array(F.to_date("close"), F.date_sub(F.to_date("close"), 1))).alias("day"))
            found = k_of_closes(store, self.tables, wanted, self.baseline, (span.a, span.b),
                                vector=self._of_days(samples, on.distinct()))
            upsert_k_rows(store, found.where(F.col("status") == "ok"))
        store.merge("live_days", rows, KEYS, lambda old, new: old.join(new.select(*KEYS), KEYS, "left_anti").unionByName(new))


def k_index_hourly_stream(spark: SparkSession, source_path: str, tables, store: Store,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly K over the trailing three hours at every station, kept in the K table."""
    run_stream(sample_stream(spark, source_path, max_files_per_trigger), LiveK(store, tables), f"{store.root}/_checkpoints/k_hourly")
    return k_table(store).drop("created_at")
