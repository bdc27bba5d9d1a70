"""Checks of the observatories' records: sensor outages, steps between sources, and stored K values that no longer hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.functions.values import in_range, is_valid, minute_start, valid
from geoflux.operators.kindex import newest_closes
from geoflux.operators.medians import medians
from geoflux.operators.series import scan_minute_archive
from geoflux.plans.kindex import compute_k
from geoflux.plans.minute_files import END_TIME, FIRST_TIME, file_minutes
from geoflux.sinks.store import Store

SOURCE_PAIRS = [("archive", "file"), ("archive", "sensor"), ("file", "sensor")]


# ------------------------------------------------------------------ outages
def sensor_outages(vector: DataFrame, scalar: DataFrame, max_gap: float = 60) -> DataFrame:
    """Every time for which an instrument gave no reading for over ``max_gap`` seconds.

    ``n_unusable`` counts the rows that the logger delivered meanwhile without a value. An outage that lasts to the
    latest reading of all instruments is open: it has no ``first_after``. Samples are put in order by hour, so that
    no task holds a whole instrument; outages over several hours are joined from one row for each hour.
    """
    rows = vector.select("station", F.lit("vector").alias("instrument"), "time", is_valid("x").alias("usable")).unionByName(
        scalar.select("station", F.lit("scalar").alias("instrument"), "time", is_valid("f").alias("usable")))
    rows = rows.where(in_range(F.col("time"), FIRST_TIME, END_TIME))
    latest = rows.where("usable").agg(F.unix_micros(F.max("time"))).first()[0]
    as_of = F.timestamp_micros(F.lit(latest).cast("long"))
    rows = rows.where(F.col("time") <= as_of).withColumn("hour", F.date_trunc("hour", "time"))

    hour = ["station", "instrument", "hour"]
    reading = F.max(F.when(F.col("usable"), F.col("time"))).over(Window.partitionBy(*hour).orderBy("time"))
    # One row for each reading time: what follows it until the next one, or the end of the hour.
    unusable = ~F.col("usable") & (F.col("reading").isNull() | (F.col("time") > F.col("reading")))
    spans = rows.withColumn("reading", reading).groupBy(*hour, "reading").agg(F.count_if(unusable).alias("n"))
    spans = spans.withColumn("next", F.lead("reading").over(Window.partitionBy(*hour).orderBy(F.col("reading").asc_nulls_first())))

    def seconds(begin, end):
        return (F.unix_micros(end) - F.unix_micros(begin)) / 1e6

    gap = F.when(seconds(F.col("reading"), F.col("next")) > max_gap,
                 F.struct(F.col("reading").alias("last_before"), F.col("next").alias("first_after"), "n"))
    hours = spans.groupBy(*hour).agg(
        F.min("reading").alias("first"), F.max("reading").alias("last"), F.collect_list(gap).alias("gaps"),
        F.coalesce(F.sum(F.when(F.col("reading").isNull(), F.col("n"))), F.lit(0)).alias("n_head"),
        F.max_by("n", "reading").alias("n_tail"))
    earlier = Window.partitionBy("station", "instrument").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.last("last", ignorenulls=True).over(earlier))

    def span(begin, end, n):
        return F.struct(F.col(begin).alias("last_before"), end.alias("first_after"), F.col(n).alias("n"))

    edges = F.array(span("before", F.col("first"), "n_head"), span("last", F.lit(None).cast("timestamp"), "n_tail"))
    found = hours.select("station", "instrument", F.explode(F.concat("gaps", edges)).alias("s")).select("station", "instrument", "s.*")
    found = found.where("last_before is not null").groupBy("station", "instrument", "last_before").agg(
        F.max("first_after").alias("first_after"), F.sum("n").alias("n_unusable"))
    length = seconds(F.col("last_before"), F.coalesce("first_after", as_of))
    return found.withColumn("seconds", length).where(F.col("seconds") > max_gap).select(
        "station", "instrument", "last_before", "first_after", "seconds", "n_unusable")


# ------------------------------------------------------------------ steps between sources
def source_offsets(store: Store, archive: DataFrame, vector: DataFrame, file_rows: DataFrame, baseline: DataFrame,
                   min_samples: int = 20) -> DataFrame:
    """How far two sources of a station's minute H are apart: the median difference, and the median distance from it.

    One row for each pair of archive, delivered files and sensor that have a minute in common. Medians are not
    moved by single spikes, so the sensor's values need no despiking.
    """
    sensor = (vector.where("time is not null").groupBy("station", minute_start("time").alias("minute"))
              .agg(F.count(valid("x")).alias("_n"), F.avg(valid("x")).alias("_x")).where(F.col("_n") >= min_samples)
              .join(baseline.select("station", "h0"), "station").select("station", "minute", (F.col("h0") + F.col("_x")).alias("h")))
    sources = {"archive": scan_minute_archive(archive, baseline), "file": file_minutes(file_rows), "sensor": sensor}
    every = None
    for name, minutes in sources.items():
        part = minutes.where("h is not null").select("station", "minute", F.lit(name).alias("source"), "h")
        every = part if every is None else every.unionByName(part)
    values = every.groupBy("station", "minute").agg(*[F.max(F.when(F.col("source") == s, F.col("h"))).alias(s) for s in sources])
    pairs = F.array(*[F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), (F.col(b) - F.col(a)).alias("step"))
                      for a, b in SOURCE_PAIRS])
    steps = values.select("station", "minute", F.explode(pairs).alias("p")).select("station", "minute", "p.*").where("step is not null")
    steps = store.materialize(steps, "source_steps")  # read three times

    keys = ["station", "source_a", "source_b"]
    offset = medians(steps, keys, "step").select(*keys, F.col("median").alias("h_offset"), F.col("n").alias("n_minutes"))
    spread = medians(steps.join(offset, keys).withColumn("distance", F.abs(F.col("step") - F.col("h_offset"))), keys, "distance")
    bounds = steps.groupBy(*keys).agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))
    return bounds.join(offset, keys).join(spread.select(*keys, F.col("median").alias("h_spread")), keys).select(
        *keys, "n_minutes", "first_minute", "last_minute", "h_offset", "h_spread")


# ------------------------------------------------------------------ stored K
def k_history_check(store: Store, tables) -> DataFrame:
    """Every stored K value beside the one that today's minute data, baselines and limits give.

    ``store`` takes the daily curves needed for it and should be a new one: curves stored earlier would be used
    again, and with them the data of their time. ``differs`` is NULL where either value is missing.
    """
    stored = newest_closes(tables.k_history).where("close is not null").join(tables.stations, "station", "left_semi")
    stored = store.materialize(stored, "stored_closes")
    first, last = stored.agg(F.min("close").cast("string"), F.max("close").cast("string")).first()
    new = compute_k(store, tables, stored.select("station", "close"), close_range=(first, last) if first else None)
    new = new.select("station", F.col("time_calc").alias("close"), "status", F.col("range_h").alias("range_new"), F.col("k_est").alias("k_new"))
    return stored.join(new, ["station", "close"]).select(
        "station", "close", F.col("k_est").alias("k_stored"), "status", "range_new", "k_new",
        (F.col("k_est") != F.col("k_new")).alias("differs"))
