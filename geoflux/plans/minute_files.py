"""Daily minute files of a station, and the minute archive completed from delivered ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.functions.values import in_range, minute_start, valid
from geoflux.operators.series import scan_minute_archive
from geoflux.sinks.store import Store

MINUTES = 1440
# Samples outside these years come from loggers whose clock was reset.
FIRST_TIME, END_TIME = "2000-01-01", "2100-01-01"


def minute_components(vector: DataFrame, scalar: DataFrame, baseline: DataFrame, min_samples: int = 20) -> DataFrame:
    """``station, time, doy, x, y, z, g`` for all 1,440 minutes of every station-day with a valued minute.

    x, y and z are geographic components in nT, g is the total field from the vector samples minus the scalar one.
    """
    sane = in_range(F.col("time"), FIRST_TIME, END_TIME)
    v = vector.where(sane).select("station", minute_start("time").alias("time"), *[valid(c).alias(c) for c in "xyz"])
    means = (v.where("x is not null and y is not null and z is not null").groupBy("station", "time")
             .agg(F.count("*").alias("_n"), *[F.avg(c).alias(f"_{c}") for c in "xyz"]).where(F.col("_n") >= min_samples))
    known = baseline.where("h0 is not null and d0_min is not null and z0 is not null").select("station", "h0", "d0_min", "z0")
    h, d, z = F.col("h0") + F.col("_x"), F.radians((F.col("d0_min") + F.col("_y")) / 60), F.col("z0") + F.col("_z")
    means = means.join(known, "station").select(
        "station", "time", (h * F.cos(d)).alias("x"), (h * F.sin(d)).alias("y"), z.alias("z"), F.sqrt(h * h + z * z).alias("_f"))
    field = scalar.where(sane).groupBy("station", minute_start("time").alias("time")).agg(F.avg(valid("f")).alias("_scalar"))
    means = means.join(field, ["station", "time"], "left").withColumn("g", F.col("_f") - F.col("_scalar"))
    days = means.select("station", F.to_date("time").alias("_day")).distinct()
    minutes = days.select("station", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MINUTES - 1)), lambda m: F.col(
        "_day").cast("timestamp") + F.make_dt_interval(mins=m))).alias("time"))
    return minutes.join(means, ["station", "time"], "left").select(
        "station", "time", F.dayofyear("time").alias("doy"), "x", "y", "z", "g")


def _header(label: str, value) -> F.Column:
    return F.concat(F.rpad(F.concat(F.lit(f" {label:<23}"), F.coalesce(value.cast("string"), F.lit(""))), 69, " "), F.lit("|"))


def iaga_documents(minutes: DataFrame, stations: DataFrame) -> DataFrame:
    """``station, day, content``: the IAGA-2002 text of every station-day of ``minute_components``."""
    code = F.col("station")
    value = [F.format_string("%11.2f", F.coalesce(c, F.lit(99999.0))) for c in ("x", "y", "z", "g")]
    line = F.concat(F.date_format("time", "yyyy-MM-dd HH:mm:ss.SSS"), F.format_string(" %03d  ", "doy"), *value)
    bodies = minutes.groupBy("station", F.to_date("time").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("time", line.alias("line")))).alias("rows"))
    described = stations.select("station", F.trim("name").alias("name"), "latitude", "longitude", "elevation_m")
    head = [_header(label, value) for label, value in (
        ("Format", F.lit("IAGA-2002")), ("Station Name", F.col("name")), ("IAGA Code", code),
        ("Geodetic Latitude", F.round("latitude", 3)), ("Geodetic Longitude", F.round("longitude", 3)),
        ("Elevation", F.round("elevation_m", 0).cast("int")), ("Reported", F.lit("XYZG")),
        ("Data Interval Type", F.lit("1-minute (00:00-00:59)")))]
    columns = F.concat(F.lit("DATE       TIME         DOY  "), *[F.lpad(F.concat(code, F.lit(c)), 11, " ") for c in "XYZG"], F.lit("   |"))
    return bodies.join(described, "station", "left").select(
        "station", "day", F.concat_ws("\n", *head, columns, F.col("rows.line")).alias("content"))


def write_iaga_files(documents: DataFrame, folder: str) -> None:
    """Write one text file for each station and day, below ``station=<code>/day=<date>``."""
    documents.repartition("station", "day").write.mode("overwrite").partitionBy("station", "day").text(folder)


def read_iaga_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files written by :func:`write_iaga_files` as ``path, content`` rows, named as stations name their deliveries."""
    schema = T.StructType([T.StructField("content", T.StringType()), T.StructField("station", T.StringType()),
                           T.StructField("day", T.DateType())])
    found = spark.read.schema(schema).text(folder, wholetext=True)
    name = F.concat(F.lit("iaga/"), F.col("station"), F.lit("/"), F.lower("station"), F.date_format("day", "yyyyMMdd"), F.lit("vmin.min"))
    return found.select(name.alias("path"), "content")


FILLED_ARCHIVE = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("month", T.StringType()),
])


def file_minutes(file_rows: DataFrame) -> DataFrame:
    """``station, minute, h``: the mean of H in all delivered files, from their X and Y where they have no H."""
    value = F.coalesce("h", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))
    return file_rows.groupBy("station", minute_start("time").alias("minute")).agg(F.avg(value).alias("h")).where("h is not null")


def archive_gap_fill(store: Store, archive: DataFrame, baseline: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Complete the minute archive from delivered minute files, and keep the result as a table with each value's source.

    A value of the archive is never replaced. A minute that only files have takes their latest mean. Months without
    new or other values are not written again, so filling again from the same files changes nothing.
    """
    kept = scan_minute_archive(archive, baseline).where("h is not null").select(
        "station", "minute", "h", F.lit("archive").alias("source"))
    delivered = file_minutes(file_rows).withColumn("source", F.lit("file"))
    new = kept.unionByName(delivered).withColumn("month", F.date_format("minute", "yyyy-MM"))
    keys = ["station", "minute", "month"]
    held = store.read("filled_archive", FILLED_ARCHIVE).select(*keys, F.col("h").alias("_h"), F.col("source").alias("_source"))
    other = F.col("_source").isNull() | (F.col("source") < F.col("_source")) | (
        (F.col("source") == F.col("_source")) & (F.abs(F.col("h") - F.col("_h")) > 1e-9))
    new = store.materialize(new.join(held, keys, "left").where(other).select(*new.columns), "archive_and_files")

    def by_rank(old: DataFrame, rows: DataFrame) -> DataFrame:
        both = old.select(*rows.columns, F.lit(1).alias("_stored")).unionByName(rows.withColumn("_stored", F.lit(0)))
        first = F.min_by(F.struct("h", "source"), F.struct("source", "_stored")).alias("_first")  # "archive" is before "file"
        return both.groupBy(*keys).agg(first).select("station", "minute", "_first.h", "_first.source", "month")

    store.merge("filled_archive", new, keys, by_rank)
    return store.read("filled_archive", FILLED_ARCHIVE).select("station", "minute", "h", "source")
