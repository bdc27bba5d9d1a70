"""Observatory text files: yearly baselines, IAGA-2002 minute files, model documents.

Each table holds one whole file per row (``path``, ``content``). Parsing is
row-local array work on the executors: a file is split into lines with
``posexplode`` and every line is typed with ``try_cast``, so the work spreads
over files and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.functions.values import valid

_WS = r"[\s ﻿]+"
_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _trim_ws(c):
    return F.regexp_replace(c, r"^[\s ﻿]+|[\s ﻿]+$", "")


# ---------------------------------------------------------------- baselines
def baseline_load(baseline_files: DataFrame) -> DataFrame:
    """Rows ``(doy, h, d, z, f)`` of yearly baseline files, observed and adopted pooled.

    Lines are read until the first one starting with ``Comments``; blank,
    ``*``, short and non-numeric lines are skipped. 99999 means no value.
    """
    lines = baseline_files.select(
        "path",
        F.regexp_extract("path", r"(?:^|/)blv/([^/]+)/", 1).alias("station"),
        F.regexp_extract("path", r"(\d{4})\.[bB][lL][vV]$", 1).alias("year_s"),
        F.posexplode(F.split("content", "\n")).alias("pos", "raw"),
    ).select(
        "path", "station", "year_s",
        (F.col("pos") + 1).alias("line_no"),
        _trim_ws(F.col("raw")).alias("line"),
    )
    stop = (lines.where(F.col("line").startswith("Comments"))
            .groupBy("path").agg(F.min("line_no").alias("stop_no")))
    fields = F.split("line", _WS)
    parsed = (
        lines.join(stop, "path", "left")
        .where(F.col("stop_no").isNull() | (F.col("line_no") < F.col("stop_no")))
        .where((F.col("line") != "") & ~F.col("line").startswith("*"))
        .withColumn("f", fields)
        .where(F.size("f") >= 5)
        .where(F.col("f")[0].rlike(r"^[+-]?\d+$")
               & F.col("f")[1].rlike(_NUM) & F.col("f")[2].rlike(_NUM)
               & F.col("f")[3].rlike(_NUM) & F.col("f")[4].rlike(_NUM))
    )

    def val(i):
        v = F.col("f")[i].try_cast("double")
        return F.when(F.floor(F.abs(v)) != 99999, v)

    return parsed.select(
        "path",
        F.when(F.col("station") != "", F.col("station")).alias("station"),
        F.col("year_s").try_cast("int").alias("year"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("f")[0].try_cast("int").alias("doy"),
        val(1).alias("h"), val(2).alias("d"), val(3).alias("z"), val(4).alias("f"),
    )


def baseline_mean(baseline_rows: DataFrame, first_doy: int = 310, last_doy: int = 342) -> DataFrame:
    """Mean H, D (arc-minutes), Z and F per station and year over a day-of-year window."""
    return (
        baseline_rows.where(F.col("doy").between(first_doy, last_doy))
        .groupBy("station", "year")
        .agg(F.avg("h").alias("h0"), F.avg("d").alias("d0_min"),
             F.avg("z").alias("z0"), F.avg("f").alias("f0"),
             F.count(F.lit(1)).alias("n_rows"))
    )


def station_baseline(baseline_files: DataFrame, first_doy: int = 310, last_doy: int = 342) -> DataFrame:
    """One baseline row per station: the greatest year that has rows in the window.

    Columns ``station, h0, d0_min, z0, f0``; one row per station, sent to every task that joins it. Joined by a
    shuffle, all samples of a station would meet in one task.
    """
    means = baseline_mean(baseline_load(baseline_files), first_doy, last_doy)
    best = means.groupBy("station").agg(
        F.max_by(F.struct("h0", "d0_min", "z0", "f0"), "year").alias("b"))
    return F.broadcast(best.select("station", "b.h0", "b.d0_min", "b.z0", "b.f0"))


# ---------------------------------------------------------------- IAGA-2002
def delivered_iaga_files(iaga_files: DataFrame) -> DataFrame:
    """The files lying directly in ``iaga/<CODE>/`` whose name ends in ``.min``, any case."""
    return iaga_files.where(F.col("path").rlike(r"(?:^|/)iaga/[^/]+/[^/]+\.[mM][iI][nN]$"))


def iaga_folder_load(iaga_files: DataFrame) -> DataFrame:
    """Rows of IAGA-2002 minute files lying directly in ``iaga/<CODE>/`` (``.min``, any case).

    The first line starting with ``DATE`` names the columns; files without it
    are skipped. Columns are matched by the letter after the station code.
    """
    files = delivered_iaga_files(iaga_files).select(
        "path",
        F.regexp_extract("path", r"(?:^|/)iaga/([^/]+)/[^/]+$", 1).alias("station"),
        F.split("content", "\n").alias("lines"),
    )
    files = files.withColumn(
        "hdr_pos", F.array_position(F.transform("lines", lambda l: l.startswith("DATE")), True))
    files = files.where(F.col("hdr_pos") > 0).withColumn(
        "hdr", F.split(_trim_ws(F.element_at("lines", F.col("hdr_pos").cast("int"))), _WS))

    def col_pos(letter):
        return F.array_position(
            F.transform("hdr", lambda f: (F.upper(f) != "DOY") & (F.upper(f) != "DATE")
                        & (F.upper(f) != "TIME") & (F.length(f) > 1)
                        & (F.upper(F.substring(f, -1, 1)) == letter)), True)

    files = files.select(
        "path", "station", "hdr_pos",
        F.array_position(F.transform("hdr", lambda f: F.upper(f) == "DOY"), True).alias("p_doy"),
        *[col_pos(c).alias(f"p_{c.lower()}") for c in "XYZGH"],
        F.posexplode("lines").alias("pos", "raw"),
    ).where(F.col("pos") + 1 > F.col("hdr_pos"))

    fld = F.split(_trim_ws(F.col("raw")), _WS)
    rows = files.withColumn("fld", fld).where(F.col("fld")[0].rlike(r"^\d{4}-\d{2}-\d{2}$"))
    rows = rows.withColumn(
        "time", F.try_to_timestamp(F.concat_ws(" ", F.get("fld", F.lit(0)), F.get("fld", F.lit(1)))))
    rows = rows.where(F.col("time").isNotNull())

    def field(p):
        v = F.when(F.col(p) > 0, F.try_element_at("fld", F.col(p).cast("int")))
        return valid(v.try_cast("double"))

    return rows.select(
        "path", "station", "time",
        F.when(F.col("p_doy") > 0, F.try_element_at("fld", F.col("p_doy").cast("int"))).try_cast("int").alias("doy"),
        field("p_x").alias("x"), field("p_y").alias("y"), field("p_z").alias("z"),
        field("p_g").alias("g"), field("p_h").alias("h"),
    )


# ---------------------------------------------------------------- model documents
MODEL_DOC = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("table_minuto", T.StringType()),
    T.StructField("table_lemi", T.StringType()),
    T.StructField("fecha_modelo", T.DateType()),
    T.StructField("ventana_start", T.DateType()),
    T.StructField("ventana_end", T.DateType()),
    T.StructField("quiet_days_por_mes", T.IntegerType()),
    T.StructField("quiet_days_total", T.IntegerType()),
    T.StructField("quiet_days", T.ArrayType(T.DateType())),
    T.StructField("coef", T.StructType([
        T.StructField("a0", T.DoubleType()), T.StructField("a1", T.DoubleType())])),
    T.StructField("daily_mean_H", T.ArrayType(T.StructType([
        T.StructField("fecha", T.DateType()), T.StructField("H_mean", T.DoubleType())]))),
    T.StructField("timestamp_utc", T.StringType()),
])


def _model_docs(model_files: DataFrame) -> DataFrame:
    return model_files.select(
        "path", "content",
        F.json_object_keys("content").isNotNull().alias("is_object"),
    )


def model_json_load(model_files: DataFrame) -> DataFrame:
    """One row per model document that parses as a JSON object, any of the three layouts."""
    docs = _model_docs(model_files).where("is_object").select(
        "path", F.from_json("content", MODEL_DOC).alias("d"))
    folder = F.regexp_extract("path", r"(?:^|/)models/([^/]+)/", 1)
    return docs.select(
        "path",
        F.coalesce(F.col("d.station"), F.when(folder != "", folder)).alias("station"),
        F.col("d.fecha_modelo").alias("model_date"),
        F.col("d.ventana_start").alias("window_start"),
        F.col("d.ventana_end").alias("window_end"),
        F.col("d.quiet_days_por_mes").alias("quiet_per_month"),
        F.col("d.quiet_days_total").alias("quiet_total"),
        F.col("d.quiet_days").alias("quiet_days"),
        F.col("d.coef.a0").alias("a0"),
        F.col("d.coef.a1").alias("a1"),
        F.col("d.source").alias("source"),
        F.when(F.col("d.daily_mean_H").isNotNull(), F.size("d.daily_mean_H"))
        .otherwise(F.lit(0)).cast("int").alias("n_daily"),
    )


def latest_model(models: DataFrame) -> DataFrame:
    """The current model per station: greatest model date, ties to the greatest path."""
    best = models.where(F.col("model_date").isNotNull() & F.col("station").isNotNull()).groupBy("station").agg(
        F.max_by(F.struct("model_date", "path", "a0", "a1"), F.struct("model_date", "path")).alias("m"))
    return best.select(
        "station", "m.model_date", "m.path", "m.a0", "m.a1",
        (F.col("m.a0").isNotNull() & F.col("m.a1").isNotNull()).alias("usable"))
