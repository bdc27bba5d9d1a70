"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VECTOR_SAMPLES = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

SCALAR_SAMPLES = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("f", T.DoubleType()),
])

MINUTE_ARCHIVE = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
])

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("geomag_lat_deg", T.DoubleType()),
    T.StructField("k_limits", T.ArrayType(T.DoubleType())),
    T.StructField("cutover", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("scalar_sensor", T.StringType()),
    T.StructField("installed", T.TimestampType()),
])

_PATH_CONTENT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

DST_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

NEWS_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType()),
])

AURORA_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

K_HISTORY = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time_calc", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("range_h", T.DoubleType()),
    T.StructField("k_est", T.IntegerType()),
    T.StructField("qc_flag", T.IntegerType()),
    T.StructField("n_valid_h", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

DISTURBANCE_HISTORY = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("e_avg", T.DoubleType()),
])

SCHEMAS = {
    "vector_samples": VECTOR_SAMPLES,
    "scalar_samples": SCALAR_SAMPLES,
    "minute_archive": MINUTE_ARCHIVE,
    "stations": STATIONS,
    "baseline_files": _PATH_CONTENT,
    "iaga_files": _PATH_CONTENT,
    "model_files": _PATH_CONTENT,
    "dst_pages": DST_PAGES,
    "news_responses": NEWS_RESPONSES,
    "aurora_responses": AURORA_RESPONSES,
    "k_history": K_HISTORY,
    "disturbance_history": DISTURBANCE_HISTORY,
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read(self.spark, self.root, name)
        raise AttributeError(name)
