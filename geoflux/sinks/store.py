"""Job-state tables kept as partitioned Parquet under one shared folder.

Parquet has no MERGE, so an upsert reads the partitions the update touches,
combines old and new rows on the key, writes the result to a staging folder
(cutting the lineage to the table being replaced) and then overwrites exactly
those partitions (dynamic partition overwrite). Re-running a merge gives the
same table, which is what makes the jobs safe to retry after a lost executor
or a stopped run. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

K_INDEX = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("time_calc", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("range_h", T.DoubleType()),
    T.StructField("range_d", T.DoubleType()),
    T.StructField("range_used", T.DoubleType()),
    T.StructField("component_used", T.StringType()),
    T.StructField("k_est", T.IntegerType()),
    T.StructField("qc_flag", T.IntegerType()),
    T.StructField("n_valid_h", T.IntegerType()),
    T.StructField("n_valid_d", T.IntegerType()),
    T.StructField("sr_start", T.TimestampType()),
    T.StructField("sr_end", T.TimestampType()),
    T.StructField("quiet_days_used", T.IntegerType()),
    T.StructField("sr_run_id", T.LongType()),
    T.StructField("sr_months_used", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])
K_WRITTEN = [f.name for f in K_INDEX.fields if f.name not in ("station", "time_calc", "created_at")]

SR_RUN = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("sr_start", T.TimestampType()),
    T.StructField("sr_end", T.TimestampType()),
    T.StructField("quiet_days_used", T.IntegerType()),
    T.StructField("sr_months_used", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("notes", T.StringType()),
])

SR_CURVE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("minute_of_day", T.IntegerType()),
    T.StructField("sr_h", T.DoubleType()),
])

DISTURBANCE = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("e_avg", T.DoubleType()),
    T.StructField("sq", T.DoubleType()),
    T.StructField("sc", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("dlat", T.DoubleType()),
])

PARTITIONS = {"k_index": ["station", "day"], "disturbance": ["station", "day"],
              "sr_run": ["station"], "sr_curve": ["station"], "live_days": ["station"],
              "filled_archive": ["station", "month"], "news_copies": ["share"], "news_archive": ["share"]}
SCHEMAS = {"k_index": K_INDEX, "disturbance": DISTURBANCE, "sr_run": SR_RUN, "sr_curve": SR_CURVE}


class Store:
    """The tables of one deployment under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs(self.path(name))
        return fs.exists(p)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table, or an empty frame of its schema when nothing was written yet."""
        schema = schema or SCHEMAS[name]
        parts = PARTITIONS.get(name, [])
        full = T.StructType(list(schema.fields))  # StructType.add mutates: never touch the shared schema
        for c in parts:
            if c not in schema.fieldNames():
                full = full.add(c, T.DateType() if c == "day" else T.StringType())
        if not self.exists(name):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` below the store and read it back: one computation, lineage cut."""
        path = f"{self.root}/_results/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def once(self, df: DataFrame, name: str) -> DataFrame:
        """The frame stored under ``name``; ``df`` is computed only if no earlier attempt has finished writing it."""
        if not self.exists(f"{name}/_SUCCESS"):
            df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(*PARTITIONS.get(name, [])).parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``, through a staging copy."""
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        staged = self.spark.read.parquet(staging)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS[name]).parquet(self.path(name)))
        fs, p = self._fs(staging)
        fs.delete(p, True)  # this run's own staging copy

    def merge(self, name: str, updates: DataFrame, keys: list[str], combine) -> None:
        """Upsert ``updates`` on ``keys``; ``combine(old, new)`` gives the merged rows.

        ``old`` is the stored rows of the touched partitions; ``combine`` returns
        the full contents of those partitions.
        """
        parts = PARTITIONS[name]
        old = self.read(name, None if name in SCHEMAS else updates.schema).join(updates.select(*parts).distinct(), parts, "left_semi")
        self.overwrite_partitions(name, combine(old, updates))


def upsert_k_rows(store: Store, rows: DataFrame) -> None:
    """Merge K rows on (station, time_calc): written columns replaced, first ``created_at`` kept."""
    new = (rows.select("station", "time_calc", *K_WRITTEN).withColumn("day", F.to_date("time_calc"))
           .withColumn("_new", F.lit(True)))

    def combine(old, upd):
        j = old.alias("o").join(upd.alias("n"), ["station", "time_calc", "day"], "full")
        has_new = F.coalesce(F.col("n._new"), F.lit(False))
        cols = [F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in K_WRITTEN]
        created = F.coalesce(F.col("o.created_at"), F.current_timestamp()).alias("created_at")
        return j.select("station", "time_calc", *cols, created, "day")

    store.merge("k_index", new, ["station", "time_calc"], combine)


def upsert_minute_residual(store: Store, minutes: DataFrame) -> None:
    """Insert new (station, minute) rows; on existing ones replace only ``e_avg``."""
    new = (minutes.select("station", "minute", "e_avg").withColumn("day", F.to_date("minute"))
           .withColumn("_new", F.lit(True)))

    def combine(old, upd):
        j = old.alias("o").join(upd.alias("n"), ["station", "minute", "day"], "full")
        has_new = F.coalesce(F.col("n._new"), F.lit(False))
        return j.select(
            "station", "minute",
            F.when(has_new, F.col("n.e_avg")).otherwise(F.col("o.e_avg")).alias("e_avg"),
            *[F.col(f"o.{c}").alias(c) for c in ("sq", "sc", "dist", "dlat")], "day")

    store.merge("disturbance", new, ["station", "minute"], combine)


def update_decomposition_rows(store: Store, values: DataFrame, scope_filter=None) -> None:
    """Set sq, sc, dist, dlat on existing disturbance rows only (never inserts)."""
    new = (values.select("station", "minute", "sq", "sc", "dist", "dlat").withColumn("day", F.to_date("minute"))
           .withColumn("_new", F.lit(True)))

    def combine(old, upd):
        o = old if scope_filter is None else scope_filter(old)
        j = old.alias("o").join(upd.alias("n"), ["station", "minute", "day"], "left")
        in_scope = F.coalesce(F.col("n._new"), F.lit(False))
        if scope_filter is not None:
            keys = o.select("station", "minute", F.lit(True).alias("_in"))
            j = j.join(keys, ["station", "minute"], "left")
            in_scope = in_scope & F.coalesce(F.col("_in"), F.lit(False))
        return j.select("station", "minute", F.col("o.e_avg").alias("e_avg"),
                        *[F.when(in_scope, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                          for c in ("sq", "sc", "dist", "dlat")], "day")

    store.merge("disturbance", new, ["station", "minute"], combine)
