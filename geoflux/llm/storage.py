"""Shared storage for lineage cuts, and running totals over a global order."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoflux import session


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach (``spark.checkpoint.dir``).

    A local session without the setting gets a scratch folder of its own; on a cluster
    the setting is required, because executors cannot see a folder of the driver's machine.
    """
    folder = session.shared_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="run-"))
        folder = session.shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def prepare(spark: SparkSession) -> None:
    """Make the shared folder known and this package importable on the executors."""
    shared_folder(spark)
    session.ship_package(spark)


def cut(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared folder; later reads start from there.

    Lost executors do not lose these rows, and Spark removes the files when the frame is
    no longer referenced (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)


def running_totals(frame: DataFrame, order: str, totals: dict[str, Column]) -> DataFrame:
    """Add, per row, the sum of each expression over all rows before it in ascending ``order``.

    ``totals`` maps a new column's name to the expression summed. Rows are dealt to ranges of
    ``order``; each range is summed once, and only those sums (one row per range) are put in
    one global order. ``frame`` should be narrow: its rows are written to the shared folder.
    Rows with equal ``order`` come in an arbitrary but gapless sequence.
    """
    ranged = cut(frame.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    sums = ranged.groupBy("_range").agg(*[F.sum(e).alias(f"_before_{n}") for n, e in totals.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", *[F.coalesce(F.sum(f"_before_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}")
                                   for n in totals])
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.select("*", *[F.coalesce(F.sum(e).over(inside), F.lit(0)).alias(n) for n, e in totals.items()])
    rows = rows.join(sums, "_range")
    return rows.select(*frame.columns, *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in totals])
