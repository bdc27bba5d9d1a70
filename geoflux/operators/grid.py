"""Regular time grids and ordered-series helpers that stay distributed.

A window over ``station`` alone would put a station's whole history into one
task. The helpers here split each series into bounded blocks instead:

* ``on_minute_grid`` completes a series to all its minutes day by day, so no
  single array holds a whole history and no empty minute is shuffled.
* ``number_rows`` gives every row its global position in the station's order
  from row numbers within an hour or a day plus a running total of their (small) counts.
* ``blocked`` cuts the numbered series into fixed-size blocks and copies
  ``halo`` rows from each neighbour, so a window framed by row counts sees
  exactly the rows it would see over the unsplit series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 17


def on_minute_grid(rows: DataFrame, bounds: DataFrame, keys: list[str], lo: str, hi: str) -> DataFrame:
    """``rows`` (``keys..., minute`` and values) with an empty row for every other minute from ``lo`` to ``hi``.

    ``bounds`` has ``keys..., lo, hi`` (both minute starts). Rows outside are dropped. Adds ``last``: whether the
    minute is ``hi``. Only the given rows and one mark for each day are shuffled: each stands for the minutes up to
    the next one of its day, which are made last, where the result is needed.
    """
    values = [c for c in rows.columns if c not in (*keys, "minute")]
    days = bounds.select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
                         F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("_day"))
    marks = days.select(*keys, "_day", F.greatest("_lo", F.col("_day").cast("timestamp")).alias("minute"), "_hi")
    both = rows.withColumn("_day", F.to_date("minute")).unionByName(marks, allowMissingColumns=True)
    # A day's minutes are many times the size of its rows, so Spark must not put days together by that size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = both.repartition(tasks, *keys, "_day")
    day = Window.partitionBy(*keys, "_day")
    mark = F.col("_hi").isNotNull()
    both = (both.withColumn("_mark", mark).withColumn("_first", F.max(F.when(mark, F.col("minute"))).over(day))
            .withColumn("_hi", F.max("_hi").over(day))
            .where((F.col("minute") >= F.col("_first")) & (F.col("minute") <= F.col("_hi"))))
    following = F.lead("minute").over(day.orderBy("minute", F.col("_mark").desc()))
    end = F.coalesce(following, F.least(F.col("_hi"), F.col("_day").cast("timestamp") + F.expr("INTERVAL 1439 MINUTES"))
                     + F.expr("INTERVAL 1 MINUTE"))
    count = F.greatest(((F.unix_seconds(end) - F.unix_seconds("minute")) / 60).cast("int"), F.when(F.col("_mark"), 0).otherwise(1))
    both = both.withColumn("_count", count).where("_count > 0")
    steps = both.withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
    minute = F.timestamp_seconds(F.unix_seconds("minute") + F.col("_step") * 60)
    return steps.select(*keys, minute.alias("minute"), *[F.when(F.col("_step") == 0, F.col(c)).alias(c) for c in values],
                        (minute == F.col("_hi")).alias("last"))


def by_instant(rows: DataFrame) -> GroupedData:
    """Rows grouped by ``station, time``, shuffled before they are grouped.

    Nearly every instant has one row, so groups made earlier would hold all rows of a scan in a task's memory.
    """
    return rows.repartition("station", "time").groupBy("station", "time")


def number_rows(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                pos: str = "pos", total: str = "n_total") -> DataFrame:
    """Add the 1-based position of each row in its key's ``order`` and the key's row count.

    ``bucket`` must be monotone in ``order`` (for a time order, the hour of dense samples or the UTC day of minutes).
    """
    df = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    df = df.withColumn("_r", F.row_number().over(w))
    counts = df.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_c"))
    wk = Window.partitionBy(*keys).orderBy("_bkt")
    counts = counts.select(
        *keys, "_bkt",
        F.coalesce(F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias(total))
    return (df.join(counts, [*keys, "_bkt"])
            .withColumn(pos, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_bkt", "_r", "_off"))


def blocked(df: DataFrame, pos: str, halo: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copy each row into its block and, near a block edge, into the neighbour block.

    Adds ``_blk`` (the row's own block) and ``_tblk`` (the block it is a copy
    for). Window over ``partitionBy(keys, "_tblk").orderBy(pos)`` and keep
    ``_tblk == _blk`` afterwards.
    """
    p = F.col(pos) - 1
    blk = F.floor(p / block_rows).cast("long")
    off = p - blk * block_rows
    targets = F.array_compact(F.array(
        blk,
        F.when(off < halo, blk - 1),
        F.when(off >= block_rows - halo, blk + 1)))
    return df.withColumn("_blk", blk).withColumn("_tblk", F.explode(targets))
