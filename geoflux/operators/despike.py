"""Hampel despiking of ordered sample series.

The frame counts rows (19 by default) and therefore spans time gaps. Spark
cannot take ``median`` over a sliding frame, and sorting an array for each row
costs about four times as much as a grouped Arrow step that selects the middle
of all frames of a block at once. Series are numbered and cut into blocks with
a halo of ``window + 1`` rows (see ``grid.blocked``), so no station's history
lands in a single task, and every frame and neighbour flag is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.operators.grid import BLOCK_ROWS, blocked, number_rows
from geoflux.session import ship_package

MAD_SCALE = 1.4826  # MAD to standard deviation for normal data
FRAMES = 4096  # frames copied and sorted at once; each takes as many numbers as it has rows


def hampel(df: DataFrame, keys: list[str], order: list[Column] | None = None, value: str = "x",
           window: int = 9, n_sigmas: float = 6.0, block_rows: int = BLOCK_ROWS,
           columns: list[str] | None = None) -> DataFrame:
    """Add ``pos, n_total, median, threshold, flag, isolated`` to an ordered series.

    ``df`` holds one row per sample with ``time`` and the ``value`` column (non-NULL).
    Default order: time, received_at, value. With ``columns``, only these of ``df`` and of the added ones are
    returned, and no others pass through the Python workers.
    """
    if order is None:
        order = [F.col("time"), F.col("received_at"), F.col(value)]
    numbered = number_rows(df, keys, order, F.date_trunc("hour", "time"))
    if columns is not None:
        numbered = numbered.select(*[c for c in numbered.columns if c in {*columns, *keys, value, "pos", "n_total"}])
    ship_package(df.sparkSession)
    found = T.StructType([*numbered.schema.fields, T.StructField("median", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
                          T.StructField("flag", T.BooleanType()), T.StructField("isolated", T.BooleanType())])
    if columns is not None:
        found = T.StructType([f for f in found.fields if f.name in columns])

    def flag_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        own = np.asarray(rows["_tblk"]) == np.asarray(rows["_blk"])
        pos, total = np.asarray(rows["pos"]), np.asarray(rows["n_total"])
        median, threshold, flag, isolated = flags(np.asarray(rows[value]), (pos > window) & (pos <= total - window), window, n_sigmas)
        for name, data in (("median", median), ("threshold", threshold), ("flag", flag), ("isolated", isolated)):
            rows = rows.append_column(name, pa.array(data, from_pandas=True))
        return rows.select(found.names).filter(pa.array(own))

    return blocked(numbered, "pos", window + 1, block_rows).groupBy(*keys, "_tblk").applyInArrow(flag_block, found)


def flags(x: np.ndarray, interior: np.ndarray, window: int, n_sigmas: float) -> tuple[np.ndarray, ...]:
    """Median, threshold (both NaN outside), flag and isolated flag of the ``interior`` values of a stretch.

    Interior values less than ``window`` from an end of the stretch belong to a neighbour's and are left out too.
    """
    median, deviation = np.full(len(x), np.nan), np.full(len(x), np.nan)
    if len(x) > 2 * window:
        frames = np.lib.stride_tricks.sliding_window_view(x, 2 * window + 1)
        for start in range(0, len(frames), FRAMES):
            part = frames[start:start + FRAMES]
            middle = np.partition(part, window, axis=1)[:, window]
            own = slice(window + start, window + start + len(part))
            median[own] = middle
            deviation[own] = np.partition(np.abs(part - middle[:, None]), window, axis=1)[:, window]
    median, deviation = np.where(interior, median, np.nan), np.where(interior, deviation, np.nan)
    threshold = n_sigmas * MAD_SCALE * deviation
    flag = (deviation > 0) & (np.abs(x - median) > threshold)
    near = np.append(flag[1:], False) | np.append(False, flag[:-1])
    return median, threshold, flag, flag & ~near


def despike(flagged: DataFrame, value: str = "x", only_isolated: bool = True,
            replace_mode: str = "median", out: str = "x_clean") -> DataFrame:
    """Replace flagged (or isolated-flagged) samples by the frame median or NULL."""
    if replace_mode not in ("median", "null"):
        raise ValueError("replace_mode must be 'median' or 'null'")
    replaced = F.col("isolated") if only_isolated else F.col("flag")
    new = F.col("median") if replace_mode == "median" else F.lit(None).cast("double")
    return (flagged.withColumn("replaced", replaced)
            .withColumn(out, F.when(F.col("replaced"), new).otherwise(F.col(value))))
