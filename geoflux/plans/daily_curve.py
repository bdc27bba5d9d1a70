"""Build, store and look up the regular daily curve (SR) for every station and day at once."""

from __future__ import annotations

from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.operators import curves as C
from geoflux.operators.quiet import daily_activity
from geoflux.operators.series import splice_minute
from geoflux.sinks.store import Store
from geoflux.sources.observatory_files import station_baseline

SOURCE = "mixto"  # run source label of runs built from archive plus sensor history


class SrInputs:
    """The minute history and day statistics every SR build starts from.

    Both are computed once, when first used. ``first`` and ``last`` are times on the first and the last day
    that an SR is built for; the history then covers the look-back of those days only.
    """

    def __init__(self, tables, min_points: int = 1200, store: Store | None = None, first=None, last=None):
        self.tables = tables
        self.min_points = min_points
        self.store = store
        self.start = self.end = None
        if first is not None:
            self.start = str(pd.Timestamp(first).normalize() - pd.DateOffset(months=C.MAX_MONTHS))
        if last is not None:
            self.end = str(pd.Timestamp(last).normalize() + pd.Timedelta(days=1))
        self.baseline = station_baseline(tables.baseline_files)

    @cached_property
    def minutes(self) -> DataFrame:
        t = self.tables
        found = splice_minute(t.minute_archive, t.vector_samples, t.stations, self.baseline, self.start, self.end,
                              dense=False, whole_frames=True)
        # Read several times (day statistics, anchors): compute once, cut the lineage.
        return found if self.store is None else self.store.materialize(found, "sr_minutes")

    @cached_property
    def daily(self) -> DataFrame:
        return daily_activity(self.minutes, self.min_points)


def build_sr(inputs: SrInputs, days: DataFrame) -> dict[str, DataFrame]:
    """All SR stages for ``days`` (``station, day``): look-back, anchors, candidates, scores, winner, summary."""
    lb = C.sr_lookback(days, inputs.daily)
    anchors = C.sr_anchors(lb, inputs.minutes)
    cands = C.candidate_curves(anchors)
    scored = C.sr_scores(cands)
    best = C.sr_best_model(scored)
    return {"lookback": lb, "anchors": anchors, "curves": cands, "scores": scored, "best": best,
            "build": C.sr_build(lb, best)}


def station_number(station: Column) -> Column:
    """A stable number per station code: exact for three upper-case letters, hashed otherwise."""
    s = station

    def letter(i):
        return F.ascii(F.substring(s, i, 1)) - 65

    exact = letter(1) * 676 + letter(2) * 26 + letter(3)
    hashed = F.lit(17576) + F.pmod(F.xxhash64(s), F.lit((1 << 27) - 17576))
    return F.when(s.rlike("^[A-Z]{3}$"), exact.cast("long")).otherwise(hashed)


REVISIONS = 1 << 16  # of one station and day


def run_id(station: Column, day: Column, revision: Column) -> Column:
    """Deterministic run id: day, station and revision packed into one BIGINT (increasing with revision).

    Codes that are not three capitals are hashed and could share a number, so runs and their points are
    always joined on station and run id.
    """
    return ((F.unix_date(day).cast("long") * (1 << 27) + station_number(station)) * REVISIONS
            + revision.cast("long"))


def stored_runs(store: Store, source: str = SOURCE) -> DataFrame:
    return store.read("sr_run").where(F.col("source") == source)


def run_for_day(closes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per close: the highest run id of the station whose run time falls on the close's UTC day."""
    r = runs.select("station", F.to_date("run_time").alias("_d"), "run_id", "sr_start", "sr_end",
                    "quiet_days_used", "sr_months_used")
    best = r.groupBy("station", "_d").agg(F.max_by(F.struct("run_id", "sr_start", "sr_end", "quiet_days_used",
                                                            "sr_months_used"), "run_id").alias("b"))
    c = closes.select("station", "close").withColumn("_d", F.to_date("close"))
    return c.join(best, ["station", "_d"], "left").select(
        "station", "close", "b.run_id", "b.sr_start", "b.sr_end", "b.quiet_days_used", "b.sr_months_used")


def sr_daily_build(store: Store, inputs: SrInputs, closes: DataFrame, force: bool = False) -> DataFrame:
    """Store one SR run per station and close day that lacks one (or a new revision when forced).

    Points are stored before headers, so a stored header always has its 1,440
    points; points left by a run that stopped in between are replaced. Returns the runs written by this call, one row per point.
    """
    days = (closes.select("station", F.to_date("close").alias("day"), "close")
            .groupBy("station", "day").agg(F.min("close").alias("run_time")))
    if not force:
        days = days.join(stored_runs(store).select("station", F.to_date("run_time").alias("day")).distinct(),
                         ["station", "day"], "left_anti")
    days = store.materialize(days, "sr_days")
    if days.limit(1).count() == 0:
        # Every day already has its run: skip the history scan entirely.
        return store.read("sr_run").limit(0).join(store.read("sr_curve").limit(0), ["station", "run_id"])
    saved = save_runs(store, days, build_sr(inputs, days.select("station", "day"))["build"])
    return (store.read("sr_run").join(saved.select("station", "run_id"), ["station", "run_id"], "left_semi")
            .join(store.read("sr_curve"), ["station", "run_id"]))


def save_runs(store: Store, days: DataFrame, build: DataFrame, only_changed: bool = False) -> DataFrame:
    """Store the curves of ``build`` for ``days(station, day, run_time)`` as each day's next revision.

    With ``only_changed``, curves that equal the day's current one to six decimals are left out. ``notes`` holds
    the checksum they are told apart by. Returns the runs stored.
    """
    current = (stored_runs(store).groupBy("station", F.to_date("run_time").alias("day"))
               .agg(F.max_by(F.struct(F.pmod("run_id", F.lit(REVISIONS)).alias("rev"), "notes"), "run_id").alias("_now")))
    rounded = F.transform("sr_curve", lambda v: F.round(v, 6) + 0.0)
    b = build.where(F.col("status") == "ok").withColumn(
        "notes", F.hex(F.xxhash64(rounded, "sr_start", "sr_end", "n_quiet", "months_used")))
    runs = days.select("station", "day", "run_time").join(b, ["station", "day"]).join(current, ["station", "day"], "left")
    if only_changed:
        runs = runs.where(~F.col("notes").eqNullSafe(F.col("_now.notes")))
    runs = runs.select(
        run_id(F.col("station"), F.col("day"), F.coalesce(F.col("_now.rev") + 1, F.lit(0))).alias("run_id"),
        "station", "day", "run_time", "sr_start", "sr_end",
        F.col("n_quiet").alias("quiet_days_used"), F.col("months_used").alias("sr_months_used"),
        F.lit(SOURCE).alias("source"), "notes", "sr_curve")
    staged = store.materialize(runs, "sr_staged")
    replace_runs(store, "sr_curve", staged.select(
        "run_id", "station", F.posexplode("sr_curve").alias("minute_of_day", "sr_h")).select(
        "run_id", F.col("minute_of_day").cast("int"), "sr_h", "station"))
    replace_runs(store, "sr_run", staged.drop("sr_curve").select(
        "run_id", "day", "run_time", "sr_start", "sr_end", "quiet_days_used", "sr_months_used",
        "source", "notes", "station"))
    return staged.drop("sr_curve")


def replace_runs(store: Store, name: str, rows: DataFrame) -> None:
    """Store the rows of whole runs in place of any that the table already has of them."""
    store.merge(name, rows, ["station", "run_id"], lambda old, new: old.join(
        new.select("station", "run_id").distinct(), ["station", "run_id"], "left_anti").unionByName(new))


def sr_curve_lookup(store: Store, run_id_value: int | None = None) -> DataFrame:
    """A stored run with its ordered points and HH:MM labels, by id or each station's latest run."""
    runs = store.read("sr_run")
    if run_id_value is not None:
        chosen = runs.where(F.col("run_id") == F.lit(run_id_value).cast("long"))
    else:
        chosen = (runs.groupBy("station").agg(F.max_by(F.struct(*runs.columns), F.struct("run_time", "run_id")).alias("r"))
                  .select("r.*"))
    j = chosen.join(store.read("sr_curve"), ["station", "run_id"])
    label = F.format_string("%02d:%02d", (F.col("minute_of_day") / 60).cast("int"), F.col("minute_of_day") % 60)
    return j.select("station", "run_id", "minute_of_day", label.alias("label"), "sr_h", "run_time",
                    "sr_start", "sr_end", "sr_months_used")
