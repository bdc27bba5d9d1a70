"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the words of the mix. A source that must give r times its words takes
each of its documents floor(r) times for certain; the rest comes from a sample in which a document
is included with a probability p that grows with the square root of its length, so that the long documents,
of which a corpus has few, are not lost from it. Documents are ranked by random odds divided by their inclusion
odds p / (1 - p), and in that order all are taken that still fit into the source's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoflux.llm import storage

SUREST = 0.999  # highest inclusion probability in a sample
RANGES = 1024  # shares of a source whose words are counted before one is searched document by document


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target``: ``share`` of all words by weight.

    No source gets over ``most`` times its size; what is cut off there is shared again among the
    others by weight until none is above. If all are at that limit, the rest of the share is left.
    """
    sources = storage.cut(sources)
    limit = F.col("source_size") * F.lit(float(most))
    level, known = None, -1
    while True:  # ``level`` is the target of a source of weight 1; it rises as sources reach their limit
        over = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= limit
        total, full, weight, number = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if not weight or number == known:
            break
        level, known = (share * total - (full or 0.0)) / weight, number
    aim = limit if level is None or not weight else F.least(F.col("weight") * F.lit(level), limit)
    return sources.withColumn("target", aim.cast("double"))


def _fitting(rows: DataFrame, key: str) -> DataFrame:
    """Pick documents in ascending ``_order``, from 0 to 1, passing over those that no longer fit.

    ``rows(_source, size, _order, _free, _room)``: ``_free`` rows may be picked, ``_room`` is their
    source's number of words, of which the words picked are taken off. ``_picked`` is added. After each
    round the open room is smaller than the document that ended it, so few rounds are needed.
    """
    rows = rows.withColumn("_picked", F.lit(False)).withColumn("_range", F.floor(F.col("_order") * RANGES).cast("int"))
    columns, least = rows.columns, 0  # documents without words are picked in the first round only
    while True:
        fits = F.col("_free") & ~F.col("_picked") & (F.col("size") >= least) & (F.col("size") <= F.col("_room"))
        rows = rows.withColumn("_fits", F.coalesce(fits, F.lit(False)))
        # Words of all earlier ranges of the source, then of earlier documents of the same range.
        words = F.when(F.col("_fits"), F.col("size")).otherwise(0)
        sums = rows.groupBy("_source", "_range").agg(F.sum(words).alias("_words"))
        earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select(F.col("_source").alias("_of"), F.col("_range").alias("_at"),
                           F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
        inside = Window.partitionBy("_source", "_range").orderBy("_order", key, "size").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumn("_inside", F.sum(words).over(inside))
        rows = rows.join(sums, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at")))
        new = F.col("_fits") & (F.col("_before") + F.col("_inside") <= F.col("_room"))
        rows = storage.cut(rows.withColumn("_new", new).select(*columns, "_new"))
        used = rows.where("_new").groupBy(F.col("_source").alias("_of")).agg(F.sum("size").alias("_used"))
        rows = rows.join(used, F.col("_source").eqNullSafe(F.col("_of")), "left")
        rows = rows.withColumn("_room", F.col("_room") - F.coalesce("_used", F.lit(0))).withColumn(
            "_picked", F.col("_picked") | F.col("_new")).select(*columns)
        least = 1
        if rows.where("_free and not _picked and size > 0 and size <= _room").isEmpty():
            return storage.cut(rows)


def copies(documents: DataFrame, aims: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``documents(key, source, size)`` with their source's size and target, and ``copies``.

    ``aims`` has (source, source_size, target). Certain copies come first; the sample on top takes
    documents by rank as long as they fit. If words are still open, the shortest document left comes in
    for the last ones taken that it makes superfluous, if that brings the source nearer to its target.
    The same rows and ``seed`` give the same mix in any order and number of partitions. A source
    without words gives no copies.
    """
    aims = aims.withColumn("_ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0)).withColumn("_certain", F.floor("_ratio"))
    aims = aims.withColumn("_chance", F.col("_ratio") - F.col("_certain"))
    # Probabilities in proportion to ``pull``, scaled so that the words expected are those that the sample must give.
    pull = F.sqrt(F.col("size") + 1)
    pulls = documents.groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("size") * pull).alias("_pulls"))
    # One row for each source. Its size is known once written, so the documents need not be shuffled by source.
    aims = storage.cut(aims.join(pulls, F.col("source").eqNullSafe(F.col("_source"))).drop("source"))
    joined = documents.join(aims, F.col("source").eqNullSafe(F.col("_source")))
    chance = F.least(F.lit(SUREST), F.col("_chance") * F.col("source_size") * pull / F.col("_pulls"))
    # Random odds over inclusion odds, as the share x / (1 + x) that lies between 0 and 1.
    draw = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) / (chance / (1 - chance))
    rows = joined.withColumn("_rank", F.when(F.col("_chance") > 0, odds / (1 + odds)).otherwise(draw))
    quota = F.col("target") - F.col("_certain") * F.col("source_size")
    rows = _fitting(storage.cut(rows.withColumn("_order", F.col("_rank")).withColumn("_free", F.col("_chance") > 0)
                                .withColumn("_room", quota)), key)
    left = rows.where("_free and not _picked and size > 0 and _room > 0").groupBy(F.col("_source").alias("_of")).agg(
        F.min(F.struct("size", F.col("_rank").alias("rank"), F.col(key).alias("id"))).alias("_next"))
    rows = rows.join(left, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")
    rows = rows.withColumnRenamed("_picked", "_in").withColumnRenamed("_room", "_open")
    rows = _fitting(rows.withColumn("_order", 1 - F.col("_rank")).withColumn("_free", F.col("_in") & (F.col("size") > 0))
                    .withColumn("_room", F.col("_next.size") - F.col("_open")), key)
    nearer = F.coalesce(F.col("_room") < F.col("_open"), F.lit(False))
    taken = F.when(nearer, (F.col("_in") & ~F.col("_picked")) | (F.col("_next.id") == F.col(key))).otherwise(F.col("_in"))
    return rows.select(*documents.columns, "source_size", "target",
                       (F.col("_certain") + taken.cast("int")).cast("int").alias("copies"))


def mix(documents: DataFrame, weights: tuple[float, ...], share: float, most: float, key: str = "doc_id",
        text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """One row per document: (key, source, size, source_size, target, copies).

    Sources in code point order, null last, weigh ``weights``, repeated as often as needed; together
    they give ``share`` times all words, none over ``most`` times its own. Null texts have no words.
    ``key`` must be unique: rows that repeat it are counted and taken alike. Other columns are
    ignored, and an empty table gives an empty result.
    """
    storage.prepare(documents.sparkSession)
    rows = storage.cut(documents.select(F.col(key), F.col(source).cast("string").alias("source"),
                                        word_count(F.col(text)).alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return copies(rows, targets(sources.withColumn("weight", weight), share, most), key, seed)
