"""Exact duplicates by content-defined chunks.

A text is cut where a rolling hash of its bytes says so, so equal texts have equal chunks. Every
distinct chunk travels once, to get an identifier that stands for its very bytes; documents are then
compared by their ordered identifier lists, which are short however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.llm import storage

WINDOW = 32  # bytes that decide about a cut
AVERAGE, SMALLEST, LARGEST = 4096, 1024, 65_536  # bytes of a chunk
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; an empty text has one empty chunk."""
    if len(data) <= SMALLEST:
        return [len(data)]
    mixed = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    width = 1
    while width < WINDOW:  # doubling: the sum over the last 2w bytes from those over the last w
        mixed[width:] = mixed[width:] + mixed[:-width] * np.uint32(2 * width + 1)
        width *= 2
    cuts = np.flatnonzero(mixed >> np.uint32(20) == 0) + 1  # one position in 4096
    ends, start = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        while cut - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if cut - start >= SMALLEST or cut == len(data):
            ends.append(cut)
            start = cut
    return ends if ends[-1] == len(data) and (len(ends) < 2 or ends[-1] > ends[-2]) else ends[:-1]


def _identifier(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


def _parts(data: bytes) -> list[bytes]:
    ends = chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _chunks(rows: DataFrame) -> DataFrame:
    """(id, place, hash, chunk): the chunks of every text of ``rows(id, text)`` in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py() or b""
                out += [(key, place, _identifier(part), part) for place, part in enumerate(_parts(data))]
                held += len(data)
                if held > 4_000_000:
                    yield table(out)
                    out, held = [], 0
            if out:
                yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["id", "place", "hash", "chunk"])

    return rows.select("id", "text").mapInArrow(run, "id long, place int, hash long, chunk binary")


def _recipes(rows: DataFrame) -> DataFrame:
    """``rows`` with the text replaced by ``recipe``, the list of its chunks' hashes."""
    kept = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes = [[_identifier(part) for part in _parts(text.as_py() or b"")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(recipes, pa.list_(pa.int64()))],
                                             [*kept, "recipe"])

    schema = T.StructType([*rows.select(*kept).schema.fields, T.StructField("recipe", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(run, schema)


def _told_apart(rows: DataFrame) -> DataFrame | None:
    """(id, variants) for texts with a chunk whose hash stands for several contents; None if there are none.

    Every distinct chunk is moved once, after each task has dropped its repeats, and contents with
    the same hash are numbered. Without such clashes a hash is proved to identify one content.
    """
    clashes = storage.cut(_chunks(rows).select("hash", "chunk").distinct().groupBy("hash").count()
                          .where("count > 1").select("hash"))
    if clashes.isEmpty():
        return None
    chunks = _chunks(rows).join(clashes, "hash")
    numbers = chunks.select("hash", "chunk").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("hash").orderBy("chunk")))
    return (chunks.join(numbers, ["hash", "chunk"]).groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "variant"))).alias("variants")))


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                     carried: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: (key, keep_id, group_size, kept) and the ``carried`` expressions.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the
    largest key stays: its key is ``keep_id`` for the whole group of ``group_size`` rows. Rows that
    repeat a key belong to one document and are kept or dropped together. ``carried`` are
    expressions over the input's columns to hand on with each row. ``key`` is a non-null integer;
    other columns are ignored, and an empty table gives an empty result.
    """
    storage.prepare(documents.sparkSession)
    extra = carried or {}
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"),
                            *[e.alias(f"carried_{n}") for n, e in extra.items()])
    recipes = _recipes(rows)
    variants = _told_apart(rows)
    recipes = (recipes.withColumn("variants", F.lit(0)) if variants is None else
               recipes.join(variants, "id", "left"))
    # Lists are compared whole; the short digest beside them only spreads and joins the rows.
    recipes = storage.cut(recipes.withColumn("digest", F.xxhash64("recipe")))
    groups = (recipes.groupBy("digest", "recipe", "variants")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    a, b = recipes.alias("a"), groups.alias("b")
    same = ((F.col("a.digest") == F.col("b.digest")) & (F.col("a.recipe") == F.col("b.recipe"))
            & F.col("a.variants").eqNullSafe(F.col("b.variants")))
    return a.join(b, same).select(F.col("a.id").alias(key), "keep_id", "group_size",
                                  (F.col("a.id") == F.col("keep_id")).alias("kept"),
                                  *[F.col(f"a.carried_{n}").alias(n) for n in extra])
