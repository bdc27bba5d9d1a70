"""Document fingerprints by SimHash, and the search for all fingerprints within some bits.

A fingerprint has 64 bits on which the hashes of a text's terms vote: each term votes for the bits set
in its hash and against the others, with a weight that grows with the term's frequency. So texts that
share most of their terms differ in few bits. Terms are runs of a few characters, which short texts
have as well, and which an edit touches only where it is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage

BITS = 64
TERM = 9  # bytes of a term
BLOCKS = 6  # a fingerprint is cut into these for the search
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15


def _hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of every run of ``TERM`` bytes, or of the whole if it is shorter."""
    width = min(TERM, len(data))
    out = np.zeros(len(data) - width + 1, dtype=np.uint64)
    for i in range(width):
        out *= np.uint64(_BASE)
        out += data[i:len(data) - width + 1 + i]
    for factor, shift in zip(_MIX, (30, 27)):
        out = (out ^ (out >> np.uint64(shift))) * factor
    return out ^ (out >> np.uint64(31))


def simhash(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text; 0 for null and empty texts."""
    if not text:
        return 0
    terms, number = np.unique(_hashes(np.frombuffer(text, dtype=np.uint8)), return_counts=True)
    weight = (1 + np.log(number)).astype(np.float32)
    votes = np.zeros(BITS, dtype=np.float64)
    for start in range(0, len(terms), 65_536):
        part = slice(start, start + 65_536)
        bits = np.unpackbits(terms[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += weight[part] @ bits.astype(np.float32)
    return int(np.packbits(votes * 2 > weight.sum(dtype=np.float64), bitorder="little").view("<u8")[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, as a long. Null and empty texts have 0."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py()) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, scaled so that unrelated texts come near 0."""
    return F.greatest(F.lit(0.0), 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(BITS / 2))


def within(prints: DataFrame, radius: int, queries: DataFrame | None = None) -> DataFrame:
    """(fingerprint, near, distance): all pairs of different fingerprints at most ``radius`` bits apart.

    ``prints(fingerprint)`` may hold repeats; each fingerprint is compared once, however many texts have
    it. The bits are cut into blocks; for every choice of ``BLOCKS - radius`` blocks there is a table
    with those blocks in front, in which fingerprints that agree on them meet. A pair within the radius
    agrees on at least one choice, and is given by the first such table alone. With ``queries``, only
    pairs whose first fingerprint is among them are returned.
    """
    storage.prepare(prints.sparkSession)
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(BLOCKS)]
    masks = [sum(blocks[i] for i in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        rows = frame.select(F.col("fingerprint").alias(name)).distinct()
        rows = rows.select(name, F.posexplode(F.array(*map(F.lit, signed))).alias("table", "mask"))
        return rows.select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("front"))

    pairs = tables(prints if queries is None else queries, "fingerprint").join(tables(prints, "near"), ["table", "front"])
    differ = F.col("fingerprint").bitwiseXOR(F.col("near"))
    first = F.array_position(F.array(*[differ.bitwiseAND(F.lit(m)) for m in signed]), F.lit(0).cast("long")) - 1
    return (pairs.withColumn("distance", F.bit_count(differ))
            .where((F.col("distance") > 0) & (F.col("distance") <= radius) & (first == F.col("table")))
            .select("fingerprint", "near", "distance"))
