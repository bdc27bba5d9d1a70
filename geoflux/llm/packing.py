"""Packing documents into training sequences of a fixed length by bin completion.

Documents are cut only where they are longer than a sequence. What remains to decide depends on how
many pieces there are of each length, a table no longer than a sequence, so the packing is planned
on that table: around the largest piece left, the fillings that no other filling dominates are
tried in order, a branch-and-bound search keeps the best packing found so far, and branches that
must waste more than it does are pruned. Every piece then finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoflux.llm import storage, tokens

SEARCH_STEPS = 20_000  # fillings tried before the best packing found so far is taken
BRANCHES = 3  # fillings tried around one largest piece

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that ``counts`` pieces of each length need.

    For each limit k, pieces over ``capacity - k`` share a sequence with none of at least k, and the
    rest over half the capacity with none of their kind.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    best = -(-int(total[-1]) // capacity)
    for k in range(1, half + 1):
        alone = number[-1] - number[capacity - k]
        large = number[capacity - k] - number[half]
        room = large * capacity - (total[capacity - k] - total[half])
        small = total[half] - total[k - 1]
        best = max(best, int(alone + large) + max(0, -(-int(small - room) // capacity)))
    return best


def fillings(counts: np.ndarray, room: int, most: int = BRANCHES) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the pieces left, least waste first, then fewest pieces.

    A filling is dominated if merging some of its pieces into fewer, larger ones fits as well; so a
    single piece that fits exactly is the only filling to try.
    """
    sizes = np.flatnonzero(counts[:room + 1])
    if not len(sizes):
        return [()]
    if sizes[-1] == room:
        return [(room,)]
    found = [(int(sizes[-1]),)]
    # Pairs: for each larger piece the largest partner that still fits.
    first = sizes[sizes * 2 >= room - sizes[-1]] if len(sizes) > 64 else sizes
    at = np.searchsorted(sizes, np.minimum(room - first, first), side="right") - 1
    ok = at >= 0
    first, second = first[ok], sizes[at[ok]]
    twice = (first == second) & (counts[first] < 2)
    at = np.where(twice, np.searchsorted(sizes, second) - 1, np.searchsorted(sizes, second))
    first, second = first[at >= 0], sizes[at[at >= 0]]
    order = np.argsort(-(first + second), kind="stable")[:most]
    found += [(int(a), int(b)) for a, b in zip(first[order], second[order])]
    if max(map(sum, found)) < room:  # more pieces only where two leave waste
        for head in sizes[::-1][:8 * most].tolist():
            counts[head] -= 1
            pieces, left = [head], room - head
            while left:
                rest = np.flatnonzero(counts[:min(left, pieces[-1]) + 1])
                if not len(rest):
                    break
                pieces.append(int(rest[-1]))
                counts[pieces[-1]] -= 1
                left -= pieces[-1]
            for piece in pieces:
                counts[piece] += 1
            found.append(tuple(pieces))
    return sorted(set(found), key=lambda f: (-sum(f), len(f), f))[:most]


def plan(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Sequences that hold ``counts[n]`` pieces of every length n; ``len(counts) - 1`` is the capacity.

    The first descent takes the best filling everywhere; then other fillings are tried, the latest
    decisions first, until a packing reaches the lower bound or ``steps`` fillings have been placed.
    """
    capacity = len(counts) - 1
    counts = counts.astype(np.int64).copy()
    counts[0] = 0
    bound, total = least_sequences(counts), int((counts * np.arange(capacity + 1)).sum())
    best: list[Pattern] = []
    fewest = int(counts.sum()) + 1
    path: list[Pattern] = []
    choices: list[list[tuple[int, ...]]] = []
    used = wasted = placed = 0

    def options() -> list[tuple[int, ...]]:
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        out = [(largest, *f) for f in fillings(counts, capacity - largest)]
        counts[largest] += 1
        return out[::-1]

    left = int(counts.sum())
    if left:
        choices.append(options())
    while choices:
        if not choices[-1]:  # all fillings tried here: undo the decision before it
            choices.pop()
            if path:
                pieces, times = path.pop()
                np.add.at(counts, list(pieces), times)
                left += times * len(pieces)
                used, wasted = used - times, wasted - times * (capacity - sum(pieces))
            continue
        pieces = choices[-1].pop()
        lengths, each = np.unique(pieces, return_counts=True)
        times = int((counts[lengths] // each).min())
        waste = times * (capacity - sum(pieces))
        # The waste that a packing better than the best one may have in all.
        if best and wasted + waste > (fewest - 1) * capacity - total:
            continue
        counts[lengths] -= each * times
        path.append((pieces, times))
        left, used, wasted, placed = left - times * len(pieces), used + times, wasted + waste, placed + 1
        if left:
            choices.append(options())
        else:
            if used < fewest:
                best, fewest = list(path), used
            choices.append([])
        if best and (fewest <= bound or placed >= steps):
            break
    return best


class _Places:
    """Where the piece of a given length and rank goes, as sorted tables for searching."""

    def __init__(self, patterns: list[Pattern], capacity: int):
        rows, taken, first = [], np.zeros(capacity + 1, dtype=np.int64), 0
        for pieces, times in patterns:
            offset = 0
            for length in sorted(set(pieces), reverse=True):
                each = pieces.count(length)
                rows.append((length, taken[length], first, each, offset))
                taken[length] += each * times
                offset += each * length
            first += times
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.start = {int(n): i for i, n in reversed(list(enumerate(table[:, 0])))}
        self.table, self.ends = table, np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(length), dtype=np.int64)
        for n in np.unique(length):
            a, b = self.ends[n], self.ends[n + 1]
            rows = length == n
            at[rows] = a + np.searchsorted(self.table[a:b, 1], rank[rows], side="right") - 1
        _, before, first, each, offset = self.table[at].T
        nth = rank - before
        return first + nth // each, offset + nth % each * length


def pack(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"),
         steps: int = SEARCH_STEPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as were found.

    Lengths are integers from 1 to ``capacity``; offsets in a sequence are gapless from 0. All other
    columns stay as they are. ``order`` decides which of several pieces of one length comes first;
    equal rows are interchangeable. ``pieces`` is read several times and should be a stored table.
    """
    spark = pieces.sparkSession
    # A length may hold most of the pieces: ranks are counted in shares of it, then added up.
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    counted = storage.cut(dealt.groupBy(length, "_share").agg(F.count("*").alias("_number")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in counted.groupBy(length).agg(F.sum("_number")).collect():  # at most ``capacity`` rows
        counts[row[0]] = row[1]
    places = _Places(plan(counts, steps), capacity)
    earlier = Window.partitionBy(length).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(length, "_share", F.coalesce(F.sum("_number").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(length, "_share").orderBy(*order)
    ranked = (dealt.withColumn("_rank", F.row_number().over(inside) - 1).join(before, [length, "_share"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("_place", place(F.col(length).cast("long"), F.col("_rank").cast("long"))).select(
        *[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id",
                 text: str = "text", id_bytes: int = 4) -> DataFrame:
    """(key, piece, start, length, ids): the token ids of every text and ``end_id``, cut at ``capacity``.

    Only documents over ``capacity`` ids are cut; their last piece may be shorter. ``ids`` is binary,
    little-endian unsigned integers of ``id_bytes``; 2 is enough for a vocabulary below 65,536. A null
    text counts as empty and gives the end id alone.
    """
    storage.prepare(documents.sparkSession)
    end, width = np.array([end_id], dtype="<u4").tobytes(), id_bytes * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer, 400_000, keep_older=True)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                out = []
                for id_, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    ids += end
                    if id_bytes != 4:
                        ids = np.frombuffer(ids, dtype="<u4").astype(f"<u{id_bytes}").tobytes()
                    out += [(id_, at // width, at // id_bytes, len(ids[at:at + width]) // id_bytes, ids[at:at + width])
                            for at in range(0, len(ids), width)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    [key, "piece", "start", "length", "ids"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` long, piece int, start long, length long, ids binary")
