"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Each text gets a 64-bit fingerprint: every word shingle's hash votes on each bit. Fingerprints
within a few bits are linked, and linked documents form components. Only distinct fingerprints
are compared. They are dealt to groups that agree on some of the bits, chosen so that every pair
within the radius meets in at least one group; a group is compared with its bits stored
vertically, so one machine word holds the same bit of 64 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage
from geoflux.llm.components import connected_components

GROUP_ROWS = 4096  # larger groups are split by more bits, never cut off


def shingle_fingerprint(text: bytes | None, words: int) -> int:
    """The fingerprint of one UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, after lower-casing A-Z. A text with
    fewer than ``words`` words is one shingle; a text without words (or null) has fingerprint 0.
    """
    parts = (text or b"").lower().split()  # on bytes both touch ASCII only
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) > words else [parts]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), 42) for run in runs], dtype="<u8")
    if len(hashes) == 1:
        return int(hashes[0])
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) for every row; the fingerprint is a long with the 64 bits."""
    storage.prepare(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([shingle_fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all values, 64 values to a word, and one spare word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    width = (len(values) + 63) // 64 + 1
    out = np.zeros((64, width * 8), dtype=np.uint8)
    packed = np.packbits(bits, axis=1, bitorder="little")
    out[:, :packed.shape[1]] = packed
    return out.view("<u8")


def _pack(flags: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(width * 8, dtype=np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[:len(packed)] = packed
    return out.view("<u8")


def _close(planes: np.ndarray, valid: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Positions i whose value is within ``radius`` bits of value i + lag, where ``valid`` allows it.

    Differing bits are added plane by plane into vertical counters with carry-save additions. Words
    in which all 64 pairs have gone over the radius are abandoned.
    """
    words, bits = divmod(lag, 64)
    at = np.flatnonzero(valid)
    alive = valid[at]
    levels = (radius + 1).bit_length()
    # The counters start so that a carry out of the last one means "over the radius".
    start = (1 << levels) - radius - 1
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(at), full if start >> k & 1 else np.uint64(0)) for k in range(levels)]
    for plane in range(64):
        row = planes[plane]
        other = row[at + words]
        if bits:
            other = (other >> np.uint64(bits)) | (row[at + words + 1] << np.uint64(64 - bits))
        carry = row[at] ^ other
        for k in range(levels):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive = alive & ~carry
        if plane % 8 == 7:
            keep = np.flatnonzero(alive)
            if len(keep) < len(at):
                if not len(keep):
                    return keep
                at, alive, counters = at[keep], alive[keep], [c[keep] for c in counters]
    flags = np.unpackbits(np.ascontiguousarray(alive).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(flags)
    return at[word] * 64 + bit


def link_groups(values: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For values in consecutive groups of ``sizes``, the position of one value each is connected to.

    Values of a group within ``radius`` bits of each other, directly or through others of the group,
    share a position; so the links between them are given by one row per value, not by all pairs.
    """
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    rows = np.arange(len(values))
    size = np.repeat(sizes, sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    for lag in range(1, int(sizes.max(initial=0))):
        if lag & (lag - 1) == 0:  # at each power of two, leave out the groups that are done
            keep = size > lag
            rows, size, end = rows[keep], size[keep], end[keep]
            planes = _planes(values[rows])
        found = _close(planes, _pack(rows + lag < end, planes.shape[1]), lag, radius)
        if len(found):
            a, b = rows[found], rows[found] + lag
            while (root[root] != root).any():  # shorten all paths at once, then join only what is apart
                root = root[root]
            apart = root[a] != root[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                x, y = find(x), find(y)
                root[max(x, y)] = min(x, y)
    return root


def _extended(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` interleaved shares of its free bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i::parts]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_fingerprints(nodes: DataFrame, radius: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``radius`` bits.

    ``nodes(node, fingerprint)`` has distinct fingerprints. Bits are cut into ``radius + 1`` shares;
    two fingerprints within the radius agree on at least one share whole, so they meet in the group
    of that share's value. Groups over ``group_rows`` rows are split in the same way by their free
    bits, until they are small enough or no bits are left to split by.
    """
    def regroup(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        cases = F.create_map(*[x for m, new in masks.items()
                               for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(n)) for n in new]))])
        return (rows.select("node", "fingerprint", F.explode(cases[F.col("mask")]).alias("mask"))
                .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    parts = radius + 1
    masks = _extended(0, parts)
    rows = regroup(nodes.withColumn("mask", F.lit(0).cast("long")), {0: masks})
    ready = None
    while True:
        full = storage.cut(rows.groupBy("mask", "key").count().where(F.col("count") > group_rows).drop("count"))
        if full.isEmpty() or all(m == (1 << 64) - 1 for m in masks):
            ready = rows if ready is None else ready.union(rows)
            break
        small = rows.join(full, ["mask", "key"], "left_anti").select("node", "fingerprint", "mask", "key")
        ready = small if ready is None else ready.union(small)
        split = {m: _extended(m, parts) for m in masks}
        rows = regroup(rows.join(full, ["mask", "key"], "left_semi"), split)
        masks = sorted({n for new in split.values() for n in new})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def linked(block: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero(np.r_[True, (block[1:, :2] != block[:-1, :2]).any(axis=1)])
            sizes = np.diff(np.r_[new, len(block)])
            root = link_groups(np.ascontiguousarray(block[:, 2]).view(np.uint64), sizes, radius)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(block[moved, 3]), pa.array(block[root[moved], 3])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)], axis=1))
            if sum(map(len, kept)) < 65_536:
                continue
            block = np.concatenate(kept)
            last = (block[:, :2] != block[-1, :2]).any(axis=1).nonzero()[0]
            whole = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            if whole:
                yield linked(block[:whole])
            kept = [block[whole:]]
        if kept and len(block := np.concatenate(kept)):
            yield linked(block)

    return (ready.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
            .select("mask", "key", "fingerprint", "node").mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int, radius: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: (key, fingerprint long, component_id long).

    Documents whose fingerprints of ``words``-word shingles differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest key reachable over links, the document's own included.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows stay, each
    with the same component. ``key`` must not be null; other columns are ignored.
    """
    prints = storage.cut(with_fingerprints(documents, words, key, text))
    nodes = storage.cut(prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    found = connected_components(link_fingerprints(nodes, radius))
    nodes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def fingerprint_text(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.col(column)), 16, "0"))
