"""Product quantization: vectors become short codes, one codebook entry for each of their parts.

Every part of the vectors has its own codebook, fitted by rounds of nearest-entry assignment. The vectors of
a task are indexed once, in blocks, by a metric tree for each part. The trees are built from the middle: anchors,
each the point farthest from the others, gather the points around them; balls around anchors are merged
upwards and split downwards. A ball knows the sum and number of its points. In each round, the entries that
can be nearest to any point of a ball are passed on to the balls inside it, and the list shrinks on the way.
Once a single entry is left, it takes the ball's sum without a look at its points.

All arithmetic on components is in integers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.llm import storage

BLOCK_ROWS = 32_768   # vectors indexed together
LEAF_POINTS = 64      # balls of this size are not split further
LARGEST = 1 << 28     # integer components beyond it would overflow the squared distances


class Tree(NamedTuple):
    """Balls over points; a ball's parent has a smaller depth."""

    points: np.ndarray   # integers, one row per vector
    leaf: np.ndarray     # the smallest ball around each point
    parent: np.ndarray   # -1 for the root
    depth: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray    # sum of the ball's points
    count: np.ndarray


def _length(v: np.ndarray) -> np.ndarray:
    return np.sqrt((v * v).sum(axis=-1))


def _anchors(points: np.ndarray, ball: np.ndarray, count: int, small: int = 0) -> np.ndarray:
    """Split every ball of over ``small`` points around up to ``count`` anchors.

    ``points`` are sorted by ``ball``, which is numbered from 0. The next anchor of a ball is the point farthest
    from its own anchor. It takes the points that are nearer to it; those within half the distance between two anchors need no look.
    """
    starts = np.flatnonzero(np.diff(ball, prepend=-1))
    anchor, home, pivot = ball.copy(), np.arange(len(starts)), starts.copy()
    far = np.where(np.bincount(ball)[ball] > small, _length(points - points[pivot[anchor]]), 0.0)
    for _ in range(count - 1):
        if len(starts) == 1:
            at = np.array([far.argmax()])
            at = at[far[at] > 0]
        else:
            peak = np.maximum.reduceat(far, starts)
            at = np.flatnonzero((far == peak[ball]) & (far > 0))
            at = at[np.diff(ball[at], prepend=-1) > 0]
        if not len(at):
            break
        new = np.full(len(starts), -1)
        new[ball[at]] = np.arange(len(at))
        gap = np.where(new[home] < 0, np.inf, _length(points[pivot] - points[at[new[home]]]))
        seen = np.flatnonzero(far > gap[anchor] / 2)
        near = _length(points[seen] - points[at[new[ball[seen]]]])
        taken = near < far[seen]
        far[seen[taken]] = near[taken]
        anchor[seen[taken]] = len(pivot) + new[ball[seen[taken]]]
        pivot, home = np.concatenate([pivot, at]), np.concatenate([home, ball[at]])
    return np.unique(anchor, return_inverse=True)[1]


def _merged(centre: np.ndarray, radius: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Parents of the given balls and of the balls made by merging, always the two with the smallest ball around them."""
    n = len(centre)
    parent = np.full(2 * n - 1, -1)
    centre, radius, count = centre.copy(), radius.copy(), count.astype(float)
    name = np.arange(n)
    around = (_length(centre[:, None] - centre) + radius[:, None] + radius) / 2
    np.fill_diagonal(around, np.inf)
    for new in range(n, 2 * n - 1):
        a, b = divmod(int(around.argmin()), n)
        parent[name[a]] = parent[name[b]] = new
        both = (centre[a] * count[a] + centre[b] * count[b]) / (count[a] + count[b])
        radius[a] = max(_length(both - centre[a]) + radius[a], _length(both - centre[b]) + radius[b])
        centre[a], count[a], name[a] = both, count[a] + count[b], new
        around[b, :] = around[:, b] = np.inf
        row = np.where(np.isinf(around[a]), np.inf, (_length(centre - both) + radius + radius[a]) / 2)
        row[a] = np.inf
        around[a, :] = around[:, a] = row
    return parent


def build_tree(points: np.ndarray) -> Tree:
    """The tree over ``points``, integers of at least one row."""
    exact = points.astype(float)
    layers = [_anchors(exact, np.zeros(len(points), dtype=int), int(np.ceil(np.sqrt(len(points)))))]
    while (size := np.bincount(layers[-1]).max()) > LEAF_POINTS:
        order = np.argsort(layers[-1], kind="stable")
        inner = np.empty_like(order)
        inner[order] = _anchors(exact[order], layers[-1][order], int(np.ceil(np.sqrt(size))), LEAF_POINTS)
        if inner.max() == layers[-1].max():  # only equal points are left together
            break
        layers.append(inner)

    def balls(owner: np.ndarray, number: int) -> tuple[np.ndarray, ...]:
        count = np.bincount(owner, minlength=number)
        total = np.stack([np.bincount(owner, column, number) for column in exact.T], axis=1)
        centre = total / count[:, None]
        away, radius = _length(exact - centre[owner]), np.zeros(number)
        np.maximum.at(radius, owner, away)
        return centre, radius, total, count

    middle = balls(layers[0], layers[0].max() + 1)
    above = _merged(middle[0], middle[1], middle[3])
    # Balls above the anchors: every point belongs to the anchor's whole line of parents.
    found, parent, offset = [middle], [above[:len(middle[0])]], len(above)
    upper = len(above) - len(middle[0])
    if upper:
        total, count = np.zeros((len(above), points.shape[1])), np.zeros(len(above))
        total[:len(middle[0])], count[:len(middle[0])] = middle[2], middle[3]
        for node, up in enumerate(above[:-1]):  # a ball is numbered after those inside it
            total[up] += total[node]
            count[up] += count[node]
        centre, radius = total / count[:, None], np.append(middle[1], np.zeros(upper))
        for node, up in enumerate(above[:-1]):
            radius[up] = max(radius[up], _length(centre[node] - centre[up]) + radius[node])
        first = len(middle[0])
        found.append((centre[first:], radius[first:], total[first:], count[first:]))
        parent.append(above[first:])
    before = 0
    for outer, inner in zip(layers, layers[1:]):
        number = inner.max() + 1
        found.append(balls(inner, number))
        up = np.empty(number, dtype=int)
        up[inner] = outer + before
        parent.append(up)
        before, offset = offset, offset + number
    parent = np.concatenate(parent)
    depth = np.zeros(len(parent), dtype=int)
    for node in range(len(above) - 2, -1, -1):
        depth[node] = depth[above[node]] + 1
    for node in range(len(above), len(parent)):
        depth[node] = depth[parent[node]] + 1
    centre, radius, total, count = (np.concatenate(x) for x in zip(*found))
    return Tree(points.astype(np.int32), (layers[-1] + before).astype(np.int32), parent, depth, centre, radius, total.astype(np.int64), count.astype(np.int64))


def _owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every ball the one entry nearest to all its points, or -1, and the entries that may be nearest to any."""
    exact = entries.astype(float)
    between = _length(exact[:, None] - exact)
    keep = np.zeros((len(tree.parent), len(entries)), dtype=bool)
    owner = np.full(len(tree.parent), -1)
    # Of equal entries only the first can be nearest.
    first = np.unique(entries, axis=0, return_index=True)[1]
    order = np.argsort(tree.depth, kind="stable")
    for balls in np.split(order, np.flatnonzero(np.diff(tree.depth[order])) + 1):
        up = tree.parent[balls]
        if up[0] < 0:
            keep[balls[:, None], first] = True
        else:
            owner[balls] = owner[up]
            balls = balls[owner[up] < 0]
            keep[balls] = keep[tree.parent[balls]]
        if not len(balls):
            continue
        away = ((tree.centre[balls][:, None] - exact) ** 2).sum(axis=2)
        away[~keep[balls]] = np.inf
        best = away.argmin(axis=1)
        least = away[np.arange(len(balls)), best][:, None]
        # An entry goes if the whole ball lies on the best entry's side of the plane between the two.
        kept = away - least - 2 * tree.radius[balls][:, None] * between[best] <= 1e-6 * (1 + least)
        keep[balls] &= kept
        owner[balls] = np.where(keep[balls].sum(axis=1) == 1, best, -1)
    return owner, keep


def _nearest(tree: Tree, entries: np.ndarray, owner: np.ndarray, keep: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The nearest entry of the points ``rows``, whose balls no entry owns; of equally near ones the first."""
    out = np.empty(len(rows), dtype=int)
    for start in range(0, len(rows), 8192):
        part = rows[start:start + 8192]
        may = keep[tree.leaf[part]]
        listed = np.argsort(~may, axis=1, kind="stable")[:, :may.sum(axis=1).max()]
        away = ((tree.points[part][:, None].astype(np.int64) - entries[listed]) ** 2).sum(axis=2)
        away[~np.take_along_axis(may, listed, axis=1)] = np.iinfo(np.int64).max
        out[start:start + 8192] = listed[np.arange(len(part)), away.argmin(axis=1)]
    return out


def sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry."""
    owner, keep = _owners(tree, entries)
    total, count = np.zeros(entries.shape, dtype=np.int64), np.zeros(len(entries), dtype=np.int64)
    whole = np.flatnonzero((owner >= 0) & ((tree.parent < 0) | (owner[tree.parent] < 0)))
    np.add.at(total, owner[whole], tree.total[whole])
    np.add.at(count, owner[whole], tree.count[whole])
    rows = np.flatnonzero(owner[tree.leaf] < 0)
    nearest = _nearest(tree, entries, owner, keep, rows)
    np.add.at(total, nearest, tree.points[rows])
    np.add.at(count, nearest, 1)
    return total, count


def assigned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, and the squared distance to it."""
    owner, keep = _owners(tree, entries)
    code = owner[tree.leaf]
    rows = np.flatnonzero(code < 0)
    code[rows] = _nearest(tree, entries, owner, keep, rows)
    return code, ((tree.points - entries[code]) ** 2).sum(axis=1)


def _integers(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be coded, and their components as integers."""
    size = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    kept = size == width
    values = vectors.filter(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    values = np.floor(values * scale)
    good = (np.abs(values) <= LARGEST).all(axis=1)  # false for nulls, NaN and infinities too
    kept[kept] = good
    return kept, values[good].astype(np.int64)


def codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
          rounds: int = 2, scale: int = 256, carried: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """(key, carried columns, code, error) of all vectors, and the codebook of each part.

    Components become the integers ``floor(scale * x)``, and vectors are cut into ``parts`` equal parts. Each
    codebook starts as that part of the ``entries`` (at most 256) vectors with the smallest keys. Each round
    assigns all parts to their nearest entry, of equally near ones the first, and replaces the entries by the
    rounded-down mean of their parts; an entry without any stays. ``code`` has two hexadecimal digits for each
    part, ``error`` is the sum of the squared distances.

    Vectors that are null, hold a null, NaN or infinity, or have a component beyond 2**28 in size as an
    integer are left out, as are those of another length than most have. Repeated rows are coded like others;
    if they share a key, the smallest vector comes first in the start of the codebook. An empty table gives an
    empty result. Only codebooks and their sums, ``entries`` rows of a vector's length, reach the driver.
    """
    spark = vectors.sparkSession
    storage.prepare(spark)
    carried_fields = [vectors.schema[c] for c in (key, *carried)]
    result = T.StructType([*carried_fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    widths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("w")).count()
    width = widths.orderBy(F.desc("count"), "w").limit(1).collect()
    if not width:
        return spark.createDataFrame([], result), []
    width = width[0]["w"]
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    names = [f.name for f in carried_fields]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches([b for b, _ in held]).combine_chunks().to_batches()[0]
            points = np.concatenate([p for _, p in held])
            trees = [build_tree(part) for part in np.split(points, parts, axis=1)]
            own = pa.StructArray.from_arrays(table.columns, names=names)
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(own)], own),
                                               pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

        for batch in batches:
            kept, points = _integers(batch.column(batch.num_columns - 1), width, scale)
            if len(points):
                held.append((batch.select(names).filter(pa.array(kept)), points))
                rows += len(points)
            if rows >= BLOCK_ROWS:
                yield block()
                held, rows = [], 0
        if held:
            yield block()

    block_type = T.StructType([T.StructField("rows", T.ArrayType(T.StructType(carried_fields))),
                               T.StructField("trees", T.BinaryType())])
    blocks = storage.cut(vectors.select(*names, F.col(vector).alias("_vector")).mapInArrow(index, block_type))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, trees in _blocks(batch):
                points = np.concatenate([tree.points for tree in trees], axis=1)
                ids = ids.field(0)
                order = np.lexsort([*points.T[::-1], ids.to_numpy(zero_copy_only=False)])[:entries]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(order)), pa.array(points[order].tolist(), pa.list_(pa.int64()))],
                                                 ["key", "point"])

    start_type = T.StructType([T.StructField("key", carried_fields[0].dataType), T.StructField("point", T.ArrayType(T.LongType()))])
    start = blocks.mapInArrow(smallest, start_type).orderBy("key", "point").limit(entries).collect()
    if not start:
        return spark.createDataFrame([], result), []
    books = np.split(np.array([r.point for r in start], dtype=np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _moved(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, trees in _blocks(batch):
                found = [assigned(tree, book) for tree, book in zip(trees, books)]
                digits = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                text = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                error = np.sum([away for _, away in found], axis=0)
                yield pa.RecordBatch.from_arrays([*own.flatten(), pa.array(text), pa.array(error, pa.int64())],
                                                 [*names, "code", "error"])

    return blocks.mapInArrow(encode, result), books


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.StructArray, list[Tree]]]:
    for i in range(batch.num_rows):
        yield batch.column(0).slice(i, 1).flatten(), pickle.loads(batch.column(1)[i].as_py())


def _moved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; each task sends one sum for each entry and component."""
    shape = (len(books), *books[0].shape)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for _, trees in _blocks(batch):
                for i, (tree, book) in enumerate(zip(trees, books)):
                    more, points = sums(tree, book)
                    total[i] += more
                    count[i] += points[:, None]
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(count.ravel()[used])],
                                         ["place", "total", "points"])

    found = (blocks.mapInArrow(add, "place long, total long, points long").groupBy("place")
             .agg(F.sum("total").alias("total"), F.sum("points").alias("points")).collect())
    moved = np.stack(books).ravel()
    for r in found:
        moved[r.place] = r.total // r.points
    return list(moved.reshape(shape))


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def group_sums(rows: DataFrame, group: str, value: str, name: str, shares: int = 32) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows with the same ``group``; nulls are one group.

    The sums are copied to ``shares`` shares of each group before they are joined, so that the rows of a very large
    group are spread over as many tasks.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    totals = totals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    own = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(shares)).cast("int"))
    return (own.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_share") == F.col("_part")), "left")
            .select(*rows.columns, name))
