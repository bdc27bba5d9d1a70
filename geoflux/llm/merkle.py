"""Merkle trees over the rows of a table: one short digest vouches for every row of a dataset.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. Trees are
folded in blocks of consecutive nodes, several levels at once, so a few jobs reach the root of any table;
one job for each level would fill the driver with plans. On the way down every node gets its path: what has
to be hashed, from the node up to the root.

A path is text with one step for each level, separated by spaces. A step lists the digests of a run of
siblings with ``:`` in the node's own place.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoflux.llm import storage

OWN = ":"
BLOCK = 1024  # nodes at most that one task folds at once


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of some values in a row: each its length in bytes, ``:`` and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its group by ascending ``order``, from 0, and ``size``, the group's number of rows.

    Rows are dealt to ranges, so a group of any size is numbered by many tasks. ``group`` must not hold nulls.
    """
    ranged = storage.cut(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    counts = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
    counts = counts.select(*group, "_range", F.sum("_rows").over(whole).alias("size"),
                           (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"))
    inside = Window.partitionBy(*group, "_range").orderBy(*order)
    placed = ranged.withColumn("_place", F.row_number().over(inside) - 1).join(counts, [*group, "_range"])
    return placed.select(*rows.columns, (F.col("_place") + F.col("_before")).alias("at"), "size")


def _block_levels(fanout: int) -> int:
    """How many levels of a tree one task builds at once."""
    return max(1, int(math.log(BLOCK, fanout) + 1e-9))


def fold_block(digests: list[str], size: int, fanout: int, levels: int) -> tuple[str, list[str | None]]:
    """The node ``levels`` above a block of consecutive nodes, and each node's steps up to it.

    ``size`` is the number of nodes in the whole tree at this level; a single one is the root and has no steps.
    """
    steps: list[list[str]] = [[] for _ in digests]
    width = 1  # of the block's nodes that a current one stands for
    for _ in range(levels):
        if size <= 1:
            break
        runs = [digests[i:i + fanout] for i in range(0, len(digests), fanout)]
        for i in range(len(digests)):
            run, slot = runs[i // fanout], i % fanout
            step = "".join(run[:slot]) + OWN + "".join(run[slot + 1:])
            for path in steps[i * width:(i + 1) * width]:
                path.append(step)
        digests = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        size, width = -(-size // fanout), width * fanout
    return digests[0], [" ".join(path) or None for path in steps]


def _with_steps(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add each node's ``step``, which leads up to the node above its block, and that node's digest as ``top``."""
    storage.prepare(nodes.sparkSession)
    found = T.StructType([*nodes.schema.fields, T.StructField("step", T.StringType()), T.StructField("top", T.StringType())])

    def fold(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        top, steps = fold_block(rows["digest"].to_pylist(), rows["size"][0].as_py(), fanout, levels)
        rows = rows.append_column("step", pa.array(steps, pa.string())).append_column("top", pa.array([top] * len(steps), pa.string()))
        return rows.select(found.names)

    return nodes.groupBy("tree", F.floor(F.col("at") / fanout ** levels).alias("_block")).applyInArrow(fold, found)


def _levels(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees from the leaves up, and the roots, of ``leaves(tree, at, size, digest, ...)``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    width = fanout ** _block_levels(fanout)
    levels, nodes = [], leaves
    while largest > 1:
        levels.append(storage.cut(_with_steps(nodes, fanout, _block_levels(fanout))))
        nodes = levels[-1].where(F.col("at") % width == 0).select(
            "tree", F.floor(F.col("at") / width).alias("at"), F.ceil(F.col("size") / width).alias("size"),
            F.col("top").alias("digest"))
        largest = -(-largest // width)
    return levels, nodes


def _paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with ``subroot`` and ``path``, where ``tops(tree, subroot, path)`` has the roots' own paths."""
    tops = tops.select("tree", F.lit(0).cast("long").alias("at"), "subroot", "path")
    if not levels:
        return leaves.join(tops, ["tree", "at"])
    width = fanout ** _block_levels(fanout)
    for height, level in reversed(list(enumerate(levels))):
        above = tops.withColumnRenamed("at", "_above")
        kept = ["tree", "at"] if height else leaves.columns
        tops = level.withColumn("_above", F.floor(F.col("at") / width)).join(above, ["tree", "_above"]).select(
            *kept, "subroot", F.concat_ws(" ", "step", "path").alias("path"))
    return tops


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the whole table and each row's ``path``.

    ``leaf`` is the column with the rows' digests (see :func:`row_digest`). Leaves of a group stand by
    ascending ``order``, and groups by ``group``, nulls first and text by its bytes. Rows with nulls in any
    column have their place like others. Rows that repeat an ``order`` stand by their digest, so equal rows
    may swap places without a change. A group of one row has that row's digest as its root, and so has a
    table of one group. An empty table gives no rows. ``rows`` should be narrow: texts are not needed here.
    """
    own = [c for c in rows.columns if c not in (group, order, leaf)]
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         F.col(group).alias("group"), F.struct(F.lit(0).alias("_"), *own).alias("own"))
    leaves = storage.cut(numbered(leaves, ["tree"], ["order", "digest"]))
    levels, roots = _levels(leaves, fanout)
    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = storage.cut(numbered(groups, ["tree"], ["group"]))
    upper, root = _levels(groups, fanout)
    root = root.first()
    whole = root.digest if root else None
    paths = _paths(groups, upper, root_path(rows.sparkSession, whole), fanout)
    tops = paths.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    found = _paths(leaves, levels, tops, fanout)
    return found.select(F.col("group").alias(group), F.col("order").alias(order), F.col("digest").alias(leaf),
                        *[F.col("own")[c].alias(c) for c in own], "subroot", F.lit(whole).alias("root"), "path")


def root_path(spark, root: str | None) -> DataFrame:
    """The empty path of the last tree's root."""
    return spark.createDataFrame([("", root, "")], "tree string, subroot string, path string")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; it differs from the true one if the row has changed."""
    steps = F.filter(F.split(path, " "), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda node, step: digest(F.replace(step, F.lit(OWN), node)))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf's siblings up."""
    return F.translate(path, OWN + " ", "")


def audit(rows: DataFrame, columns: list[str], group: str, order: str, received: dict[str, str]) -> DataFrame:
    """Hash all ``rows``, and check whether each row as received still leads to the root.

    ``columns`` are hashed. ``received`` names, for some of them, the column with the value that arrived; a row
    whose values did not change keeps its digest. Returns ``order``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (the digest of all siblings on the way up), ``folded_root`` and ``verified``.
    """
    original = row_digest(*[F.col(c) for c in columns])
    same = F.lit(True)
    for column, arrived in received.items():
        same = same & F.col(column).eqNullSafe(F.col(arrived))
    arrived = F.when(~same, row_digest(*[F.col(received.get(c, c)) for c in columns]))
    found = manifest(rows.select(order, group, original.alias("leaf"), arrived.alias("arrived")), group, order)
    return found.select(order, "leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"),
                        folded(F.coalesce("arrived", "leaf"), F.col("path")).alias("folded_root")).withColumn(
                            "verified", F.col("folded_root") == F.col("root"))
