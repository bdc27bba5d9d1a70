"""Merkle manifests against a recursive version."""
import hashlib

import pytest
from pyspark.sql import functions as F

from geoflux.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests, fanout):
    """The root, and the siblings (left, right) of each leaf from the bottom up."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + fanout] for i in range(0, len(digests), fanout)]
    root, above = plain_root([sha("".join(run)) for run in runs], fanout)
    return root, [[("".join(run[:j]), "".join(run[j + 1:]))] + path for run, path in zip(runs, above) for j in range(len(run))]


def plain_leaf(row):
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def check(frame, fanout=2):
    rows = frame.collect()
    leaves = frame.select("doc_id", "lang", merkle.row_digest(*[F.col(c) for c in COLUMNS]).alias("leaf"), F.lit(1).alias("id"))
    got = sorted(merkle.manifest(leaves, "lang", "doc_id", fanout=fanout).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("others", merkle.siblings(F.col("path"))).collect(),
        key=lambda r: (r.doc_id, r.leaf))
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r.doc_id, plain_leaf(r)) for r in rows if r.lang == lang) for lang in langs]
    trees = [plain_root([leaf for _, leaf in g], fanout) for g in groups]
    root, above = plain_root([t[0] for t in trees], fanout) if trees else (None, [])
    want = sorted((doc, leaf, subroot, root, "".join(a + b for a, b in path + up))
                  for g, (subroot, paths), up in zip(groups, trees, above) for (doc, leaf), path in zip(g, paths))
    assert [(r.doc_id, r.leaf, r.subroot, r.root, r.others) for r in got] == want
    assert all(r.folded == r.root for r in got)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_recursive_version(rows, fanout):
    data = [(i, f"text {i}", ["en", "de", None, "Ä", "z"][min(i % 7, 4)], "s") for i in range(61)]
    check(rows(data), fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_of_several_blocks(rows, fanout, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 9)
    check(rows([(i, f"text {i}", "de" if i % 11 else None, "s") for i in range(83)]), fanout)


def test_few_jobs_reach_the_root(spark, rows):
    frame = rows([(i, f"text {i}", "en", "s") for i in range(600)])
    leaves = frame.select("doc_id", "lang", merkle.row_digest(F.col("text")).alias("leaf"))
    spark.sparkContext.setJobGroup("manifest", "")
    merkle.manifest(leaves, "lang", "doc_id").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("manifest")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 40


def test_manifest_of_odd_rows(rows, odd):
    check(odd)
    check(rows([(5, "one", "en", "s")]))
    check(rows([(5, "one", "en", "s"), (5, "one", "en", "s"), (5, "two", "en", "s")]))  # repeated keys and rows
    check(rows([]))


def test_audit_finds_changed_rows_only(rows):
    frame = rows([(i, None if i == 9 else f"text {i}", "en", "s") for i in range(20)])
    arrived = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = merkle.audit(frame.withColumn("arrived", arrived), COLUMNS, "lang", "doc_id", {"n_chars": "arrived"}).collect()
    assert {r.doc_id for r in got if not r.verified} == {0, 3, 6, 12, 15, 18}  # 9 has no n_chars to change
    assert len({r.root for r in got}) == 1
