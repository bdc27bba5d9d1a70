"""Vector codes against plain nearest-entry rounds."""
import numpy as np
import pytest

from geoflux.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id int, code string"


def plain_codes(points, parts, entries, rounds):
    """Codes, errors and codebooks of integer points in the order of their keys."""
    split = np.split(points, parts, axis=1)
    books = [p[:entries].copy() for p in split]

    def nearest():
        return [((p[:, None] - b) ** 2).sum(axis=2).argmin(axis=1) for p, b in zip(split, books)]

    for _ in range(rounds):
        for p, b, code in zip(split, books, nearest()):
            for entry in set(code.tolist()):
                b[entry] = p[code == entry].sum(axis=0) // (code == entry).sum()
    code = nearest()
    error = sum(((p - b[c]) ** 2).sum(axis=1) for p, b, c in zip(split, books, code))
    return ["".join(f"{c[i]:02x}" for c in code) for i in range(len(points))], error.tolist(), books


@pytest.mark.parametrize("count,spread,entries", [(1, 5, 1), (7, 3, 7), (500, 2, 20), (3000, 90, 64)])
def test_tree_gives_the_nearest_entries(count, spread, entries):
    rng = np.random.default_rng(count)
    points = rng.integers(-spread, spread + 1, (count, 4))
    tree, book = vector_codes.build_tree(points), points[rng.integers(0, count, entries)]  # some entries are equal
    away = ((points[:, None] - book) ** 2).sum(axis=2)
    code, error = vector_codes.assigned(tree, book)
    assert (code == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()
    total, number = vector_codes.sums(tree, book)
    assert (number == np.bincount(code, minlength=entries)).all()
    assert all((total[e] == points[code == e].sum(axis=0)).all() for e in range(entries))


def test_balls_far_from_all_borders_are_not_opened():
    rng = np.random.default_rng(4)
    book = np.array([[0, 0, 0, 0], [10_000, 0, 0, 0], [0, 10_000, 0, 0]])
    tree = vector_codes.build_tree(book[rng.integers(0, 3, 2000)] + rng.integers(-9, 10, (2000, 4)))
    owner, _ = vector_codes._owners(tree, book)
    assert (owner[tree.leaf] >= 0).all() and owner[tree.parent == -1] == -1
    assert (tree.points.sum(axis=0) == tree.total[tree.parent == -1][0]).all()


def test_codes_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = {i: rng.normal(0, 0.2, 8).astype("float32").tolist() for i in range(40)}
    good[7] = good[3]
    data = [(i, v, None if i % 5 == 0 else i % 3, 1, "x") for i, v in good.items()]
    bad = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.5] * 4, [1e30] * 8]
    data += [(-1 - i, v, 1, 1, "x") for i, v in enumerate(bad)]
    frame = spark.createDataFrame(data, SCHEMA).repartition(5)
    found, books = vector_codes.codes(frame, parts=2, entries=6, rounds=2, carried=("label",))
    got = vector_codes.group_sums(found, "label", "error", "label_error", shares=3).orderBy("vec_id").collect()
    points = np.floor(np.array(list(good.values())) * 256).astype(int)
    code, error, plain_books = plain_codes(points, 2, 6, 2)
    assert [r.vec_id for r in got] == list(good) and [r.code for r in got] == code and [r.error for r in got] == error
    assert all((a == b).all() for a, b in zip(books, plain_books))
    by_label = {}
    for r in got:
        by_label[r.label] = by_label.get(r.label, 0) + r.error
    assert all(r.label_error == by_label[r.label] for r in got) and None in by_label


def test_codes_of_empty_tables(spark):
    for data in ([], [(1, None, 1, 1, "x"), (2, [float("nan")] * 4, 1, 1, "x")]):
        found, books = vector_codes.codes(spark.createDataFrame(data, SCHEMA), parts=2, entries=4)
        assert found.count() == 0 and books == []
        assert vector_codes.codebooks_digest(books)
