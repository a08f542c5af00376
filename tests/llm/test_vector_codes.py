import random

import numpy as np

from feedlens.llm.vector_codes import Cells, compress, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, id string, scaled string, error long"


def plain(rows, parts, codes, rounds):
    """The same codes by comparing every part with every entry."""
    kept = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[:2])
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:codes]] for p in range(parts)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for c in cut:
                own.setdefault(nearest(c[p], book)[0], []).append(c[p])
            for entry, members in own.items():
                book[entry] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    result = [(i, bytes(e for e, _ in f), sum(d for _, d in f), label) for (i, _, label), f in zip(kept, found)]
    totals = {}
    for _, _, error, label in result:
        totals[label] = totals.get(label, 0) + error
    return sorted((i, code, error, totals[label]) for i, code, error, label in result), books


def test_codes_equal_those_of_comparing_all_entries(spark):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(0, 0.2) for _ in range(12)], rng.choice([None, 1, 1, 1, 2])) for k in range(300)]
    rows = [(k, [float(np.float32(x)) for x in v], label) for k, v, label in rows]
    rows += [(3, rows[3][1], 1), (3, rows[4][1], 1), (400, [5000.0] * 12, 2), (401, None, 1), (402, [], 1)]
    rows += [(403, [0.0] * 11 + [None], 1), (404, [0.0] * 11 + [float("nan")], 1), (405, [float("-inf")] + [0.0] * 11, None)]
    table = spark.createDataFrame([(*r, "x", "y", 7) for r in rows], SCHEMA).repartition(5)
    coded, books = compress(table, parts=4, codes=16)
    got = sorted((r["id"], bytes(r["codes"]), r["error"], r["label_error"]) for r in with_label_error(coded, 3).collect())
    want, want_books = plain(rows, 4, 16, 2)
    assert books.tolist() == want_books
    assert got == want


def test_ties_go_to_the_first_entry_and_cells_are_remembered():
    cells = Cells(np.array([[0, 0], [4, 0], [0, 0], [40, 40]]))
    points = np.array([[2, 0], [0, 0], [39, 41], [-900, 3]])
    entry, squares = cells.nearest(points)
    assert entry.tolist() == [0, 0, 3, 0] and squares.tolist() == [4, 0, 2, 810009]
    known = len(cells.keys)
    assert cells.nearest(points)[0].tolist() == entry.tolist() and len(cells.keys) == known


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    coded, books = compress(none)
    assert with_label_error(coded).count() == 0 and books.size == 0
    one = spark.createDataFrame([(1, [0.5] * 16, None, "x", "y", 7), (2, [0.5] * 32, 1, "x", "y", 7)], SCHEMA)
    rows = with_label_error(compress(one)[0]).collect()
    assert [(r["id"], bytes(r["codes"]), r["error"], r["label_error"]) for r in rows] == [(1, bytes(16), 0, 0)]
