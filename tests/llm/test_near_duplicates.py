import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import words

from feedlens.llm.components import connected_components
from feedlens.llm.near_duplicates import minima, near_duplicates, shingle_sets


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)}


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and both * 100 >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label)}


def collection():
    """Made-up texts: copies, chains of edits, a large group of near copies, odd rows."""
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One  two"), (904, "one two"), (905, "one"), (906, "Été été a b c d"), (907, "été été a b c d")]
    for k in range(12):
        base = words(rng, rng.choice([6, 60, 200]))
        rows.append((k * 40 + 39, " ".join(base)))
        for j in range(rng.randrange(8)):
            for _ in range(max(1, len(base) // 70)):
                base[rng.randrange(len(base))] = f"x{rng.random()}"
            rows.append((k * 40 + j, "\n".join(base).upper()))
    group = words(rng, 150)
    for j in range(60):
        near = list(group)
        for _ in range(3):
            near[rng.randrange(150)] = f"y{rng.random()}"
        rows.append((2000 + j, " ".join(near)))
    for j in range(80):  # on both sides of the least similarity, in part by edits that others share
        near = list(group)
        for _ in range(rng.randrange(9)):
            near[rng.randrange(150)] = rng.choice([f"z{rng.random()}", "shared"])
        rows.append((3000 + j, " ".join(near[rng.randrange(20) :])))
    return rows


@pytest.mark.parametrize("members", [1024, 7])
def test_groups_equal_brute_force(make_docs, monkeypatch, members):
    monkeypatch.setattr("feedlens.llm.near_duplicates._BLOCK_MEMBERS", members)
    rows = collection()
    got = {r.doc_id: r for r in near_duplicates(make_docs(rows)).collect()}
    want = brute_force(rows)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_short_texts_at_the_least_similarity_are_all_linked(make_docs):
    rows = []
    for k in range(0, 6000, 2):  # made-up texts; 3 of each pair's 4 shingles are in common
        text = [f"s{k}-{j}" for j in range(8)]
        rows += [(k, " ".join(text)), (k + 1, " ".join(text[:7]))]
    got = near_duplicates(make_docs(rows)).select("doc_id", "component_id").collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_repeated_rows_null_ids_and_one_id_with_two_texts(make_docs):
    a, b = " ".join(f"a{k}" for k in range(20)), " ".join(f"b{k}" for k in range(20))
    rows = near_duplicates(make_docs([(1, a), (1, a), (1, b), (2, b), (None, a), (None, "alone here")])).collect()
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows)
    assert got == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    star = [(100, k) for k in range(101, 140)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 140)}


def test_minima_agree_as_often_as_the_sets_are_similar():
    text = [f"u{k}" for k in range(4000)]
    sets = list(shingle_sets(pa.array([" ".join(text[:3000]), " ".join(text[1000:])])))
    assert abs(np.mean(minima(sets[0]) == minima(sets[1])) - 0.5) < 0.12
