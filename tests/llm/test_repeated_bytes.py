import random

from feedlens.llm import repeated_bytes
from feedlens.llm.repeated_bytes import drop_repeated_bytes


def plain(rows, length=50):
    seen, out = {}, {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = min(i, seen.get(b[k : k + length], i))
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        out[i] = (len(b), bytes(x for x, g in zip(b, gone) if not g), sum(g and not p for g, p in zip(gone, [False] + gone)))
    return out


def test_equal_to_brute_force_over_many_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 3000)
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdé ", k=rng.choice([30, 49, 50, 51, 70, 300]))) for _ in range(25)] + ["ha" * 60, "x" * 130]
    rows = [(k, "".join(rng.choice([rng.choice(passages), "".join(rng.choices("abcdé ", k=rng.randrange(60)))]) for _ in range(rng.randrange(7)))) for k in range(150)]
    rows += [(k + 200, rows[k][1][3:] + "!") for k in range(30)] + [(500, None), (501, "x" * 49), (-4, passages[5])]
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in drop_repeated_bytes(make_docs(rows)).collect()}
    assert got == plain(rows)


def test_repeated_ids_and_empty_table(make_docs):
    text = "0123456789" * 3 + "abcdefghij" * 3
    got = drop_repeated_bytes(make_docs([(1, text), (1, text), (2, text), (None, "short")])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 5), (1, 60), (1, 60), (2, 0)]
    assert drop_repeated_bytes(make_docs([])).count() == 0
