import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import words

from feedlens.llm.language_model import score, tokens, train


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"]


def plain_model(texts):
    """The same model from dictionaries."""
    triples = Counter(p for t in texts for p in zip(["<s>", "<s>"] + split(t), ["<s>"] + split(t), split(t)))
    count, before, pairs, after, context = Counter(), Counter(), Counter(), Counter(), Counter()
    for (u, v, w), n in triples.items():
        count[w] += n
        pairs[v, w] += n if v == "<s>" else 1
        context[u, v] += n if v != "<s>" else 0
    for (v, w), n in pairs.items():
        before[w] += 1
        after[v] += n
    triples = Counter({t: n for t, n in triples.items() if t[1] != "<s>"})

    def cut(values):
        n = [0] + [sum(x == k for x in values) for k in (1, 2, 3, 4)]
        y = n[1] / (n[1] + 2 * n[2])
        return lambda c: 0 if not c else [0, min(0.95, 1 - 2 * y * n[2] / n[1]), 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]][min(c, 3)]

    top, high, low = cut(triples.values()), cut(pairs.values()), cut(before.values())
    spare = sum(map(low, before.values())) / len(pairs)

    def pair_chance(v, w):
        lower = (before[w] - low(before[w])) / len(pairs) + spare / (len(count) + 1)
        if not after[v]:
            return lower
        return (pairs[v, w] - high(pairs[v, w]) + sum(high(n) for (a, _), n in pairs.items() if a == v) * lower) / after[v]

    def chance(u, v, w):
        lower = pair_chance(v, w)
        if not context[u, v]:
            return lower
        return (triples[u, v, w] - top(triples[u, v, w]) + sum(top(n) for (a, b, _), n in triples.items() if (a, b) == (u, v)) * lower) / context[u, v]

    return chance, count


def test_scores_equal_a_plain_model(make_docs):
    rng = random.Random(1)
    texts = [" ".join(f"w{int(400 * rng.random() ** 4)}" for _ in range(rng.randrange(40))) for _ in range(120)]
    model = train(make_docs(list(enumerate(texts)) + [(99, None)]))
    chance, count = plain_model(texts + [None])
    total = sum(count.values())
    new = [texts[0].upper(), "w1  w2\tnever seen w1", None, ""]
    got = {r.doc_id: r for r in score(make_docs(list(enumerate(new))), model).collect()}
    assert model.train_tokens == total and model.vocabulary == len(count)
    for k, text in enumerate(new):
        own = split(text)
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert got[k].score == pytest.approx(sum(math.log10(chance(*t)) for t in zip(["<s>", "<s>"] + own, ["<s>"] + own, own)))
        assert got[k].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    for u, v in (("w0", "w1"), ("never seen", "w1"), ("<s>", "<s>")):
        assert sum(chance(u, v, w) for w in count) + chance(u, v, "never seen") == pytest.approx(1)


def test_tokens_and_empty_training(make_docs):
    token, before, begins = tokens(pa.array(["a B", None, "", "b"]))
    assert begins.tolist() == [0, 3, 4, 5, 7] and token[1] == token[5] and np.array_equal(before[1:3], token[:2])
    row = score(make_docs([(1, "a b")]), train(make_docs([]))).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_a_missing_model_file_is_an_error(make_docs):
    model = train(make_docs([(1, "a b c a b")]))
    assert model.score(pa.array(["a b"]))["n_known"].tolist() == [3]
    with pytest.raises(FileNotFoundError):
        replace(model, folder=f"{model.folder}-elsewhere").score(pa.array(["a b"]))
