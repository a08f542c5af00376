import random

import pytest
from tests.llm.conftest import words

from feedlens.llm import quality
from feedlens.llm.decontamination import drop_leaks, find_leaks, short_items
from feedlens.llm.language import identify, profiles
from feedlens.llm.quality import score, train
from feedlens.llm.repeated_lines import drop_repeated_lines


def edit(text, times, rng):
    letters = list(text)
    for _ in range(times):
        k = rng.randrange(len(letters))
        letters[k] = rng.choice(["", "q", letters[k] + "z"])
    return "".join(letters)


def test_leaks_are_found_whole_and_edited(spark, make_docs):
    rng = random.Random(4)
    items = [(k, " ".join(words(rng, 40))) for k in range(60)] + [(60, None), (61, ""), (62, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    text = lambda k: " ".join(words(rng, k))
    rows = [(k, f"{text(50)} {items[k][1].upper()}\n{text(9)}") for k in range(20)]
    rows += [(k, f"{text(5)}|{edit(items[k][1], 6, rng).replace(' ', ' | ')}") for k in range(20, 40)]
    rows += [(k, items[k][1][: len(items[k][1]) // 2]) for k in range(40, 50)]
    rows += [(k, text(300)) for k in range(50, 60)] + [(60, None), (61, ""), (None, items[59][1])]
    docs = make_docs(rows)
    leaks = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks if r.whole} == {(k, k) for k in range(40)} | {(None, 59)}
    assert {(r.doc_id, r.item_id) for r in leaks if not r.whole} == {(k, k) for k in range(40, 50)}
    for r in leaks:
        if r.doc_id is not None and r.doc_id < 20:
            held = dict(rows)[r.doc_id].encode()[r.start : r.end].decode()
            assert r.edits == 0 and held.lower() == items[r.item_id][1]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == list(range(50, 62))
    assert drop_leaks(docs, benchmark).columns == docs.columns
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 == find_leaks(docs.limit(0), benchmark).count()
    assert sorted(r.item_id for r in short_items(benchmark).collect()) == [60, 61, 62]


def test_any_stretch_of_75_letters_of_an_item_is_a_leak(spark, make_docs):
    rng = random.Random(9)
    item = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(333))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(k, f"{'.'.join(words(rng, 30))} {item[k : k + 75]} {' '.join(words(rng, 30))}") for k in range(259)]
    rows += [(1000 + k, f"{' '.join(words(rng, 30))} {item[k : k + 40]}") for k in range(0, 290, 10)]
    leaks = find_leaks(make_docs(rows), benchmark).collect()
    assert sorted(r.doc_id for r in leaks) == list(range(259))
    texts = dict(rows)
    assert all(r.edits == 0 and texts[r.doc_id][r.start : r.end] in item and r.end - r.start == 50 for r in leaks)


def plain_runs(rows, least):
    """Which lines lie in a run of at least ``least`` words that occurs earlier."""
    lines = {i: t.split("\n") for i, t in rows}
    places = [(i, k) for i in sorted(lines) for k in range(len(lines[i]))]
    gone = {i: set() for i in lines}
    for a, b in places:
        for c, d in places:
            if (c, d) >= (a, b):
                break
            n = 0
            while b + n < len(lines[a]) and d + n < len(lines[c]) and lines[a][b + n] == lines[c][d + n]:
                n += 1
            if sum(max(1, len(x.split())) for x in lines[a][b : b + n]) >= least:
                gone[a] |= set(range(b, b + n))
    return {i: "\n".join(x for k, x in enumerate(lines[i]) if k not in gone[i]) for i in lines}


@pytest.mark.parametrize("least", [1, 6, 25])
def test_repeated_lines_equal_brute_force(make_docs, least):
    rng = random.Random(least)
    pool = [" ".join(words(rng, rng.choice([0, 1, 3, 8, 30]))) for _ in range(25)]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randrange(1, 14)))) for k in range(40)]
    for k in range(10):
        rows.append((100 + k, "\n".join(rows[k][1].split("\n")[1:] + [f"own {k}"])))
    got = {r.doc_id: r.text for r in drop_repeated_lines(make_docs(rows), min_words=least).collect()}
    assert got == plain_runs(rows, least)


def test_repeated_lines_of_odd_rows(make_docs):
    long = " ".join(f"w{k}" for k in range(60))
    rows = drop_repeated_lines(make_docs([(1, long), (1, long), (2, f"{long}\nown"), (3, None), (4, ""), (None, "x")])).collect()
    got = sorted((r.doc_id or 0, r.text, r.lines_removed) for r in rows if r.text is not None)
    assert got == [(0, "x", 0), (1, long, 0), (1, long, 0), (2, "own", 1), (4, "", 0)]
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_repeated_lines_of_a_long_text_and_clashing_columns(spark):
    line = " ".join(f"w{k}" for k in range(30))
    long = "\n".join([line, *(f"own {k}" for k in range(5000)), line] * 2)
    rows = spark.createDataFrame([(1, long, "a", "b", "c"), (2, "\n".join([line] * 3), None, None, None)], "doc_id long, text string, key string, lines string, row string")
    first, second = sorted(drop_repeated_lines(rows).collect())
    assert first.text == "\n".join([line, *(f"own {k}" for k in range(5000))]) and first.lines_removed == 5003
    assert (first.key, first.lines, first.row) == ("a", "b", "c") and (second.text, second.lines_removed) == ("", 3)


def test_languages_are_told_apart(spark):
    """Two made-up languages, one of them with few documents."""
    rng = random.Random(6)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    north, south = ["ka", "ti", "ör", "sk"], ["lo", "mé", "na", "io"]
    rows = [("n", speak(north)) for _ in range(40)] + [("s", speak(south)) for _ in range(9)] + [(None, speak(south)), ("n", None), ("s", "12 !")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    new = spark.createDataFrame([(1, speak(north)), (2, speak(south).upper()), (3, None), (4, ""), (5, "12 ?!")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(new, profiles(docs)).collect()}
    assert [got[k][0] for k in range(1, 6)] == ["n", "s", "und", "und", "und"]
    assert got[1][1] > 0.5 and got[3][1] == 0
    assert {r.lang_pred for r in identify(new, profiles(docs.limit(0))).collect()} == {"und"}


def test_quality_on_held_out_texts(spark, make_docs):
    """Made-up good texts are plain words; bad ones shout or repeat one word."""
    rng = random.Random(7)
    good = lambda: " ".join(words(rng, 80, 300))
    bad = lambda: " ".join(w.upper() + "!!" for w in words(rng, 80, 300)) if rng.random() < 0.5 else f"w{rng.randrange(300)} " * 70
    rows = [(k, good() if k % 4 else bad()) for k in range(400)]
    labels = spark.createDataFrame([(k, min(1, k % 4)) for k in range(300)] + [(5, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    docs = make_docs(rows + [(900, None), (901, "")])
    got = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert all((got[k] >= 0.3) == (k % 4 > 0) for k in range(300, 400))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    assert score(docs, train(docs, labels.limit(0))).count() == 402


def test_quality_is_fitted_by_a_task(spark, make_docs, monkeypatch):
    monkeypatch.setattr(quality, "fit", None)  # the driver's; tasks import their own
    docs = make_docs([(k, f"{'good' if k % 2 else 'bad'} text number {k}") for k in range(40)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score(docs, train(docs, labels)).collect()}
    assert min(scores[k] for k in range(1, 40, 2)) > max(scores[k] for k in range(0, 40, 2))
    assert {r.score for r in score(docs, train(docs, labels.limit(0))).collect()} == {0.5}
