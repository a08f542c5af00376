import random

from pyspark.sql import functions as F
from tests.llm.conftest import words

from feedlens.llm.fingerprints import add, likeness, remove, with_fingerprint, with_next


def test_order_does_not_matter_and_updates_are_exact(spark):
    rows = [("a b\nc d\n\nc d", "c d\na b\nc d\n", "a b\nc d", "\nc d", "a b\nc d\n\nc e", None, "")]
    docs = spark.createDataFrame(rows, "whole string, shuffled string, part string, rest string, other string, none string, blank string")
    for name in docs.columns:
        docs = with_fingerprint(docs, name, f"f_{name}")
    got = docs.select(
        F.expr("f_whole = f_shuffled"), F.expr("f_whole = f_other"), F.expr("f_none = f_blank"),
        add(F.col("f_part"), F.col("f_rest")) == F.col("f_whole"), remove(F.col("f_whole"), F.col("f_rest")) == F.col("f_part"),
    ).first()
    assert tuple(got) == (True, False, True, True, True)


def test_likeness_follows_the_shared_part_at_any_length(spark):
    rng = random.Random(2)
    rows = []
    for n in (40, 400, 4000, 40000):
        text, other = words(rng, n, 10**9), words(rng, n, 10**9)
        rows.append((n, " ".join(text), " ".join(text[: n // 2] + other[n // 2 :]), " ".join(other)))
    docs = spark.createDataFrame(rows, "n int, a string, b string, c string")
    for name in "abc":
        docs = with_fingerprint(docs, name, f"f{name}")
    for r in docs.select("n", likeness(F.col("fa"), F.col("fb")).alias("half"), likeness(F.col("fa"), F.col("fc")).alias("none"), likeness(F.col("fa"), F.col("fa")).alias("same")).collect():
        assert abs(r.half - 1 / 3) < 0.2 and r.none < 0.2 and r.same == 1


def test_likeness_of_a_million_words(spark):
    docs = spark.range(0, 1500000, 500000, 1).selectExpr("id", "array_join(transform(sequence(id, id + 999999), x -> string(x)), ' ') AS text")
    found = with_fingerprint(docs, "text", "f").select("id", "f").collect()
    rows = spark.createDataFrame([tuple(r.f for r in sorted(found))], "a array<long>, b array<long>, c array<long>")
    half, none = rows.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert abs(half - 1 / 3) < 0.2 and none < 0.2


def test_likeness_counts_repeated_word_pairs(spark):
    docs = spark.createDataFrame([("a b c " * 40 + "d e", "a b c " * 20 + "f g")], "a string, b string")
    for name in "ab":
        docs = with_fingerprint(docs, name, f"f{name}")
    assert abs(docs.select(likeness(F.col("fa"), F.col("fb"))).first()[0] - 0.5) < 0.05


def test_next_rows_across_ranges(make_docs):
    ids = [5, 9, 1, 7, 7, 1000, 12, None] + list(range(2000, 2300))
    got = with_next(make_docs([(i, f"t{i}") for i in ids]).select("doc_id", "text"), "doc_id", ["text"]).collect()
    order = ["tNone"] + [f"t{i}" for i in sorted(i for i in ids if i is not None)]
    want = sorted(zip(order, order[1:] + order[:1]))
    assert sorted((r.text, r.next_text) for r in got) == want
    assert with_next(make_docs([(3, "x")]), "doc_id", ["text"]).first().next_text == "x"
    assert with_next(make_docs([]), "doc_id", ["text"]).count() == 0
