import random

from pyspark.sql import functions as F

from feedlens.llm.secrets import candidates, common_words, scan, train


def made_up(rng, n=40):
    """A made-up credential."""
    return "".join(rng.choices("0123456789abcdef", k=n))


def test_candidates_and_their_neighbours(make_docs):
    rows = [(1, 'we set token = "abc123def456ghi" now'), (2, "0123456789ab"), (3, "short 1 words onlywithoutdigits"), (4, None), (5, "")]
    got = {r.id: (r.word, r.candidate, r.before, r.after) for r in candidates(make_docs(rows), path="node").collect()}
    assert got == {1: (4, "abc123def456ghi", "set token =", "now"), 2: (0, "0123456789ab", "", "")}


def test_short_and_all_letter_values_after_a_credential_word(make_docs):
    """All credentials are made up."""
    rows = [(1, "my password: hunter now"), (2, "PASSWORD = 'swordfish'"), (3, 'db_password="opensesame";'), (4, "note: plain = words"), (5, "secret:"), (6, "api_key : x7")]
    got = {r.id: (r.candidate, r.before) for r in candidates(make_docs(rows), path="node").collect()}
    assert got == {1: ("hunter", "my password:"), 2: ("swordfish", "PASSWORD ="), 3: ("opensesame", "db_password="), 6: ("x7", "api_key :")}


def test_without_findings_of_both_kinds(spark, make_docs):
    docs = make_docs([(1, "password: hunter"), (2, None)])
    found = candidates(docs, path="node")
    assert train(found.withColumn("label", F.lit(1)), []) is None and train(found.limit(0).withColumn("label", F.lit(1)), []) is None
    assert [tuple(r)[2:] for r in scan(docs, None, [], path="node").collect()] == [("hunter", "password:", None, True)]


def test_forest_removes_false_positives_on_new_texts(spark, make_docs):
    """All credentials, numbers and texts here are made up."""
    rng = random.Random(12)
    texts = []
    for k in range(300):
        value = made_up(rng)
        texts.append(rng.choice([(f'login token = "{value}" here', 1), (f"see commit {value} there", 0), (f"order {rng.randrange(10**15, 10**16)} came", 0), (f"file holiday-pictures-{k:04} there", 0)]))
    docs = make_docs([(k, t) for k, (t, _) in enumerate(texts)])
    truth = {k: y for k, (_, y) in enumerate(texts)}
    dictionary = common_words(docs)
    assert "there" in dictionary
    labels = spark.createDataFrame([(k, y) for k, y in truth.items() if k < 200], "id long, label int")
    forest = train(candidates(docs, path="node").join(labels, "id"), dictionary)
    new = docs.where("doc_id >= 200")
    got = {r.doc_id: r.secret for r in scan(new, forest, dictionary, path="node").collect()}
    assert got == {k: y == 1 for k, y in truth.items() if k >= 200}
    assert scan(new.limit(0), forest, dictionary, path="node").count() == 0
