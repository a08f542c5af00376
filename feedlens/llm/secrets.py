"""Secrets in documents: candidates by form, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

MIN_LENGTH = 12
DICTIONARY_WORDS = 300
#: At most so many labelled findings are used to train the forest.
TRAINING_FINDINGS = 20_000
# Words that announce a credential, and those that announce a harmless identifier.
SECRET_WORDS = "token|secret|password|passwd|key|credential|auth|bearer"
HARMLESS_WORDS = "commit|revision|sha1|sha256|md5|checksum|digest|hash|version|example"
# Parts of a path that hold made-up values more often than real ones.
SAMPLE_PATHS = "test|example|sample|mock|fixture|doc"
FEATURES = ["length", "transitions", "digits", "capitals", "marks", "coverage", "sample_path", "path_depth", "secret_near", "harmless_near", "assigned"]


def candidates(docs: DataFrame, id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Words that may be secrets, stripped of quotes and marks around them, with their number
    in the text, the three words before and the one after.

    These are all words of 12 or more characters with a digit, and whatever follows a
    credential word and ``=`` or ``:``, with or without blanks between, however short.
    Null and empty texts have none. Returns ``id``, ``path``, ``word``, ``candidate``,
    ``before``, ``after``.
    """
    words = docs.select(F.col(id).alias("id"), F.col(path).cast("string").alias("path"), F.split(F.col(text), r"\s+").alias("words"))

    def announced(k: Column) -> Column:
        last, second = F.get("words", k - 1), F.get("words", k - 2)
        names = lambda w: F.coalesce(w.rlike(f"(?i){SECRET_WORDS}"), F.lit(False))
        return F.coalesce(last.endswith("=") | last.endswith(":"), F.lit(False)) & (names(last) | ((F.length(last) == 1) & names(second)))

    likely = F.filter(
        F.transform("words", lambda w, k: F.when(((F.length(w) >= MIN_LENGTH) & w.rlike("[0-9]")) | _joined(w) | announced(k), k)),
        lambda k: k.isNotNull(),
    )
    found = words.withColumn("word", F.explode(likely))
    own = F.get("words", F.col("word"))
    joined, split = _joined(own), "^([^=:]*[=:])(.*)$"
    value = F.when(joined, F.regexp_extract(own, split, 2)).otherwise(own)
    bare = F.regexp_replace(value, r"^[^A-Za-z0-9+/]+|[^A-Za-z0-9+/=]+$", "")
    first = F.greatest(F.col("word") - 3, F.lit(0))
    before = F.array_join(F.slice("words", first + 1, F.col("word") - first), " ")
    before = F.when(joined, F.ltrim(F.concat_ws(" ", before, F.regexp_extract(own, split, 1)))).otherwise(before)
    after = F.coalesce(F.get("words", F.col("word") + 1), F.lit(""))
    long = F.length("candidate") >= MIN_LENGTH
    found = found.select("id", "path", "word", bare.alias("candidate"), before.alias("before"), after.alias("after"), (joined | announced(F.col("word"))).alias("named"))
    return found.where(long | (F.col("named") & (F.col("candidate") != ""))).drop("named")


def _joined(word: Column) -> Column:
    """Whether a word holds a credential's name and its value, as in ``password=...``."""
    return (word.contains("=") | word.contains(":")) & word.rlike(f"(?i)^[^=:]*({SECRET_WORDS})[^=:]*[=:].*[A-Za-z0-9+/]")


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more, counted over all documents."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the features the forest judges by: length, changes between kinds of characters,
    how much of the candidate is ordinary words, its path and the words around it."""
    own, length = F.col("candidate"), F.length("candidate")
    count = lambda pattern: F.regexp_count(own, F.lit(pattern))
    near = lambda words: F.coalesce(F.lower("before"), F.lit("")).rlike(words).cast("int")
    place = F.lower(F.coalesce("path", F.lit("")))
    plain = F.regexp_replace(F.lower(own), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))), "") if dictionary else own
    features: dict[str, Column] = {
        "length": length,
        "transitions": (count("[0-9](?=[A-Za-z])") + count("[A-Za-z](?=[0-9])") + count("[a-z](?=[A-Z])")) / length,
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "marks": count("[^A-Za-z0-9]") / length,
        "coverage": 1 - F.length(plain) / length,
        "sample_path": place.rlike(SAMPLE_PATHS).cast("int"),
        "path_depth": F.size(F.split(place, "/")),
        "secret_near": near(SECRET_WORDS),
        "harmless_near": near(HARMLESS_WORDS),
        "assigned": F.coalesce("before", F.lit("")).rlike("[=:]$").cast("int"),
    }
    return findings.withColumns({name: value.cast("double") for name, value in features.items()})


def train(labelled: DataFrame, dictionary: list[str], label: str = "label", limit: int = TRAINING_FINDINGS) -> PipelineModel | None:
    """Fit the forest on findings that were labelled 1 (a secret) or 0 (a false positive),
    at most ``limit`` of them, drawn by a hash of their content. None without findings of
    both kinds, from which nothing can be learned."""
    known = labelled.where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("double"))
    # A bounded table that the forest reads several times.
    known = materialize(known.orderBy(F.xxhash64("candidate", "before", "after", "path"), "label").limit(limit), "secrets")
    if known.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=17)
    return PipelineModel([vectors, forest.fit(vectors.transform(describe(known, dictionary)))])


def scan(docs: DataFrame, forest: PipelineModel | None, dictionary: list[str], id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of the documents with the forest's ``score`` (0 to 1) and whether it
    is judged a ``secret``. Without a forest every candidate is reported as a secret, with a
    NULL score. Repeated rows are each reported; an empty table gives no rows."""
    if forest is None:
        found = candidates(docs, id, text, path)
        return found.select(F.col("id").alias(id), "word", "candidate", "before", F.lit(None).cast("double").alias("score"), F.lit(True).alias("secret"))
    judged = forest.transform(describe(candidates(docs, id, text, path), dictionary))
    score = vector_to_array("probability")[1]
    return judged.select(F.col("id").alias(id), "word", "candidate", "before", score.alias("score"), (score >= 0.5).alias("secret"))
