"""Document quality from supervised subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vectors import mix, pieces, text_bytes, word_hashes

BUCKETS = 1 << 15
DIMENSIONS = 16
#: At most so many labelled documents are read to fit the model.
TRAINING_DOCUMENTS = 4000
CHARACTERS = (3, 4)
#: Averages are taken as if a text had so many more n-grams that say nothing, so that a few
#: words alone don't decide.
NEUTRAL = 50
BIAS_RATE = 0.02
REJECT_BELOW = 0.3
_PIECE_BYTES = 1 << 19  # n-grams take about a hundred times the memory of their text


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word, word pair and byte n-gram, with the row that holds each."""
    hashes, rows = word_hashes(data, offsets)
    of_word = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    found = [(hashes, of_word)]
    if len(hashes) > 1:
        together = of_word[1:] == of_word[:-1]
        # A word that follows itself is the same pair whatever the word.
        pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(1), mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
        found.append((pairs[together], of_word[1:][together]))
    of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    wide = data.astype(np.uint32)
    for n in CHARACTERS:
        if len(data) >= n:
            count = len(data) - n + 1
            code = np.full(count, n, np.uint32)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ wide[k : k + count]
            code = (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            whole = of_byte[:count] == of_byte[n - 1 :]
            found.append(((code >> np.uint32(17))[whole], of_byte[:count][whole]))
    buckets = np.concatenate([(b & np.array(BUCKETS - 1, b.dtype)).astype(np.int64) for b, _ in found])
    return buckets, np.concatenate([r for _, r in found])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, size=_PIECE_BYTES):
        buckets, rows = _grams(*text_bytes(piece.column("text")))
        cells, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        cuts = np.searchsorted(cells, np.arange(piece.num_rows + 1) * BUCKETS)
        spans = list(zip(cuts[:-1], cuts[1:]))
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("label"),
                pa.array([(cells[a:b] % BUCKETS).astype(np.uint16).tobytes() for a, b in spans], pa.binary()),
                pa.array([(counts[a:b] / (NEUTRAL + counts[a:b].sum())).astype(np.float32).tobytes() for a, b in spans], pa.binary()),
            ],
            ["label", "buckets", "weights"],
        )


@dataclass
class QualityModel:
    """Embeddings, one per bucket, and the weights and bias of a two-class softmax.

    The softmax of an average is linear in the averaged vectors, so scoring needs only each
    bucket's own contribution to the difference between the two classes.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def contributions(self) -> tuple[np.ndarray, float]:
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


def fit(rows: pd.DataFrame, epochs: int = 8, rate: float = 5.0, seed: int = 11) -> QualityModel:
    """Train by stochastic gradient descent, one document at a time, with a falling rate.

    ``rows`` has a ``label`` (0 or 1) and the bytes of ``buckets`` (uint16) and ``weights``
    (float32). Without rows, or with one class only, the bias still learns the class share.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    docs = [(int(y), np.frombuffer(b, np.uint16), np.frombuffer(w, np.float32)) for y, b, w in rows[["label", "buckets", "weights"]].itertuples(index=False)]
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for k in rng.permutation(len(docs)):
            label, buckets, weights = docs[k]
            step = rate * (1 - done / steps)
            mean = weights @ embeddings[buckets]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * BIAS_RATE * error
            embeddings[buckets] -= step * weights[:, None] * back
            done += 1
    return QualityModel(embeddings, output, bias)


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of the model that :func:`fit` makes of all ``batches`` together, as bytes."""
    parts = [batch.to_pandas() for batch in batches]
    rows = pd.concat(parts) if parts else pd.DataFrame({"label": [], "buckets": [], "weights": []})
    model = fit(rows.sort_values(["label", "buckets"]))
    yield pa.RecordBatch.from_pydict({name: [getattr(model, name).tobytes()] for name in ("embeddings", "output", "bias")})


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on at most ``limit`` labelled documents, drawn by a hash of their id.

    Labels other than 0 and 1, and labels without a document, are left out. The sample's
    features have a fixed greatest size each, so fitting takes the same memory at any scale.
    It is done in a task: only the finished model, of two megabytes, reaches the driver.
    """
    drawn = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").select("id", "label", "text")
    rows = rows.orderBy(F.xxhash64("id", "text"), "label").limit(limit)
    features = rows.select("label", "text").mapInArrow(_features, "label int, buckets binary, weights binary")
    found = features.coalesce(1).mapInArrow(_fitted, "embeddings binary, output binary, bias binary").first()
    embeddings, output, bias = (np.frombuffer(part, np.float32) for part in found)
    return QualityModel(embeddings.reshape(BUCKETS, DIMENSIONS), output.reshape(DIMENSIONS, 2), bias)


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that a document is of good quality, judged by its whole
    text alone. Null and empty texts get the model's base rate. A column that is already
    called ``into`` is replaced; all others are kept as they are."""
    weight, bias = model.contributions()
    weight = weight.astype(np.float32)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        scores = []
        for piece in pieces([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])], size=_PIECE_BYTES):
            buckets, rows = _grams(*text_bytes(piece.column("text")))
            counts = NEUTRAL + np.bincount(rows, minlength=piece.num_rows)
            scores.append(np.bincount(rows, weight[buckets], piece.num_rows) / counts + bias)
        logits = np.concatenate(scores) if scores else np.zeros(0)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return docs.withColumn(into, judge(F.col(text)))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A fifth of the ids, by CRC-32, is held out of the
    training rows to measure the model on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
