"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedlens.llm.vectors import pieces

PROFILE = 300  # n-grams in a profile
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case form if it is a letter, else 0."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0])
    return table


def letter_grams(text: str) -> np.ndarray:
    """The runs of 1 to 3 letters of a text, as integers of 21 bits a letter. Whatever lies
    between words is one mark, so a run also tells how words begin and end."""
    points = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    letters = points > 0
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    keep[0] = True
    points = points[keep]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.concatenate([points[points > 0], (pairs | 1 << 62)[pairs > 0], triples[points[1:-1] > 0]])


def _ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equals in the order of their codes."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.lexsort((found, -counts))[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        codes = pc.dictionary_encode(piece.column("lang"))
        texts = piece.column("text").to_pylist()
        for k, lang in enumerate(codes.dictionary.to_pylist()):
            rows = np.flatnonzero(codes.indices.to_numpy() == k)
            grams, counts = np.unique(np.concatenate([letter_grams(texts[r]) for r in rows]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """Each language's most frequent letter n-grams with their ``rank`` from 0, counted over
    all documents that name a language and have a text."""
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")


def identify(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each document.

    A document's own most frequent n-grams are compared with every profile: each adds how
    far its two ranks lie apart, or the profile's size if the profile lacks it. The least
    mean distance wins, equal ones by name. The score is 1 for a document in the order of
    the profile and 0 for one that shares nothing with it. Texts that are null or have no
    letter get ``und`` and 0, and so do all texts if no profile was learned.

    ``known`` is one profile per language: its size depends on the number of languages, not
    on that of documents.
    """
    table = known.toPandas()
    names = sorted(table["lang"].unique())
    grams = np.unique(table["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        own = table[table["lang"] == name]
        ranks[np.searchsorted(grams, own["gram"]), k] = own["rank"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            found, scores = [], []
            for value in piece.column(text).to_pylist():
                own = _ranked(letter_grams(value or ""))
                if not len(own) or not names:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(grams, own)
                at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
                theirs = ranks[at]
                apart = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).mean(axis=0)
                best = int(apart.argmin())
                found.append(names[best])
                scores.append(1 - apart[best] / PROFILE)
            kept = [piece.column(c) for c in piece.schema.names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(scores, pa.float64())], [*piece.schema.names, "lang_pred", "score"])

    rest = docs.drop("lang_pred", "score")
    schema = StructType([*rest.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rest.mapInArrow(predict, schema)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the ids, by CRC-32, is held out
    of the profiles to measure them on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), known).select("doc_id", "held_out", "lang_pred", "score")
