"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, near_duplicates, packing, quality, repeated_lines
from feedlens.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, doesn't reject."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, into="_quality").where(F.col("_quality") >= quality.REJECT_BELOW).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left blank go."""
    cut = repeated_lines.drop_repeated_lines(docs).where("lines_removed = 0 OR text RLIKE '[^\\\\s]'")
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2,048; ``TOKENIZER_DIR`` names the tokenizer's folder."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", good_quality),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the document table. Each result is written to the shared folder
    and read again, so a lost executor costs no earlier stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_pipeline/{name}")
    return docs
