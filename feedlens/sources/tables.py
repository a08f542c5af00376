"""Declared schemas of the input tables and readers that enforce them.

Every reader takes the folder that holds the tables (one Parquet dataset per table,
``<folder>/<table>.parquet``) or a full path, checks the files' schema against the
declared one and fails on a mismatch instead of silently reading NULLs. Reads are
lazy: filters and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The files of a table do not carry the declared columns and types."""


FEED_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
    ]
)

ARM_ASSIGNMENTS_SCHEMA = T.StructType(
    [
        T.StructField("assignment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("arms", T.ArrayType(T.IntegerType())),
        T.StructField("control_arm", T.IntegerType()),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("replicates", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("pre_start", T.DateType()),
        T.StructField("pre_end", T.DateType()),
        T.StructField("post_end", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)


def table_path(location: str, name: str) -> str:
    """``location`` may be a folder of tables or the full path of one table."""
    if location.rstrip("/").endswith(".parquet"):
        return location
    return os.path.join(location, f"{name}.parquet")


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, location: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one Parquet table; with ``schema``, fail unless the files carry it."""
    path = table_path(location, name)
    if schema is None:
        return spark.read.parquet(path)
    # The footer schema is read once; the scan itself then uses the declared schema,
    # so no further inference runs and extra columns in the files are ignored.
    _check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_feed_actions(spark: SparkSession, location: str) -> DataFrame:
    """The raw feed action log, one delivered record per row."""
    return read_table(spark, location, "feed_actions", FEED_ACTIONS_SCHEMA)


def read_arm_assignments(spark: SparkSession, location: str) -> DataFrame:
    """The raw arm assignment log, one logged record per row."""
    return read_table(spark, location, "arm_assignments", ARM_ASSIGNMENTS_SCHEMA)


def read_experiments(spark: SparkSession, location: str) -> DataFrame:
    """Experiment definitions: arms, window and A/A resampling parameters."""
    return read_table(spark, location, "experiments", EXPERIMENTS_SCHEMA)


def read_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Campaign definitions: campaign days and model pre and post periods."""
    return read_table(spark, location, "campaigns", CAMPAIGNS_SCHEMA)
