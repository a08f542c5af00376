"""The daily metrics query as SQL text with the table and window as named parameters."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import params
from feedlens.sources import read_feed_actions, sql_query


def daily_metrics_sql() -> str:
    """The SQL text of the daily metrics query (Spark SQL)."""
    return resources.files("feedlens.plans").joinpath("daily_metrics.sql").read_text()


def run_daily_metrics_sql(spark: SparkSession, table: str, start, end) -> DataFrame:
    """Run the daily metrics SQL against the table registered under ``table``.

    ``start`` and ``end`` are dates or ISO date strings; a malformed date fails the cast
    and an unknown table fails name resolution, both as errors.
    """
    for value in (start, end):
        if not isinstance(value, (dt.date, str)):
            raise TypeError(f"window bounds must be dates or ISO date strings, got {value!r}")
    return sql_query(
        spark,
        daily_metrics_sql(),
        {"actions_table": table, "start_day": str(start), "end_day": str(end)},
    )


def sql_daily_metrics_job(spark: SparkSession, data_dir: str, view: str = "feed_actions") -> DataFrame:
    """Register the action log as a temporary view and run the SQL text against it."""
    read_feed_actions(spark, data_dir).createOrReplaceTempView(view)
    return run_daily_metrics_sql(spark, view, params.DAILY_START, params.DAILY_END)
