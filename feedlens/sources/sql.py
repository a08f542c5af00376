"""Run SQL text against tables bound by name through named parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, text: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``text`` with named parameters (``:name`` markers).

    Table names are bound with ``IDENTIFIER(:table)`` in the text, never spliced in, so a
    name is resolved by the catalog: an unknown table raises ``AnalysisException`` and a
    value that is not an identifier is rejected by the parser.
    """
    return spark.sql(text, args=dict(params or {}))
