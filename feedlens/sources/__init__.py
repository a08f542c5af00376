"""Input tables: declared schemas, schema-checked readers and parameterised SQL."""

from feedlens.sources.tables import (
    ARM_ASSIGNMENTS_SCHEMA,
    CAMPAIGNS_SCHEMA,
    EXPERIMENTS_SCHEMA,
    FEED_ACTIONS_SCHEMA,
    SchemaMismatch,
    read_arm_assignments,
    read_campaigns,
    read_experiments,
    read_feed_actions,
    read_table,
    table_path,
)
from feedlens.sources.sql import sql_query

__all__ = [
    "ARM_ASSIGNMENTS_SCHEMA",
    "CAMPAIGNS_SCHEMA",
    "EXPERIMENTS_SCHEMA",
    "FEED_ACTIONS_SCHEMA",
    "SchemaMismatch",
    "read_arm_assignments",
    "read_campaigns",
    "read_experiments",
    "read_feed_actions",
    "read_table",
    "sql_query",
    "table_path",
]
