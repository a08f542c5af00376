"""Column expressions shared by the operators. All run inside the JVM."""

from feedlens.functions.columns import (
    WHITESPACE,
    event_day,
    event_hour,
    hash_to_long,
    hash_uniform,
    normalized_action,
    ratio,
    round_half_even,
    trim_ws,
)
from feedlens.functions.stats import normal_quantile, normal_upper_tail, student_t_two_sided_p

__all__ = [
    "WHITESPACE",
    "event_day",
    "event_hour",
    "hash_to_long",
    "hash_uniform",
    "normal_quantile",
    "normal_upper_tail",
    "normalized_action",
    "ratio",
    "round_half_even",
    "student_t_two_sided_p",
    "trim_ws",
]
