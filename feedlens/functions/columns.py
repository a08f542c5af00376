"""Scalar column expressions: normalisation, dates, ratios, rounding and hashing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

# Characters removed by "trimming white space": space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"

VALID_ACTIONS = ("like", "view")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space (not only blanks); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalized_action(c: str | Column = "action") -> Column:
    """Action trimmed of white space and lower-cased: ``' Like\\t'`` becomes ``'like'``."""
    return F.lower(trim_ws(c))


def event_day(c: str | Column = "time") -> Column:
    """Calendar date of a timestamp.

    For ``timestamp_ntz`` input this is the wall-clock date. For ``timestamp`` (with
    local time zone) input the date follows ``spark.sql.session.timeZone``.
    """
    return F.to_date(_col(c))


def event_hour(c: str | Column = "time") -> Column:
    """The wall-clock hour of a timestamp, as ``timestamp_ntz``.

    Built from the date and hour fields rather than with ``date_trunc`` (which returns a
    zoned timestamp), so no session time zone or daylight-saving gap can move it.
    """
    x = _col(c)
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.lit(0), F.lit(0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Floating-point quotient; NULL when the denominator is 0 or NULL (never inf/NaN)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: str | Column, digits: int = 3) -> Column:
    """Round to ``digits`` decimals with exact ties to even: 1/16 gives 0.062 at 3 digits.

    Scaling and ``rint`` match NumPy's ``round`` and DuckDB's ``round_even``; Spark's
    ``round`` would give 0.063.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def hash_to_long(*parts: str | Column) -> Column:
    """A 60-bit non-negative integer from the MD5 of the colon-joined parts.

    Unlike ``rand`` it depends only on the values, never on partitioning or task order,
    so draws made from it are repeatable on any cluster layout.
    """
    key = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def hash_of_values(*parts: str | Column) -> Column:
    """A 64-bit hash in which a NULL counts by its place (``xxhash64`` alone skips NULLs, so
    that (NULL, 1) and (1, NULL) would be equal)."""
    cols = [_col(p) for p in parts]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def hash_uniform(*parts: str | Column) -> Column:
    """A repeatable pseudo-random double in [0, 1) derived from :func:`hash_to_long`."""
    return hash_to_long(*parts).cast("double") / F.lit(float(16**15))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the keys of ``left`` are kept."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def group_dealt(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """``df.groupBy(*keys)`` for keys that few rows share.

    Spark would first group each input split in memory, where such keys save nothing and take
    gigabytes if the splits are large. Here the rows are dealt out by their keys before, so
    that a task holds only the groups of its own share.
    """
    return df.repartition(*keys).groupBy(*keys)
