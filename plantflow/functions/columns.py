"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def is_finite(c: Column) -> Column:
    """True for a value that is not null, not NaN and not infinite."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def _floor_micros(c: Column, step: int) -> Column:
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def truncate_time(df: DataFrame, name: str, grain: str = "day") -> Column:
    """Start of the UTC day or hour of column ``name``, whatever the session time zone.

    A zoned ``TIMESTAMP`` is floored on its epoch microseconds, so the result
    does not depend on ``spark.sql.session.timeZone``. A ``TIMESTAMP_NTZ``
    carries no zone and is truncated on its wall-clock value; a ``DATE`` is
    already a day.
    """
    if grain not in ("day", "hour"):
        raise ValueError(f"grain must be 'day' or 'hour', not {grain!r}")
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return _floor_micros(c, MICROS_PER_DAY if grain == "day" else MICROS_PER_HOUR)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_trunc(grain, c)
    if isinstance(dtype, T.DateType) and grain == "day":
        return c
    raise TypeError(f"column {name} has type {dtype.simpleString()}, not a timestamp")


def utc_date(c: Column) -> Column:
    """UTC calendar day of a zoned timestamp, as a DATE."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_of_day(c: Column) -> Column:
    """UTC hour of day (0 to 23) of a zoned timestamp."""
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def normalised_label(c: Column) -> Column:
    """A class label trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
