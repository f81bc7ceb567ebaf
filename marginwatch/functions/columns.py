"""Column helpers shared by every job.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.

Money arrives as double. To make sums independent of partitioning and rounding
independent of binary noise, every amount is taken to six decimal places as an
exact ``DECIMAL(18,6)`` before any arithmetic, and results are rounded half away
from zero (Spark's ``round`` on decimals) before they are turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 6)

# Order statuses the shop considers valid, compared exactly (case and spaces matter).
VALID_STATUSES = ["Complete", "Cancelled", "Returned", "Processing", "Shipped"]

# Life-cycle rank of a status when two versions of a row change at the same instant:
# Processing < Shipped < Complete < Returned < Cancelled < anything else or NULL.
STATUS_RANKS = [("Processing", 1), ("Shipped", 2), ("Complete", 3), ("Returned", 4), ("Cancelled", 5)]
OTHER_STATUS_RANK = 6

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """An amount as an exact decimal with six places (half away from zero)."""
    return col(c).cast(MONEY)


def round_to(c: str | Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return it as double."""
    return F.round(col(c), places).cast("double")


def r2(c: str | Column) -> Column:
    return round_to(c, 2)


def flag(predicate: Column) -> Column:
    """A predicate whose unknown (NULL) result counts as false."""
    return F.coalesce(predicate, F.lit(False))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works on ``TIMESTAMP`` columns; days are counted from the epoch in
    microseconds, so the session zone never enters the calculation.
    """
    micros = F.unix_micros(col(c))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(date_col: str | Column) -> Column:
    return F.trunc(col(date_col), "month")


def week_start(date_col: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(date_col)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def number_text(c: str | Column) -> Column:
    """A number rounded to six places, written without trailing zeros or point.

    ``10.500000`` becomes ``10.5`` and ``100.000000`` becomes ``100``.
    """
    text = money(c).cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def status_rank(c: str | Column) -> Column:
    expr = None
    for status, rank in STATUS_RANKS:
        cond = col(c) == F.lit(status)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(OTHER_STATUS_RANK))


def change_time(*cols: str) -> Column:
    """Latest non-NULL stage time of a row; NULL when every stage time is NULL."""
    return F.greatest(*[col(c) for c in cols])


def is_invalid_status(c: str | Column) -> Column:
    """True for a non-NULL status outside the valid five; NULL status is not invalid."""
    return flag(~col(c).isin(VALID_STATUSES))
