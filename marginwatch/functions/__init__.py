"""Column expressions: exact money, rounding, flags, UTC dates and status ranks."""

from marginwatch.functions.columns import (
    MONEY,
    VALID_STATUSES,
    change_time,
    flag,
    is_invalid_status,
    micros_between,
    money,
    month_start,
    number_text,
    r2,
    round_to,
    safe_ratio,
    status_rank,
    utc_date,
    week_start,
)

__all__ = [
    "MONEY",
    "VALID_STATUSES",
    "change_time",
    "flag",
    "is_invalid_status",
    "micros_between",
    "money",
    "month_start",
    "number_text",
    "r2",
    "round_to",
    "safe_ratio",
    "status_rank",
    "utc_date",
    "week_start",
]
