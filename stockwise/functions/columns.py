"""Scalar column expressions: all built-in Spark functions, so they stay
inside whole-stage code generation and never call into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.schemas import ACTIVE_STATUS, MONEY


def is_active(status: str | Column = "status") -> Column:
    """True when a batch status is exactly ``active`` (case and spaces count).

    NULL status gives false, never NULL, so the result can be counted.
    """
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == F.lit(ACTIVE_STATUS), F.lit(False))


def strict_date(text: str | Column) -> Column:
    """Parse text that is exactly a calendar date ``YYYY-MM-DD``.

    Anything else (empty text, a time suffix, another layout, an impossible
    day such as 2025-02-30) gives NULL instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL.

    A condition that is NULL (for example a bound on a NULL number) does
    not hold, so NULL values pass numeric bounds.
    """
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in rules])


def sha256_hex(text: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string."""
    col = F.col(text) if isinstance(text, str) else text
    return F.sha2(col, 256)


def wall_clock(now: dt.datetime) -> Column:
    """``now`` as a timestamp without time zone, exactly as its clock reads.

    A Python datetime literal would pass through the time zones of Python and
    of the session; text does not.
    """
    return F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def money(value: Column) -> Column:
    """Cast to the stored money type."""
    return value.cast(MONEY)


def dollar_label(value: str | Column) -> Column:
    """``$`` plus the amount with comma thousands separators and one or two
    decimals, no padding: 1234.50 -> ``$1,234.5``, 0 -> ``$0.0``,
    -5 -> ``$-5.0``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("$"), F.call_function("format_number", col, F.lit("#,##0.0#")))
