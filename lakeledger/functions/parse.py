"""Column expressions that turn landed feed text into typed warehouse values.

Every function returns a JVM-side Column expression (no Python UDFs), so the
parsing stays inside whole-stage code generation and is pushed as close to
the scan as Catalyst allows. Values that do not parse become NULL; loads
that must fail instead conform their feeds with ``on_error="fail"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain signed decimal text: optional sign, digits, optional fraction.
# Exponents ("1e3") and grouping commas ("1,250.00") are rejected.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Text values that read as boolean true (compared trimmed and lower-cased).
TRUE_WORDS = ("true", "t", "yes", "y", "1")

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_id(c: Column | str) -> Column:
    """Integer id from trimmed decimal text; leading zeros allowed.

    Text that is not an integer, or does not fit 32 bits, becomes NULL.
    """
    return F.trim(_col(c)).try_cast("int")


def parse_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money from plain signed decimal text to ``decimal(precision, scale)``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date parsed strictly with a datetime pattern; anything else is NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_timestamp_utc(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp parsed strictly as UTC wall-clock text, whatever the session zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" UTC")), F.lit(fmt + " z"))


def parse_event_time(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Midnight UTC of a strictly parsed date, as a timestamp for watermarks
    (a watermark needs a timestamp column, not a date)."""
    return parse_timestamp_utc(c, fmt)


def reads_true(c: Column | str) -> Column:
    """Boolean reading of a flag: true, t, yes, y or 1 in any case, outer spaces
    ignored. Everything else, NULL included, reads false."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin(*TRUE_WORDS), F.lit(False))


def is_exactly(c: Column | str, text: str) -> Column:
    """True only when the value is exactly ``text`` (case and spaces matter)."""
    return F.coalesce(_col(c) == F.lit(text), F.lit(False))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def normalised(c: Column | str) -> Column:
    """Text trimmed of outer spaces and upper-cased, for code comparisons."""
    return F.upper(F.trim(_col(c)))
