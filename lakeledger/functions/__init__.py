"""Scalar column functions used by the loads and reports."""

from lakeledger.functions.parse import (
    is_exactly,
    month_start,
    normalised,
    parse_date,
    parse_event_time,
    parse_money,
    parse_timestamp_utc,
    reads_true,
    to_int_id,
    utc_date,
)

__all__ = [
    "is_exactly",
    "month_start",
    "normalised",
    "parse_date",
    "parse_event_time",
    "parse_money",
    "parse_timestamp_utc",
    "reads_true",
    "to_int_id",
    "utc_date",
]
