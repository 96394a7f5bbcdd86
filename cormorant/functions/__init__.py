"""Column expressions shared by operators and jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from cormorant.functions.columns import (
    flight_event_ts, iso_date, keyed_uniform, squash_spaces, strict_date,
    trim_upper, us_date,
)

__all__ = [
    "flight_event_ts", "iso_date", "keyed_uniform", "squash_spaces",
    "strict_date", "trim_upper", "us_date",
]
