"""Column-level helpers built only from Spark's built-in expressions."""

from shelfwise.functions.columns import (
    clean_code,
    month_text,
    null_safe_differs,
    round_half_away,
    safe_ratio,
)

__all__ = [
    "clean_code",
    "month_text",
    "null_safe_differs",
    "round_half_away",
    "safe_ratio",
]
