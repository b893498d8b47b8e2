"""Column expressions used across the operators (all JVM built-ins)."""

from flowtriage.functions.columns import (
    binary_label,
    finite_or_null,
    format_one_decimal,
    is_non_finite,
    round_half_even,
    route,
    safe_ratio,
    seeded_hash,
)

__all__ = [
    "binary_label",
    "finite_or_null",
    "format_one_decimal",
    "is_non_finite",
    "round_half_even",
    "route",
    "safe_ratio",
    "seeded_hash",
]
