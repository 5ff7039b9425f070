"""Column-level helpers shared by the operators."""

from navlens.functions.columns import (
    growth_rate,
    lenient_double,
    parse_nav,
    ratio,
    round_half_up,
    strip_ws,
    years_before,
)

__all__ = [
    "growth_rate",
    "lenient_double",
    "parse_nav",
    "ratio",
    "round_half_up",
    "strip_ws",
    "years_before",
]
