"""Column expressions shared by the operators."""

from quantpanel.functions.columns import (
    finite_or_null, nan_to_null, parse_number, round_half_even, sector_key,
)

__all__ = ["finite_or_null", "nan_to_null", "parse_number", "round_half_even", "sector_key"]
