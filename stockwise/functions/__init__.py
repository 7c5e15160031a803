"""Column expressions shared by the operators."""

from stockwise.functions.columns import (
    dollar_label,
    first_reason,
    is_active,
    money,
    sha256_hex,
    strict_date,
    wall_clock,
)

__all__ = ["dollar_label", "first_reason", "is_active", "money", "sha256_hex", "strict_date", "wall_clock"]
