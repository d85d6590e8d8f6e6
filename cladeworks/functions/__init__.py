"""Column expressions shared by the operators. All are built-in Spark expressions."""

from cladeworks.functions.text import (
    digits_to_long,
    drop_trailing_cr,
    is_blank,
    is_digits,
    leading_spaces,
    strip_last_extension,
)

__all__ = [
    "digits_to_long",
    "drop_trailing_cr",
    "is_blank",
    "is_digits",
    "leading_spaces",
    "strip_last_extension",
]
