"""String helpers for landed text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """The text without one trailing carriage return (files with CRLF line endings)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    """True for empty or whitespace-only text."""
    return _col(c).rlike(r"^\s*$")


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike("^[0-9]+$")


def digits_to_long(c: Column | str) -> Column:
    """The text as a BIGINT when it is digits only, else NULL (never raises)."""
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def strip_last_extension(c: Column | str) -> Column:
    """File name without its last extension: ``a.b.report`` gives ``a.b``."""
    return F.regexp_replace(_col(c), r"\.[^.]*$", "")


def leading_spaces(c: Column | str) -> Column:
    """Number of leading space characters (the indentation of a report name)."""
    c = _col(c)
    return F.length(c) - F.length(F.ltrim(c))
