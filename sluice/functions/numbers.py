"""Strict numeric parsing: text that is not exactly a number gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = r"^-?[0-9]+\z"
_DEC = r"^-?[0-9]+(\.[0-9]+)?\z"


def strict_integer(c: Column, type_: str = "bigint") -> Column:
    """Decimal integer with an optional leading '-'; spaces, '+' or junk give null.

    Values that overflow ``type_`` give null as well.
    """
    return F.when(c.rlike(_INT), c.try_cast(type_))


def strict_decimal(c: Column) -> Column:
    """Decimal number such as '12', '-3' or '20.5', as a double; else null."""
    return F.when(c.rlike(_DEC), c.try_cast("double"))
