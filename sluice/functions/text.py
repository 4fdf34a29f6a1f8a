"""String splitting and blank tests with exact, documented edge rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (space, tab, CR, LF, NBSP, ideographic space, ...).
_WS = r"(?U)\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: Column | str) -> Column:
    """True for null or zero-length text; white space counts as content."""
    c = _col(c)
    return c.isNull() | (F.length(c) == 0)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text (Unicode white space)."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space (tabs and carriage returns too) at both ends.

    ``F.trim`` only removes the space character.
    """
    return F.regexp_replace(_col(c), r"^(?U)\s+|(?U)\s+$", "")


def java_split(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Empty fields inside are kept; text made only of separators gives an empty
    array, and the empty string gives one empty field. So ',a,,b,,' gives
    ['', 'a', '', 'b'], ',,' gives [] and '' gives [''].
    """
    c = _col(c)
    q = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(F.length(c) == 0, F.array(F.lit("")))
            .when(F.length(stripped) == 0, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def split_tokens(c: Column | str) -> Column:
    """Tokens of a line split on the single space character, as java_split."""
    return java_split(c, " ")
