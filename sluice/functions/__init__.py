"""Column expressions: splitting, strict number parsing, event time, JSON."""

from sluice.functions.text import (
    is_blank, is_empty, java_split, split_tokens, strip_ws)
from sluice.functions.numbers import strict_decimal, strict_integer
