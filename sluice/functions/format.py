"""Rendering numbers as text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _shortest(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def shortest_decimal(c: Column) -> Column:
    """A double as its shortest round-trip decimal text (e.g. '3.0', '35.80018327300259').

    The JVM's double-to-text cast on Java 17 is not always the shortest form,
    so this small helper runs vectorised in Python; use it on output rows only.
    """
    return _shortest(c)
