"""Decoding of delimited and JSON records into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import strict_decimal, strict_integer
from sluice.functions.text import java_split, strip_ws

_NUMERIC = {"bigint", "int", "long", "integer", "smallint"}


def parse_delimited(df: DataFrame, col: str, sep: str, fields: Sequence[tuple[str, str]],
                    trim: bool = False, on_error: str = "drop",
                    valid: str = "_valid", keep_fields: bool = False) -> DataFrame:
    """Split ``col`` by position into typed fields.

    ``fields`` lists ``(name, type)`` in position order; types are ``string``,
    an integer type (strict decimal integer) or ``double`` (strict decimal).
    Extra fields are ignored. A row with too few fields or a bad number is
    invalid; ``on_error`` is ``"drop"`` (remove it), ``"flag"`` (keep it with
    ``valid`` false, for a quarantine) or ``"fail"`` (raise an error when any
    such row is evaluated).
    """
    parts = java_split(F.col(col), sep)
    df = df.withColumn("_parts", parts)
    checks = [F.size("_parts") >= F.lit(len(fields))]
    typed = {}
    for i, (name, type_) in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        if trim:
            raw = strip_ws(raw)
        if type_ in _NUMERIC:
            v = strict_integer(raw, type_)
            checks.append(v.isNotNull())
        elif type_ == "double":
            v = strict_decimal(raw)
            checks.append(v.isNotNull())
        else:
            v = raw
        typed[name] = v
    ok = F.lit(True)
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    df = df.withColumn(valid, ok)
    if on_error == "fail":
        df = df.withColumn(valid, F.when(F.col(valid), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed record: "), F.coalesce(F.col(col), F.lit("null"))))))
    out = df.withColumns(typed)
    if not keep_fields:
        out = out.drop("_parts")
    if on_error in ("drop", "fail"):
        # Filtering on the check keeps it from being pruned in "fail" mode.
        out = out.filter(F.col(valid)).drop(valid)
    return out


def _json_kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def has_json_fields(v: Column, fields: Sequence[tuple]) -> Column:
    """Whether a variant is an object with every field of ``parse_json_strict``'s list."""
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    for name, kind, nullable, *_ in fields:
        k = _json_kind(v, f"$.{name}")
        if kind == "integer":
            good = k == "BIGINT"
        elif kind == "number":
            good = (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")
        else:
            good = k == "STRING"
        if nullable:
            good = good | (k == "VOID")
        ok = ok & F.coalesce(good, F.lit(False))
    return ok


def parse_json_strict(df: DataFrame, col: str, fields: Sequence[tuple],
                      on_error: str = "flag", valid: str = "_valid") -> DataFrame:
    """Decode JSON objects into typed columns, requiring every named field.

    ``fields`` lists ``(name, kind, nullable[, spark_type])`` with kind
    ``integer``, ``number`` or ``string``. A record is valid when it is a JSON object
    holding each field with a value of that kind (or JSON null where
    nullable); other fields are ignored. ``on_error`` is ``"flag"``,
    ``"drop"`` or ``"fail"`` as in ``parse_delimited``.
    """
    df = df.withColumn("_v", F.try_parse_json(F.col(col)))
    types = {"integer": "bigint", "number": "double", "string": "string"}
    typed = {name: F.try_variant_get(F.col("_v"), f"$.{name}", cast[0] if cast else types[kind])
             for name, kind, _, *cast in fields}
    df = df.withColumn(valid, has_json_fields(F.col("_v"), fields))
    if on_error == "fail":
        df = df.withColumn(valid, F.when(F.col(valid), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid JSON record: "), F.coalesce(F.col(col), F.lit("null"))))))
    out = df.withColumns(typed).drop("_v")
    if on_error in ("drop", "fail"):
        out = out.filter(F.col(valid)).drop(valid)
    return out


def json_envelope(df: DataFrame, key: str = "msg_key", value: str = "value",
                  topic: str = "topic", partition: str = "partition",
                  offset: str = "offset") -> DataFrame:
    """Wrap log records as ``key``, ``value`` and ``metadata{topic, partition, offset}``."""
    return df.select(
        F.col(key).alias("key"), F.col(value).alias("value"),
        F.struct(F.col(topic).alias("topic"), F.col(partition).cast("int").alias("partition"),
                 F.col(offset).cast("bigint").alias("offset")).alias("metadata"))


def as_table(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Expose a DataFrame to SQL under ``name``, optionally renaming by position."""
    if columns:
        df = df.toDF(*columns)
    df.createOrReplaceTempView(name)
    return df


def with_processing_time(df: DataFrame, name: str = "insert_time") -> DataFrame:
    """Add the wall-clock time (one value per query or micro-batch)."""
    return df.withColumn(name, F.current_timestamp())
