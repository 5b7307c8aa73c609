"""Delimited text in and out: typed lines with any separator, and multi-line records with custom separators.

Files are read with Spark's text source (custom record separators keep
multi-line bodies whole) and split with native expressions; no quoting rules
apply, so every value reads back exactly as written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import shortest_text


def _split_pattern(sep: str) -> str:
    return re.escape(sep)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str, column: str = "value") -> DataFrame:
    """Split text lines into typed fields; adds ``problem`` (null when the line is valid)."""
    parts = F.split(F.col(column), _split_pattern(sep), -1)
    typed = []
    bad = F.lit(False)
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.StringType):
            val = raw
        else:
            val = raw.try_cast(field.dataType)
            bad = bad | (raw.isNotNull() & val.isNull())
        typed.append(val.alias(field.name))
    problem = (
        F.when(F.col(column).isNull(), "null line")
        .when(F.size(parts) != len(schema.fields), "field count")
        .when(bad, "bad value")
    )
    return lines.select(F.col(column).alias("line"), *typed, problem.alias("problem"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Read delimited lines into typed rows; malformed lines are dropped (see :func:`parse_delimited`)."""
    parsed = parse_delimited(spark.read.text(path), schema, sep)
    return parsed.filter(F.col("problem").isNull()).select(*schema.fieldNames())


def render_delimited(df: DataFrame, sep: str) -> DataFrame:
    """One text line per row; floating-point values in their shortest round-trip form."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            parts.append(shortest_text(field.name, "double"))
        elif isinstance(field.dataType, T.FloatType):
            parts.append(shortest_text(field.name, "float"))
        else:
            parts.append(F.col(field.name).cast("string"))
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str, line_sep: str = "\n") -> None:
    """Write rows as delimited text lines."""
    render_delimited(df, sep).write.mode("errorifexists").option("lineSep", line_sep).text(path)


def render_records(df: DataFrame, columns: Sequence[str], field_sep: str, record_sep: str) -> DataFrame:
    """Record text per row (fields joined by ``field_sep``, then ``record_sep``), plus ``refused``.

    A row is refused when a field is null or contains either separator, since
    it could not be read back.
    """
    refused = F.lit(False)
    for c in columns:
        refused = refused | F.col(c).isNull() | F.col(c).contains(field_sep) | F.col(c).contains(record_sep)
    record = F.concat(F.concat_ws(field_sep, *[F.col(c) for c in columns]), F.lit(record_sep))
    return df.select("*", record.alias("record"), refused.alias("refused"))


def write_records(rendered: DataFrame, path: str, record_sep: str, rejects_path: str | None = None) -> None:
    """Write accepted records back to back as text files; refused rows go to a rejects table."""
    ok = rendered.filter(~F.col("refused"))
    body = F.expr(f"substring(record, 1, length(record) - {len(record_sep)})")
    ok.select(body.alias("value")).write.mode("errorifexists").option("lineSep", record_sep).text(path)
    if rejects_path:
        rendered.filter("refused").drop("record", "refused").write.mode("errorifexists").parquet(rejects_path)


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str], field_sep: str, record_sep: str,
    mask: Sequence[bool] | None = None, free_field: str | None = None,
) -> DataFrame:
    """Read records written with ``record_sep`` after each one; ``mask`` selects columns in order.

    ``free_field`` names the one free-text field that may itself contain
    ``field_sep``: fields before it are taken from the left, fields after it
    from the right, and everything between is that field.
    """
    raw = spark.read.option("lineSep", record_sep).text(path).filter(F.col("value") != "")
    parts = F.split(F.col("value"), _split_pattern(field_sep), -1)
    n = len(columns)
    rows = raw.select(parts.alias("p"), F.size(parts).alias("k"))
    if free_field is None:
        rows = rows.filter(F.col("k") == n)
        values = {c: F.get(F.col("p"), i) for i, c in enumerate(columns)}
    else:
        rows = rows.filter(F.col("k") >= n)
        j = list(columns).index(free_field)
        after = n - j - 1
        values = {}
        for i, c in enumerate(columns):
            if i < j:
                values[c] = F.get(F.col("p"), i)
            elif i > j:
                values[c] = F.element_at(F.col("p"), -(n - i))
        values[free_field] = F.array_join(F.slice(F.col("p"), j + 1, F.col("k") - j - after), field_sep)
    chosen = [c for i, c in enumerate(columns) if mask is None or mask[i]]
    return rows.select(*[values[c].alias(c) for c in chosen])
