"""Rows to JSON objects and back, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.mapping import quoted


def row_json(columns, *, keep_nulls: bool = False) -> Column:
    """JSON object text of the named columns of a row, keyed by column name; null fields are
    left out unless ``keep_nulls``."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(quoted(c)) for c in columns]), options)


def to_json_rows(df: DataFrame, *, keep_nulls: bool = False) -> DataFrame:
    """One ``value`` column: each row as a JSON object keyed by column name."""
    return df.select(row_json(df.columns, keep_nulls=keep_nulls).alias("value"))


def from_json_rows(df: DataFrame, column: str, schema: StructType | str) -> DataFrame:
    """Replace ``column`` (JSON text) by its fields; malformed text gives nulls."""
    parsed = F.from_json(F.col(quoted(column)), schema)
    others = [F.col(quoted(c)) for c in df.columns if c != column]
    return df.select(*others, parsed.alias("_parsed")).select(*others, "_parsed.*")
