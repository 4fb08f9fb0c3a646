"""Counting, de-duplication, limits, previews and reconciliation of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.mapping import quoted


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n: bigint``; 0 for an empty input. Partial counts are combined after one exchange."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, projected to ``names`` first. Nulls compare equal."""
    if names:
        df = df.select(*[F.col(quoted(n)) for n in names])
    return df.distinct()


def take(df: DataFrame, n: int, *, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows. Repeatable only when ``order_by`` is a total order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def clip_text(c: Column, width: int) -> Column:
    """A value longer than ``width`` characters becomes its first ``width - 3`` plus ``...``."""
    text = c.cast("string")
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


def preview(
    df: DataFrame, n: int = 20, *, width: int = 20, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Leading rows as text, each cell clipped to ``width`` characters; nulls stay null."""
    rows = take(df, n, order_by=order_by)
    return rows.select(*[clip_text(F.col(quoted(c)), width).alias(c) for c in df.columns])


def _comparable(df: DataFrame) -> DataFrame:
    """Maps cannot be compared by set operators; compare them as sorted entry lists instead."""
    cols = []
    for f in df.schema.fields:
        c = F.col(quoted(f.name))
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def reconcile(actual: DataFrame, expected: DataFrame, *, as_sets: bool = False) -> DataFrame:
    """Rows found on one side only, matched by column name, with ``side`` set to ``missing``
    (only expected has it) or ``unexpected`` (only actual has it).

    Comparison is a multiset difference (``as_sets`` compares distinct rows). Nulls compare equal.
    An empty result means the two sides hold the same rows.
    """
    a = _comparable(actual)
    e = _comparable(expected.select(*[F.col(quoted(c)) for c in actual.columns]))
    if as_sets:
        only_e, only_a = e.subtract(a), a.subtract(e)
    else:
        only_e, only_a = e.exceptAll(a), a.exceptAll(e)
    return only_e.withColumn("side", F.lit("missing")).unionByName(only_a.withColumn("side", F.lit("unexpected")))
