"""Per-key selections that stay safe when one key holds a large share of the rows.

Spark windows send a whole key to one task. These operators use aggregates instead, whose partial
(map-side) step shrinks a hot key to one row per input partition before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.mapping import quoted


#: Rows that a task may hold at once, so that more rows make more tasks and not larger ones.
TASK_ROWS = 1 << 19


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session shuffles into, or more where they would be too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def dealt_by(df: DataFrame, *keys: str | Column, rows: int) -> DataFrame:
    """The at most ``rows`` rows with all of one key in one partition, which has a bounded share of them.

    Compressed files can put millions of rows into one task. An aggregate by these keys then holds one
    partition in memory, and needs no further exchange. Counting a stored table reads no column of it.
    """
    return df.repartition(partitions_for(df.sparkSession, rows), *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """One row per key: ``values`` of the row that is largest in ``order`` (compared left to right).

    ``order`` should make the choice total; remaining ties are broken by ``values`` themselves.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(quoted(v)) for v in values])
    best = df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(quoted(k)) for k in keys], *[F.col("_best")[v].alias(v) for v in values])


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be total), with a 1-based rank.

    A first pass keeps the top ``k`` of each (group, hash bucket) so a very large group is cut down
    across ``spread`` tasks; the second pass ranks the survivors, at most ``k * spread`` per group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in df.columns]), F.lit(spread))
    first = Window.partitionBy(*[F.col(quoted(g)) for g in groups], F.col("_bucket")).orderBy(*order)
    final = Window.partitionBy(*[F.col(quoted(g)) for g in groups]).orderBy(*order)
    cut = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    ranked = cut.drop("_bucket", "_r").withColumn(rank_col, F.row_number().over(final))
    return ranked.where(F.col(rank_col) <= k)


def previous_in_sequence(
    df: DataFrame, keys: Sequence[str], order_col: str, *, prev_col: str, chunk_width: int = 1 << 20
) -> DataFrame:
    """Add ``prev_col``: the largest ``order_col`` value of the same key below this row's value.

    ``order_col`` is an integer sequence number, unique per key. Rows are split into chunks of
    ``chunk_width`` consecutive sequence numbers, so a key with a very large share of the rows is
    spread over many tasks. Inside a chunk a window gives the previous row; the first row of a
    chunk takes the last value of the key's nearest earlier chunk, found from one small row per
    (key, chunk).
    """
    kcols = [F.col(quoted(k)) for k in keys]
    chunk = F.floor(F.col(quoted(order_col)) / F.lit(chunk_width)).cast("bigint")
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*kcols, F.col("_chunk")).orderBy(F.col(quoted(order_col)))
    rows = rows.withColumn("_lag", F.lag(F.col(quoted(order_col))).over(inner))
    tails = rows.groupBy(*kcols, F.col("_chunk")).agg(F.max(F.col(quoted(order_col))).alias("_tail"))
    by_chunk = Window.partitionBy(*kcols).orderBy(F.col("_chunk"))
    carry = tails.withColumn("_carry", F.lag("_tail").over(by_chunk)).drop("_tail")
    inside = rows.where(F.col("_lag").isNotNull()).withColumn(prev_col, F.col("_lag"))
    heads = (
        rows.where(F.col("_lag").isNull())
        .join(carry, [*keys, "_chunk"], "left")
        .withColumn(prev_col, F.col("_carry"))
        .drop("_carry")
    )
    return inside.unionByName(heads).drop("_chunk", "_lag")


def rank_in_sequence(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, *, rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its key in ``order``.

    ``chunk`` is an integer expression that never decreases along ``order`` (for example the hour
    of a timestamp that leads the order). A window ranks rows inside each (key, chunk); the rows of
    the key's earlier chunks are added from one count per (key, chunk). A key with very many rows
    is thus spread over as many tasks as it has chunks.
    """
    kcols = [F.col(quoted(k)) for k in keys]
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*kcols, F.col("_chunk")).orderBy(*order)
    ranked = rows.withColumn("_pos", F.row_number().over(inner))
    counts = rows.groupBy(*kcols, F.col("_chunk")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*kcols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = ranked.join(offsets, [*keys, "_chunk"]).withColumn(rank_col, (F.col("_pos") + F.col("_before")).cast("int"))
    return out.drop("_chunk", "_pos", "_before")
