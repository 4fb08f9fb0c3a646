"""Hourly store visits maintained from a stream of gate counts.

Counts land as files. Each micro-batch finds, for the gate-hours it touches, the counted row among
its own rows under the cleaning rules (a ``min`` over latest arrival, larger count, smaller file) and
writes it under ``epoch=<batch id>``, which a replay overwrites. The same ``min`` over all batches
gives the counted row of each gate-hour, so the order of arrival does not matter and no row is too
late. Both steps are aggregates over rows dealt out first, by gate and day and then by store and hour, so
a busy store is spread as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import store_key
from landfall.functions.visits import epoch_micros, visit_day, visit_hour
from landfall.operators.keyed import dealt_by
from landfall.streaming.changelog import epoch_writer, file_stream

GATE_HOUR = ["store", "gate_id", "visit_date", "hour"]
HOUR_KEY = ["store", "visit_date", "hour"]


def usable_counts(rows: DataFrame, *, late_after_hours: int = 48) -> DataFrame:
    """Streamed gate counts that the cleaning rules keep, with ``store``, ``day`` and ``hour``
    parsed, the winner ordering fields, and ``late``: whether the row arrived more than
    ``late_after_hours`` after the end of its hour. Raw columns are kept."""
    parsed = rows.select(
        "*",
        store_key(F.col("store_code")).alias("store"),
        visit_day(F.col("visit_date")).alias("day"),
        visit_hour(F.col("visit_hour")).alias("hour"),
    ).where(F.col("day").isNotNull() & F.col("hour").isNotNull() & (F.col("visit_count") >= 0))
    hour_end = F.timestamp_add("HOUR", F.col("hour") + 1, F.col("day").cast("timestamp_ntz"))
    deadline = F.timestamp_add("HOUR", F.lit(late_after_hours), hour_end)
    return parsed.select(
        "*",
        (-epoch_micros(F.col("received_at"))).alias("o_received"),
        (-F.col("visit_count")).alias("o_count"),
        (F.col("received_at") > deadline).alias("late"),
    )


def _winners(batch: DataFrame) -> DataFrame:
    """The counted row of each gate-hour among the rows of one batch."""
    usable = dealt_by(usable_counts(batch), "gate_id", "day", rows=batch.count())
    return usable.groupBy("store", "gate_id", F.col("day").alias("visit_date"), "hour").agg(
        F.min(F.struct("o_received", "o_count", "source_file", "late")).alias("w")
    )


def start_hourly_visits(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    output: str,
    *,
    late_output: str | None = None,
    files_per_batch: int | None = None,
):
    """Start the streaming job over the files in ``source`` and run it until no file is left
    (``availableNow``), then return. Rerunning resumes from ``checkpoint``. With ``late_output``,
    raw rows that arrived more than 48 hours after their hour are also written there."""
    rows = file_stream(spark, source, schema, files_per_batch)
    write = epoch_writer(output)
    queries = [
        rows.writeStream.foreachBatch(lambda batch, epoch: write(_winners(batch), epoch))
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .trigger(availableNow=True)
        .start()
    ]
    if late_output:
        late = usable_counts(rows).where(F.col("late")).select(*schema.fieldNames())
        queries.append(
            late.writeStream.format("parquet")
            .option("path", late_output)
            .option("checkpointLocation", f"{checkpoint}/late")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()


WINNER_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("gate_id", T.LongType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField(
            "w",
            T.StructType(
                [
                    T.StructField("o_received", T.LongType()),
                    T.StructField("o_count", T.LongType()),
                    T.StructField("source_file", T.StringType()),
                    T.StructField("late", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("epoch", T.LongType()),
    ]
)


def current_hours(spark: SparkSession, output: str) -> DataFrame:
    """Per store-hour: visits, gates, on-time and late visits of the latest counted rows."""
    log = spark.read.schema(WINNER_SCHEMA).option("basePath", output).parquet(output)
    latest = dealt_by(log, *HOUR_KEY, rows=log.count()).groupBy(*GATE_HOUR).agg(F.min("w").alias("w"))
    count = -F.col("w.o_count")
    late = F.col("w.late")
    return latest.groupBy(*HOUR_KEY).agg(
        F.sum(count).alias("visits"),
        F.count(F.lit(1)).alias("gates"),
        F.sum(F.when(~late, count).otherwise(F.lit(0))).alias("on_time_visits"),
        F.sum(F.when(late, count).otherwise(F.lit(0))).alias("late_visits"),
        F.max(-F.col("w.o_received")).alias("newest"),
    )


def hourly_visits_table(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly visits per store: ``store, visit_date, hour, visits, gates``."""
    return current_hours(spark, output).select(*HOUR_KEY, "visits", "gates")


def late_visits_table(spark: SparkSession, output: str, *, ended: bool = False) -> DataFrame:
    """Current split of each store-hour: ``store, visit_date, hour, on_time_visits, late_visits``.

    An hour appears once its allowance of 48 hours has passed, judged by the newest arrival so far, or
    when the stream has ``ended``. Later resends still revise both totals.
    """
    hours = current_hours(spark, output)
    if not ended:
        newest = hours.agg(F.max("newest")).first()[0]
        closes = F.timestamp_add("HOUR", F.col("hour") + 1 + 48, F.col("visit_date").cast("timestamp_ntz"))
        hours = hours.where(epoch_micros(closes) <= F.lit(newest))
    return hours.select(*HOUR_KEY, "on_time_visits", "late_visits")
