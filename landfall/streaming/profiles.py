"""The member-profile table state kept current from the streamed put log.

Two streaming queries share the put folder: one keeps, per (table_name, Id), the valid put with
the largest ``put_id`` in Spark's state store (a ``max`` aggregate in update mode, so a repeated
put changes nothing) and upserts changed keys into a change log; the other appends invalid puts
to a quarantine, however late they are; its reader drops copies that share a ``put_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.items import is_valid_item, item_key, parse_item
from landfall.streaming.changelog import current_rows, epoch_writer, file_stream

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("Id", T.StringType()),
        T.StructField("put_id", T.LongType()),
        T.StructField("put_at", T.TimestampNTZType()),
        T.StructField("item", T.StringType()),
    ]
)


def start_profile_snapshot(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    output: str,
    quarantine: str,
    *,
    files_per_batch: int | None = None,
) -> None:
    puts = file_stream(spark, source, schema, files_per_batch)
    parsed = puts.withColumn("_p", parse_item(F.col("item")))
    valid = parsed.where(is_valid_item(F.col("_p"))).withColumn("Id", item_key(F.col("_p")))
    state = valid.groupBy("table_name", "Id").agg(F.max(F.struct("put_id", "put_at", "item")).alias("w"))
    snapshot = state.select("table_name", "Id", "w.put_id", "w.put_at", "w.item")
    invalid = parsed.where(~is_valid_item(F.col("_p"))).drop("_p")
    queries = [
        snapshot.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(output))
        .option("checkpointLocation", f"{checkpoint}/snapshot")
        .trigger(availableNow=True)
        .start(),
        invalid.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()


def profile_snapshot_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["table_name", "Id"], SNAPSHOT_SCHEMA)


def quarantined_puts(spark: SparkSession, quarantine: str) -> DataFrame:
    """The invalid puts seen so far, one row for each ``put_id``."""
    return spark.read.parquet(quarantine).dropDuplicates(["put_id"])
