"""Member exports parsed as they land.

Objects arrive as files of landed-object rows. Each record of a ``user/*.csv`` object becomes a
row of the target; the file sink and its checkpoint make every object count exactly once, also
when the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.landing import USER_PREFIX, align_columns, split_records, under_prefix
from landfall.streaming.changelog import file_stream

USER_STREAM_COLUMNS = ["id", "name", "address", "phone"]


def start_landing_users(
    spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str, *, files_per_batch: int | None = None
) -> None:
    objects = file_stream(spark, source, schema, files_per_batch)
    users = under_prefix(objects, USER_PREFIX, (".csv",))
    rows = align_columns(split_records(users), USER_STREAM_COLUMNS, ("object_id", "object_key"))
    q = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def landed_user_rows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
