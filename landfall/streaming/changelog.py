"""Keyed upserts for streaming jobs, kept as a change log.

Each micro-batch writes its changed rows under ``epoch=<batch id>``, replacing that folder if
the batch is replayed after a failure, so the write is idempotent. The current table is, per key,
the row of the latest epoch. Only changed keys are written per batch; readers pay for the merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.keyed import latest_per_key


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files as they land in a folder; a batch takes all new ones unless it is given a limit."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def epoch_writer(path: str):
    """A ``foreachBatch`` function that writes each batch under ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The table as of the latest batch: per key, the row from the highest epoch."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    log = spark.read.schema(full).option("basePath", path).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys and c != "epoch"]
    return latest_per_key(log, list(keys), [F.col("epoch")], values).select(*schema.fieldNames())
