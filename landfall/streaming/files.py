"""A generic incremental job over a folder that files land in.

Only files that no earlier run has seen are processed: the checkpoint at
``state_dir/<job>/<ctx>`` records them. A rerun with no new file writes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_incremental(
    spark: SparkSession,
    job: str,
    ctx: str,
    source: str,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    state_dir: str,
    *,
    fmt: str = "parquet",
    source_format: str = "parquet",
    source_options: dict | None = None,
) -> None:
    """Process the new files under ``source`` with ``transform`` (row-wise: no aggregation or
    join across files) and append the result to ``target``; returns when no file is left."""
    reader = spark.readStream.schema(schema).format(source_format)
    for k, v in (source_options or {}).items():
        reader = reader.option(k, v)
    rows = transform(reader.load(source))
    query = (
        rows.writeStream.format(fmt)
        .option("path", target)
        .option("checkpointLocation", os.path.join(state_dir, job, ctx))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
