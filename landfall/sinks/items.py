"""Keyed snapshots of a key-value table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.keyed import latest_per_key
from landfall.sinks.folders import FolderSet


def upsert_items(
    puts: DataFrame,
    path: str,
    *,
    keys: Sequence[str] = ("table_name", "Id"),
    order_by: str = "put_id",
    buckets: int = 16,
) -> DataFrame:
    """Apply puts to the snapshot below ``path``, which the first call creates; return the new snapshot.

    Per key, the put largest in ``order_by`` replaces the whole item; a key keeps its row unless a
    put is newer. ``puts`` carries ``keys``, ``order_by`` and the item columns. A null key raises an error.

    A key always belongs to the same one of ``buckets`` folders, and only those with puts are read and
    written again. Choose their number when the snapshot is created, so that one bucket is a few files; another
    number later raises ``ValueError``. Readers see the old snapshot until all buckets are written. One
    job at a time may apply puts.
    """
    spark, names = puts.sparkSession, puts.columns
    held = FolderSet(spark, path)
    now = {label: folders[0] for label, folders in held.labels().items()}
    if any(label.rpartition("/")[2] != str(buckets) for label in now):
        raise ValueError(f"snapshot {path} was created with another number of buckets")
    present = {
        k: F.coalesce(k, F.raise_error(F.lit(f"put with a null {k}")).cast(puts.schema[k].dataType)) for k in keys
    }
    values = [c for c in names if c not in keys]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    # One row for each key is left of a batch, however many puts it has.
    folder = held.new_folder()
    winners = latest_per_key(puts.withColumns(present), keys, [F.col(order_by)], values).select(*names, bucket)
    winners.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/puts")
    batch = spark.read.schema(winners.schema).parquet(f"{folder}/puts")
    touched = [row.bucket for row in batch.select("bucket").distinct().collect()]
    old = [now[f"{b}/{buckets}"] for b in touched if f"{b}/{buckets}" in now]
    if old:
        both = held.read(puts.schema, old).select("*", bucket).unionByName(batch)
        merged = latest_per_key(both, ["bucket", *keys], [F.col(order_by)], values).select(*names, "bucket")
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/merged")
    written = f"{folder}/merged" if old else f"{folder}/puts"
    if touched:
        held.replace({f"{written}/bucket={b}": f"{b}/{buckets}" for b in touched}, old)
    return read_snapshot(spark, path, puts.schema)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The snapshot as the last finished upsert left it."""
    return FolderSet(spark, path).read(schema)
