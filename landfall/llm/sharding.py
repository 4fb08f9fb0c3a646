"""A random order of a whole corpus, written as shards, in two passes over files.

The first pass scatters records uniformly over buckets that fit in memory, by a seeded hash. The second
shuffles each bucket on its own and writes it. Buckets one after another are then a random order of all
records, as if they had been shuffled at once, and shards are consecutive stretches of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from landfall.llm.batches import stored
from landfall.session import fresh_dir

#: Text in a bucket; only a single longer text exceeds it by much.
BUCKET_BYTES = 64 << 20


def shuffle_into_shards(
    documents: DataFrame, path: str, *, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all records to the new folder ``path`` in random order, and return them as read back.

    ``shard`` runs from 0 to ``shards - 1`` and ``slot`` numbers the records of a shard from 0; own columns
    of these names are replaced. The numbers of records in two shards differ by one at most. Each shard is a
    folder of files, each in the order of its slots. Records are dealt by their place in the input and
    not by their values, so repeated rows and ids scatter like all others, and nulls need no care. The same
    seed gives the same order as long as the input is split over the same tasks.
    """
    plain = documents.drop("shard", "slot")
    # Places are written down first, so that a repeated task cannot deal the same records differently.
    placed = stored(
        plain.select(
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("place"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"),
            F.struct(*[F.col(f"`{c}`") for c in plain.columns]).alias("record"),
        ),
        "scattered",
        compression="zstd",
    )
    total, size = placed.agg(F.count("place"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = size // bucket_bytes + 1
    dealt = placed.withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
    # One number for each bucket, not for each record, reaches the driver and the tasks.
    counts = np.zeros(buckets + 1, dtype=np.int64)
    for row in dealt.groupBy("bucket").count().toLocalIterator():
        counts[row["bucket"] + 1] = row["count"]
    firsts = np.cumsum(counts)

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket["bucket"][0].as_py()
        order = np.argsort(bucket["place"].to_numpy())
        np.random.default_rng([seed, number]).shuffle(order)  # a Fisher-Yates shuffle
        at = firsts[number] + np.arange(len(order))
        shard = ((at + 1) * shards - 1) // total
        columns = [bucket["record"].take(pa.array(order)), pa.array(shard.astype(np.int32)), pa.array(at - shard * total // shards)]
        return pa.table(columns, ["record", "shard", "slot"])

    schema = StructType([placed.schema["record"]]).add("shard", IntegerType()).add("slot", LongType())
    # Each bucket is a partition of its own, so a task holds one of them at a time.
    scattered = dealt.select("bucket", "place", "record").repartitionById(buckets, "bucket")
    shuffled = scattered.groupBy("bucket").applyInArrow(shuffle, schema)
    ordered = shuffled.select("record.*", "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(ordered.schema).parquet(path).select(*[f"`{c}`" for c in ordered.columns])


def run_shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards, and tell where each of them stands."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    shards = shuffle_into_shards(documents, fresh_dir(spark, "shards"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
