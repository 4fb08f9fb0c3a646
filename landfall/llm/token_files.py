"""Files of token ids: all documents in ascending order of their ids, compressed and checksummed.

A file is a Parquet table, so Spark commits it as a whole and reads it from any store. Each row is a
segment of whole documents, with their ids and lengths and the coded token ids of all of them.
Segments stand on their own and are written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.batches import binary_array
from landfall.llm.token_coding import compress, decompress
from landfall.llm.tokens import encoder, tokenizer_file
from landfall.llm.words import texts_of
from landfall.session import fresh_dir

#: Ids in a segment; only a single longer document exceeds it.
SEGMENT_IDS = 4 << 20
_SCHEMA = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"


def write_token_files(documents: DataFrame, path: str, *, tokenizer: str | None = None, end: int = 0) -> None:
    """Encode all documents and write them to the new folder ``path``.

    The id ``end`` closes each document, so null and empty texts have one id. Documents without id
    come first; rows that share an id stand next to each other in the order of their texts.
    """
    vocabulary = tokenizer_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        docs, sizes, held = [], [], []

        def flush() -> pa.RecordBatch:
            ids, n = np.concatenate(held), np.concatenate(sizes)
            row = [part, segment, len(ids), pa.concat_arrays(docs).to_pylist(), n.tolist(), compress(ids)]
            names = ["part", "segment", "n_ids", "doc_ids", "lengths", "coded"]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for texts in texts_of(batch["text"]):
                ids, n = encoder(vocabulary).encode(batch["text"].slice(texts.first, len(texts)), end)
                if held and sum(map(len, held)) + len(ids) > SEGMENT_IDS:
                    yield flush()
                    segment, docs, sizes, held = segment + 1, [], [], []
                docs.append(batch["doc_id"].slice(texts.first, len(texts)))
                sizes.append(n)
                held.append(ids)
        if held:
            yield flush()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, _SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document: ``start`` counts the ids of all documents before it,
    ``ids`` are little-endian 32-bit. A damaged block fails the read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids, n = decompress(batch["coded"][k].as_py()), batch["lengths"][k].values.to_numpy()
                starts = pa.array(batch["start"][k].as_py() + np.cumsum(n) - n)
                columns = [batch["doc_ids"][k].values, starts, binary_array(ids.astype("<u4"), n)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    files = spark.read.schema(_SCHEMA).parquet(path)
    earlier = (Window.unboundedPreceding, -1)
    segments = files.select("part", "segment", "n_ids")
    # One row for each writing task goes through the window that spans all of them.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("first")
    )
    inner = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier))
    starts = segments.select("part", "segment", F.coalesce(inner, F.lit(0)).alias("inner")).join(parts, "part").select(
        "part", "segment", (F.col("first") + F.col("inner")).alias("start")
    )
    # One short row for some millions of ids: sent to the files, so that neither coded nor decoded ids move.
    placed = files.join(F.broadcast(starts), ["part", "segment"])
    return placed.select("start", "doc_ids", "lengths", "coded").mapInArrow(run, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and describe each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
