"""Exact search for the largest inner products between query vectors and all vectors.

Vectors are sorted by descending length and packed into blocks. No product exceeds the product of
the two lengths, so a query needs only the leading blocks, down to the length at which this bound
falls below its tenth best score so far. The first block gives every query such a score to start with.

Within a block, vectors are turned so that their first coordinates hold most of their weight (the
singular vectors of the whole table). The product over these coordinates plus the product of the
lengths of the rests (Cauchy-Schwarz) bounds the full one. Only pairs that pass are computed in full,
in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.batches import stored

#: Vectors in a block, and coordinates in the partial products.
BLOCK = 1024
LEADING = 16
_BLOCKS = "ids array<long>, vectors binary, least array<double>, longest double, reach double"


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``; unusable rows are left out."""
    wide = F.transform(vector_column, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & ~F.coalesce(bad, F.lit(False))
    return table.where(usable).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lengths)), lengths), at] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _turn(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of the table by descending weight, from sums of ``width**2`` products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "x"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x"))
    total = np.zeros(width * width)
    for row in cells.collect():
        total[row["cell"]] = row["x"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _pack(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of up to ``BLOCK`` rows of a partition, from ``vec_id, vector, least``.

    ``longest`` is the greatest length among them. ``reach`` is the length below which no vector can
    give any of them a product of its ``least``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                rows = batch.slice(first, BLOCK)
                data = _matrix(rows["vector"], width)
                sizes = _lengths(data)
                least = rows["least"].to_numpy(zero_copy_only=False)
                reach = np.where(sizes > 0, least / np.maximum(sizes, 1), -np.inf).min()
                values = [rows["vec_id"].to_pylist(), data.tobytes(), least.tolist(), sizes.max(), reach]
                types = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.float64(), pa.float64()]
                columns = [pa.array([x], t) for x, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "least", "longest", "reach"])

    return vectors.select("vec_id", "vector", F.col("least").cast("double")).mapInArrow(run, _BLOCKS)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))


def best_of_block(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of the pairs that may be among a query's ``k`` best.

    ``least`` has a score for each query that at least ``k`` other vectors are known to reach.
    """
    turned, asked = rows @ turn, queries @ turn
    bound = asked[:, :LEADING] @ turned[:, :LEADING].T
    rest = [np.sqrt((x[:, LEADING:] ** 2).sum(axis=1)) for x in (asked, turned)]
    bound += np.outer(*rest)
    # The slack covers the rounding of the turned coordinates.
    bound += 1e-9 * np.outer(_lengths(queries), _lengths(rows)) + 1e-6
    query, row = np.nonzero((bound >= least[:, None]) & (query_ids[:, None] != ids[None, :]))
    score = np.empty(len(query), dtype=np.int64)
    for first in range(0, len(query), 1 << 16):
        part = slice(first, first + (1 << 16))
        score[part] = np.einsum("ij,ij->i", queries[query[part]], rows[row[part]])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[row[place < k]], score[place < k]


def top_products(
    table: DataFrame, is_query, *, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each row that ``is_query`` selects.

    Components are ``floor(scale * x)`` and scores whole numbers; ties go to the smaller id. Rows
    without id or vector, or with a component that is null or not finite, take no part. Shorter
    vectors count as filled up with zeros. Rows that repeat an id are candidates each, never for
    their own id.
    """
    vectors = stored(whole_vectors(table, id_column, vector_column, scale), "vectors")
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    turn = _turn(vectors, width)

    @F.udf("array<struct<query_id: long, vec_id: long, score: long>>")
    def search(ids, rows, query_ids, queries, least):
        rows, queries = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (rows, queries))
        ids, query_ids = np.array(ids, dtype=np.int64), np.array(query_ids, dtype=np.int64)
        query, vec_id, score = best_of_block(ids, rows, query_ids, queries, np.array(least), turn, k)
        return list(zip(query_ids[query].tolist(), vec_id.tolist(), score.tolist(), strict=True))

    def best(blocks: DataFrame, asked: DataFrame) -> DataFrame:
        """The ``k`` best of each query over all pairs of blocks that can matter."""
        pairs = blocks.alias("b").join(asked.alias("q"), F.expr("b.longest * (1 + 1e-9) >= q.reach"))
        found = pairs.select(F.explode(search("b.ids", "b.vectors", "q.ids", "q.vectors", "q.least")).alias("x")).select("x.*")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ordered = vectors.withColumns({"square": square, "least": F.lit(0.0)})
    ordered = ordered.repartitionByRange(-(-total // BLOCK) or 1, F.desc("square"), "vec_id")
    blocks = stored(_pack(ordered.sortWithinPartitions(F.desc("square"), "vec_id"), width), "vector-blocks")
    queries = vectors.where(is_query(F.col("vec_id"))).dropDuplicates(["vec_id"])
    parts = -(-queries.count() // BLOCK) or 1
    nothing = F.lit(float("-inf"))
    # A first round with the longest vectors alone gives each query a score to beat.
    head = blocks.orderBy(F.desc("longest"), F.desc(F.size("ids"))).limit(1)
    first = best(head, stored(_pack(queries.withColumn("least", nothing).repartition(parts), width), "queries"))
    first = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    bounded = queries.join(first, queries.vec_id == first.query_id, "left").select("vec_id", "vector", F.coalesce("least", nothing).alias("least"))
    asked = stored(_pack(bounded.repartition(parts), width), "queries")
    return best(blocks, asked).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all vectors."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), lambda vec_id: vec_id % 100 == 0)
