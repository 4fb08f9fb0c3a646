"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word shingles.

Each permutation of the shingle hashes gives two values, the smallest and the largest, so the same
signature takes half the hashing. Documents that agree in all values of a band share a bucket. Within
buckets the exact overlap of the full sets decides, and links close transitively.

Documents with equal sets are one class from the start, whatever their number. A bucket returns a
spanning forest of its links, never all pairs. A large bucket is compared in blocks, so the memory
of a task stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import CellSet, binary_array, cell, stored
from landfall.operators.graph import connected_components

#: Permutations; each gives two signature values.
PERMUTATIONS = 80
#: Values in a band. At a similarity of 0.8, all 32 bands miss a pair three times in a million.
BAND = 5
#: Sets that one task compares with as many others.
BLOCK = 1000
_FILTER_BITS = 27


def shingle_sets(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts, text after text, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    found = w.split(texts)
    hashes = w.word_hashes(texts, found, w.lower_case())
    starts, shingles = w.windows(hashes, found, size)
    n, short = found.counts(), (found.counts() < size) & (found.counts() > 0)
    own = np.concatenate([found.text_of()[starts], np.flatnonzero(short)])
    whole = w.stretch_hashes(hashes, found.bounds[:-1][short], found.bounds[1:][short])
    shingles = np.concatenate([shingles, whole])
    order = np.lexsort((shingles, own)) if len(n) > 1 else np.argsort(shingles)
    own, shingles = own[order], shingles[order]
    new = np.ones(len(own), dtype=bool)
    new[1:] = (own[1:] != own[:-1]) | (shingles[1:] != shingles[:-1])
    own, shingles = own[new], shingles[new]
    return shingles, np.searchsorted(own, np.arange(len(texts) + 1))


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash for each band of each non-empty set."""
    firsts = bounds[:-1][np.diff(bounds) > 0]
    draw = np.random.default_rng(11)
    factors = draw.integers(0, 1 << 32, (PERMUTATIONS, 2), dtype=np.uint32) | np.uint32(1)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    values = np.empty((2 * PERMUTATIONS, len(firsts)), dtype=np.uint64)
    for k, (flip, factor) in enumerate(factors):
        order = (low ^ flip) * factor
        values[k] = np.minimum.reduceat(order, firsts)
        values[PERMUTATIONS + k] = np.maximum.reduceat(order, firsts)
    bands = np.zeros((2 * PERMUTATIONS // BAND, len(firsts)), dtype=np.uint64)
    bands += np.arange(1, len(bands) + 1, dtype=np.uint64)[:, None]
    for k in range(BAND):
        bands = w.mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[k::BAND])
    return bands.T


def _describe(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` of each document; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["text"]):
                shingles, bounds = shingle_sets(part, size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                sums = np.add.reduceat(w.mix(shingles), bounds[:-1][full]) if len(full) else shingles
                bands = _signatures(shingles, bounds) if len(full) else np.zeros((0, 1), np.uint64)
                ids, at = np.zeros(len(part), np.int64), np.zeros(len(part) + 1, np.int64)
                ids[full] = w.mix(sums + n[full].astype(np.uint64)).view(np.int64)
                np.cumsum(np.where(n > 0, bands.shape[1], 0), out=at[1:])
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, len(part)), pa.array(n), pa.array(ids, mask=n == 0), lists],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _full_sets(documents: DataFrame, size: int, wanted: CellSet) -> DataFrame:
    """``set_id, members``: the shingle hashes of the documents whose id is in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(wanted.has(batch["cell"].to_numpy()))
            for part in w.texts_of(batch["text"].take(pa.array(rows))):
                shingles, bounds = shingle_sets(part, size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                if len(full):
                    ids = w.mix(np.add.reduceat(w.mix(shingles), bounds[:-1][full]) + n[full].astype(np.uint64))
                    columns = [pa.array(ids.view(np.int64)), binary_array(shingles, n[full])]
                    yield pa.RecordBatch.from_arrays(columns, ["set_id", "members"])

    texts = documents.select(cell(F.xxhash64(F.col("doc_id").cast("long")), _FILTER_BITS).alias("cell"), "text")
    return texts.mapInArrow(run, "set_id long, members binary")


def _links(members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the sets whose overlap reaches ``percent`` of their union."""
    sizes = np.array([len(x) for x in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    if len(members) == 2:
        shared = np.array([[sizes[0], 0], [0, sizes[1]]], dtype=np.float32)
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*members, assume_unique=True))
    else:
        _, column, n = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
        # A shingle that only one of the sets has adds to no overlap.
        dense = np.cumsum(n > 1) - 1
        owner, column = owner[n[column] > 1], dense[column[n[column] > 1]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(members), len(members)), dtype=np.float32)
        for first in range(0, int(dense[-1]) + 1 if len(dense) else 0, 2048):
            a, b = np.searchsorted(column, [first, first + 2048])
            some = np.zeros((len(members), 2048), dtype=np.float32)
            some[owner[a:b], column[a:b] - first] = 1
            shared += some @ some.T
    alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(alike, False)
    left, found = np.ones(len(members), dtype=bool), []
    while left.any():
        ready = [int(np.argmax(left))]
        left[ready[0]] = False
        while ready:
            at = ready.pop()
            near = np.flatnonzero(alike[at] & left)
            left[near] = False
            found += [(at, int(k)) for k in near]
            ready += near.tolist()
    return found


def _compare(groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets of each ``task``; rows of a task follow one another."""

    def flush(ids: list[int], members: list[np.ndarray]) -> list[tuple[int, int]]:
        once = dict(zip(ids, members, strict=True))
        ids = list(once)
        return [(ids[a], ids[b]) for a, b in _links(list(once.values()), percent)] if len(ids) > 1 else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, members = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, set_id, raw in zip(
                batch["task"].to_numpy(), batch["set_id"].to_pylist(), batch["members"], strict=True
            ):
                if key != task:
                    found += flush(ids, members)
                    task, ids, members = key, [], []
                ids.append(set_id)
                members.append(np.frombuffer(raw.as_buffer(), dtype=np.uint64).copy())
            yield _pairs(found)
        yield _pairs(flush(ids, members))

    return groups.mapInArrow(run, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def near_duplicates(documents: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` of their union.

    Words are compared without regard to the case of A-Z. Returns one row for each input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (true for that document). Null and empty texts have no shingles and are linked with nothing.
    Rows that repeat an id share its component. A row without id is linked with nothing and kept.
    """
    described = stored(_describe(documents, size), "signatures")
    filled = described.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    heads = filled.groupBy("set_id").agg(F.min("doc_id").alias("head"))
    member = filled.join(heads, "set_id").where("doc_id = head").select("set_id", F.explode("bands").alias("bucket"))
    member = member.distinct()
    sizes = member.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("set_id").cast("decimal(20,0)")).alias("content")
    )
    # Two documents that are alike share many buckets; one bucket of each content is enough.
    buckets = sizes.where("n > 1").groupBy("content", "n").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    shared = stored(member.join(buckets, "bucket"), "buckets")
    wanted = shared.select("set_id").distinct().join(heads, "set_id")
    wanted = CellSet.collect(wanted.select(cell(F.xxhash64("head"), _FILTER_BITS).alias("cell")), _FILTER_BITS)
    # A bucket of b blocks makes b * (b + 1) / 2 tasks; each set takes part in b of them.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.hash("set_id"), F.col("blocks")), F.col("other")
    tasks = shared.withColumn("blocks", blocks).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select("set_id", F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("task"))
    sets = _full_sets(documents, size, wanted)
    groups = tasks.join(sets, "set_id").repartition("task").sortWithinPartitions("task")
    labels = connected_components(_compare(groups, percent))
    labels = labels.join(heads, labels.node == heads.set_id).select("set_id", "component", "head")
    least = labels.groupBy("component").agg(F.min("head").alias("first"))
    labels = heads.join(labels.join(least, "component").select("set_id", "first"), "set_id", "left")
    labels = labels.select("set_id", F.coalesce("first", "head").alias("first"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return described.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)
