"""Dealing of documents into shards of bounded size by what they are about.

Each document becomes a short vector: the sum of fixed random directions of its terms, by their BM25
weights over the whole corpus. A tree fitted on a sample halves the documents again and again, each
time across the direction in which they differ most. Its many small leaves are then filled into shards
in tree order, so that related documents share a shard however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as w

#: The usual saturation and length constants of BM25.
SATURATION, LENGTH_SHARE = 1.2, 0.75
DIMENSIONS = 32
#: Sampled documents for each leaf of the tree.
SAMPLE_PER_LEAF = 16
#: Bytes of ids handled at once, few enough for their vectors to stay in the cache.
_SLICE = 1 << 17


@dataclass(frozen=True, eq=False)
class Statistics:
    """Number of documents, their mean length, and how many of them have each term."""

    documents: int
    mean_length: float
    counts: np.ndarray

    @cached_property
    def rarity(self) -> np.ndarray:
        """How much each term tells documents apart: nothing if half of them or more have it."""
        return np.maximum(np.log((self.documents - self.counts + 0.5) / (self.counts + 0.5)), 0)


class Tree(NamedTuple):
    """A complete binary tree, level by level; ``normals`` and ``limits`` part the documents at each node."""

    depth: int
    normals: np.ndarray
    limits: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, self.normals[at]) > self.limits[at])
        return at - ((1 << self.depth) - 1)


def ids_of(column: pa.Array, code: str, limit: int = 1 << 62) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, ids and lengths of slices of a column of ids of the number type ``code``."""
    for part in w.texts_of(column, limit):
        ids = part.data.view(code)
        yield part.first, ids, np.diff(part.offsets) // ids.itemsize


def postings(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and frequency of each distinct term of each document."""
    width = int(ids.max()) + 1 if len(ids) else 1
    keys, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + ids, return_counts=True)
    return *np.divmod(keys, width), tf


def weights(doc: np.ndarray, term: np.ndarray, tf: np.ndarray, lengths: np.ndarray, known: Statistics) -> np.ndarray:
    """BM25 weight of each posting."""
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / max(known.mean_length, 1))
    return (known.rarity[term] * tf * (SATURATION + 1) / (tf + norm[doc])).astype(np.float32)


def statistics(encoded: DataFrame, code: str) -> Statistics:
    """Count over all documents; one number for each term of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Term -1 counts documents, -2 their ids.
        counts, documents, total = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for _, ids, lengths in ids_of(batch["ids"], code, _SLICE):
                found = np.bincount(postings(ids, lengths)[1], minlength=len(counts))
                found[: len(counts)] += counts
                counts, documents, total = found, documents + len(lengths), total + len(ids)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [-1, -2])), pa.array(np.append(counts[seen], [documents, total]))], ["term", "n"]
        )

    sums = encoded.select("ids").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = sums["term"].to_numpy(), sums["n"].to_numpy()
    counts = np.zeros(term.max() + 1, dtype=np.int64)
    counts[term[term >= 0]] = n[term >= 0]
    documents = int(n[term == -1][0])
    return Statistics(documents, int(n[term == -2][0]) / max(documents, 1), counts)


@lru_cache(maxsize=1)
def _directions(terms: int) -> np.ndarray:
    return np.random.default_rng(1).standard_normal((terms, DIMENSIONS), dtype=np.float32)


def vectors(ids: np.ndarray, lengths: np.ndarray, known: Statistics) -> np.ndarray:
    """A vector of length 1 for each document, or 0 if no term tells it apart."""
    doc, term, tf = postings(ids, lengths)
    weight, directions = weights(doc, term, tf, lengths, known), _directions(len(known.counts))
    telling = weight > 0
    doc, term, weight = doc[telling], term[telling], weight[telling]
    bounds = np.searchsorted(doc, np.arange(len(lengths) + 1)).tolist()
    sums = np.zeros((len(lengths), DIMENSIONS), dtype=np.float32)
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            np.dot(weight[a:b], directions.take(term[a:b], axis=0), out=sums[k])
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def fit_tree(points: np.ndarray, depth: int) -> Tree:
    """Part the points at the widest gap near the middle of their main direction, level by level."""
    normals = np.zeros(((1 << depth) - 1, DIMENSIONS), dtype=np.float32)
    limits = np.zeros(len(normals), dtype=np.float32)
    members = {0: points}
    for node in range(len(normals)):
        own = members.pop(node)
        right = np.zeros(len(own), dtype=bool)
        if len(own) > 1:
            centred = own - own.mean(axis=0)
            normals[node] = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            along = own @ normals[node]
            middle = np.sort(along)[len(own) // 4 : len(own) - len(own) // 4]
            gap = int(np.argmax(np.diff(middle)))
            limits[node] = (middle[gap] + middle[gap + 1]) / 2
            right = along > limits[node]
        members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return Tree(depth, normals, limits)


def _tree(encoded: DataFrame, code: str, known: Statistics, depth: int) -> Tree:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, lengths in ids_of(batch["ids"], code, _SLICE):
                rows = [v.tobytes() for v in vectors(ids, lengths, known)]
                yield pa.RecordBatch.from_arrays([batch["deal"].slice(first, len(lengths)), pa.array(rows, pa.binary())], ["deal", "vector"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = b"".join(v for batch in batches for v in batch["vector"].to_pylist())
        tree = fit_tree(np.frombuffer(rows, dtype=np.float32).reshape(-1, DIMENSIONS), depth)
        yield pa.RecordBatch.from_pydict({"normals": [tree.normals.tobytes()], "limits": [tree.limits.tobytes()]})

    share = min(1.0, (SAMPLE_PER_LEAF << depth) / max(known.documents, 1))
    drawn = encoded.where(F.pmod(F.xxhash64("deal"), F.lit(1 << 30)) < int(share * (1 << 30))).select("deal", "ids")
    points = drawn.mapInArrow(project, "deal long, vector binary").repartition(1).sortWithinPartitions("deal", "vector")
    row = points.mapInArrow(fit, "normals binary, limits binary").first()
    if row is None:
        return fit_tree(np.zeros((0, DIMENSIONS), np.float32), depth)
    return Tree(depth, np.frombuffer(row["normals"], np.float32).reshape(-1, DIMENSIONS), np.frombuffer(row["limits"], np.float32))


def fill_shards(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """First shard of each leaf and how many it takes; small leaves share one, larger ones are spread."""
    firsts, pieces = np.zeros(len(sizes), np.int64), np.maximum(-(-sizes // limit), 1)
    shard, filled = 0, 0
    for leaf, size in enumerate(sizes.tolist()):
        if filled and filled + size > limit:
            shard, filled = shard + 1, 0
        firsts[leaf], filled = shard, filled + size
        if pieces[leaf] > 1:
            shard, filled = shard + int(pieces[leaf]), 0
    return firsts, pieces


def deal_related(encoded: DataFrame, code: str, known: Statistics, total: int, limit: int) -> DataFrame:
    """Add ``shard`` to documents of ``total`` bytes, at most about ``limit`` of them in each.

    ``encoded`` has ``ids`` of type ``code``, ``size`` in bytes, and ``deal``, a number that spreads the documents of a
    leaf that is larger than a shard, such as very many copies of one text.
    """
    depth = (-(-total // limit) - 1).bit_length() + 2
    tree = _tree(encoded, code, known, depth)

    def leaves(batch: pa.RecordBatch) -> np.ndarray:
        found = [tree.leaves(vectors(ids, lengths, known)) for _, ids, lengths in ids_of(batch["ids"], code, _SLICE)]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << depth, dtype=np.int64)
        for batch in batches:
            np.add.at(sums, leaves(batch), batch["size"].to_numpy())
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["leaf", "size"])

    sums = encoded.select("ids", "size").mapInArrow(measure, "leaf long, size long").groupBy("leaf").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.zeros(1 << depth, dtype=np.int64)
    sizes[sums["leaf"].to_numpy()] = sums["size"].to_numpy()
    firsts, pieces = fill_shards(sizes, limit)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves(batch)
            shard = firsts[leaf] + batch["deal"].to_numpy() % pieces[leaf]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(shard)], ["doc_id", "ids", "shard"])

    return encoded.select("doc_id", "ids", "deal").mapInArrow(deal, "doc_id long, ids binary, shard long")
