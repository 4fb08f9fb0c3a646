"""Packing of documents into training sequences that keep related documents together.

Documents are dealt by their content into shards of bounded size, so that related ones meet. Each
shard builds a BM25 index over token ids, with document frequencies of the whole corpus. Beginning
with one document, the best matching unused documents fill its window. The one that does not fit is
cut, and its rest opens the next window and asks for its own neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import dealing
from landfall.llm import words as w
from landfall.llm.batches import binary_array, stored
from landfall.llm.tokens import encoder, tokenizer_file

#: About the most UTF-8 bytes of text in a shard; only a single longer text goes far beyond.
SHARD_BYTES = 16 << 20
#: Bytes that the closing id of a document counts for, so that a shard has a bounded number of documents.
END_BYTES = 4
#: Best matches that are put in order first.
FEW = 32


class Index:
    """BM25 postings of a shard: documents and weights, term by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, query_terms: int, known: dealing.Statistics | None) -> None:
        n, width = len(lengths), int(ids.max()) + 1 if len(ids) else 1
        doc, term, tf = dealing.postings(ids, lengths)
        known = known or dealing.Statistics(n, lengths.mean(), np.bincount(term, minlength=width))
        weight = dealing.weights(doc, term, tf, lengths, known)
        # A term that only one document of the shard has finds no other.
        telling = (weight > 0) & (np.bincount(term, minlength=width)[term] > 1)
        doc, term, weight = doc[telling], term[telling], weight[telling]
        best = np.lexsort((-weight, doc))
        self.queries, self.query_terms = term[best], query_terms
        self.bounds = np.searchsorted(doc, np.arange(n + 1))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.posts = np.searchsorted(term[order], np.arange(width + 1))

    def neighbours(self, seed: int, unused: np.ndarray, lengths: np.ndarray, room: int) -> np.ndarray:
        """Unused documents that share a telling term with the seed, best first, and enough of them to fill ``room``.

        The heaviest terms are asked first, and ever more of the others until the found documents fill ``room``.
        """
        first, end, n_terms = self.bounds[seed], self.bounds[seed + 1], self.query_terms
        if first == end:
            return np.zeros(0, dtype=np.int64)
        scores = np.zeros(len(unused))
        while True:
            terms = self.queries[first : min(end, first + n_terms)]
            starts, n = self.posts[terms], self.posts[terms + 1] - self.posts[terms]
            at = np.arange(n.sum()) + np.repeat(starts - (np.cumsum(n) - n), n)
            scores += np.bincount(self.docs[at], self.weights[at], len(unused)) * unused
            found = np.flatnonzero(scores)
            first += n_terms
            if first >= end or lengths[found].sum() >= room:
                break
            n_terms *= 2
        scores = scores[found]
        if len(found) > 2 * FEW:
            # Mostly the few best fill the window, and the others need no order.
            best = scores >= np.partition(scores, -FEW)[-FEW]
            if lengths[found[best]].sum() >= room:
                found, scores = found[best], scores[best]
        return found[np.argsort(-scores, kind="stable")]


def reading_order(
    ids: np.ndarray, lengths: np.ndarray, window: int, query_terms: int, known: dealing.Statistics | None = None
) -> np.ndarray:
    """The documents of a shard in the order in which they fill the windows.

    ``known`` has the statistics of the whole corpus; without it, the shard is the corpus.
    """
    index, unused, order = Index(ids, lengths, query_terms, known), np.ones(len(lengths), dtype=bool), []
    seed, filled, first = None, 0, 0
    while len(order) < len(lengths):
        if seed is None:
            while not unused[first]:
                first += 1
            seed, unused[first] = first, False
            order.append(first)
            filled = (filled + lengths[first]) % window
        near = index.neighbours(seed, unused, lengths, window - filled)
        if not len(near):
            seed = None
            continue
        reach = filled + np.cumsum(lengths[near])
        last = min(int(np.searchsorted(reach, window)), len(near) - 1)
        unused[near[: last + 1]] = False
        order += near[: last + 1].tolist()
        seed, filled = int(near[last]), int(reach[last]) % window
    return np.array(order, dtype=np.int64)


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Full windows, then a rest cut at powers of two, which need no padding."""
    starts, at = list(range(0, total - total % window, window)), total - total % window
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array(starts, dtype=np.int64)


def _id_code(path: str, end: int) -> str:
    """The smallest number type that holds all ids of a tokenizer."""
    return "<u2" if max(end, *Tokenizer.from_file(path).get_vocab().values()) < 1 << 16 else "<u4"


def _encode(documents: DataFrame, path: str, end: int, code: str) -> DataFrame:
    """``doc_id, ids, size, deal``: token ids, bytes of text, and a number by which equal texts can be spread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["text"], 4 << 20):
                rows = batch.slice(part.first, len(part))
                ids, lengths = encoder(path).encode(rows["text"], end)
                columns = [rows["doc_id"], binary_array(ids.astype(code), lengths), rows["size"], rows["deal"]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "size", "deal"])

    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + END_BYTES).cast("long")
    deal = F.shiftrightunsigned(F.xxhash64("doc_id", size), 1)
    rows = documents.select(F.col("doc_id").cast("long"), "text", size.alias("size"), deal.alias("deal"))
    return rows.mapInArrow(run, "doc_id long, ids binary, size long, deal long")


def _pack(table: pa.Table, code: str, window: int, query_terms: int, known: dealing.Statistics | None) -> pa.Table:
    """Pieces of one shard's documents, in the order of their sequences."""
    ((_, ids, lengths),) = dealing.ids_of(table["ids"], code)
    order = reading_order(ids, lengths, window, query_terms, known)
    firsts = np.cumsum(lengths) - lengths
    size = lengths[order]
    opens = np.cumsum(size) - size
    flat = ids[np.arange(len(ids)) - np.repeat(opens, size) + np.repeat(firsts[order], size)]
    sequences = sequence_starts(len(ids), window)
    cuts = np.union1d(opens, sequences)
    n = np.diff(np.append(cuts, len(ids)))
    doc, sequence = np.searchsorted(opens, cuts, "right") - 1, np.searchsorted(sequences, cuts, "right") - 1
    shard = table["shard"][0].as_py()
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pa.array(order[doc])),
            "start": cuts - opens[doc],
            "length": n,
            "ids": binary_array(flat.astype("<u4"), n),
            "doc_tokens": size[doc],
            "sequence_id": (shard << 32) + sequence,
            "offset": cuts - sequences[sequence],
        }
    )


def pack_related(
    documents: DataFrame, *, tokenizer: str | None = None, end: int = 1, window: int = 2048, query_terms: int = 48
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` ids.

    Every document gets the id ``end`` as its last, so null and empty texts have one id. Returns the
    pieces: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. All
    sequences are full but a few at the end of each shard, whose lengths are powers of two. A search
    for neighbours asks for the seed's ``query_terms`` heaviest terms first, and for more if they don't
    fill the window. Repeated rows are packed each.
    """
    path = tokenizer_file(tokenizer)
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + END_BYTES * F.count(F.lit(1))).first()[0]
    code = _id_code(path, end)
    encoded, known = _encode(documents, path, end, code), None
    if size > SHARD_BYTES:
        encoded = stored(encoded, "token-ids")
        known = dealing.statistics(encoded, code)
        dealt = dealing.deal_related(encoded, code, known, size, SHARD_BYTES)
    else:
        dealt = encoded.select("doc_id", "ids", F.lit(0).cast("long").alias("shard"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return dealt.groupBy("shard").applyInArrow(lambda t: _pack(t, code, window, query_terms, known), schema)


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    pieces = pack_related(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
