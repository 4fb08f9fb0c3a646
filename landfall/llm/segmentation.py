"""The best segmentations of whole texts into the pieces of a SentencePiece model, and back.

A forward Viterbi pass over the lattice of pieces gives the best score up to every position. A
backward A* search from the end then uses these scores as exact estimates of what is still to come,
so complete segmentations come out in the order of their scores.

No segmentation of a text has a piece across a border that no piece of the model can span, such as
the one before a space. Texts are cut there, each distinct part is searched once, and the best
segmentations of a text follow from the parts where another choice costs least.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import binary_array, text_array
from landfall.llm.tokens import REMEMBERED, PieceTable, pieces_of


def model_file(path: str | None = None) -> str:
    """``path``, or the BPE model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Lattice:
    """Pieces as bytes, with a space for the model's space sign, and their log-probabilities.

    A BPE model only ranks its pieces. Their probability is taken as 1 / (rank + 10), scaled to a sum
    of one. Any byte can stand for itself, but below every piece.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        chance = {i: 1 / (10 - model.get_score(i)) for i in plain}
        total = np.log(sum(chance.values()))
        self.pieces: dict[bytes, tuple[float, int]] = {}
        self.bytes_of = [b""] * size
        for i in plain:
            self.bytes_of[i] = model.id_to_piece(i).replace("▁", " ").encode()
            self.pieces[self.bytes_of[i]] = (float(np.log(chance[i]) - total), i)
        lowest = min(score for score, _ in self.pieces.values())
        for i in filter(model.is_byte, range(size)):
            self.bytes_of[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            self.pieces.setdefault(self.bytes_of[i], (lowest - 10, i))
        self.longest = max(map(len, self.pieces))
        #: Pairs of bytes that stand next to each other in some piece.
        self.spanned = np.zeros((256, 256), dtype=bool)
        for piece in self.pieces:
            for a, b in zip(piece, piece[1:]):
                self.spanned[a, b] = True

    def best(self, part: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations by descending score; of equal ones, those with longer pieces at the end first."""
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(len(part) + 1)]
        ahead = [0.0] + [-np.inf] * len(part)
        for start in range(len(part)):
            for end in range(start + 1, min(len(part), start + self.longest) + 1):
                found = self.pieces.get(part[start:end])
                if found is not None:
                    into[end].append((start, *found))
                    ahead[end] = max(ahead[end], ahead[start] + found[0])
        # Each entry continues an earlier one by the piece before it. At most n ways lead on from any position: a
        # further one could only be part of worse segmentations.
        steps: list[tuple[int, int]] = []
        queue, passed, out = [(-ahead[-1], 0, len(part), 0.0, -1)], [0] * (len(part) + 1), []
        while queue and len(out) < n:
            _, _, at, score, step = heapq.heappop(queue)
            passed[at] += 1
            if at == 0:
                ids = []
                while step >= 0:
                    piece, step = steps[step]
                    ids.append(piece)
                out.append((score, ids))
            elif passed[at] <= n:
                for start, own, piece in into[at]:
                    steps.append((piece, step))
                    heapq.heappush(queue, (-(ahead[start] + own + score), len(steps), start, own + score, len(steps) - 1))
        return out


def cheapest_changes(options: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best ways to choose one option for each part, given what each option costs."""
    found: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for costs in options:
        found = heapq.nsmallest(n, ((c + cost, (*choice, k)) for c, choice in found for k, cost in enumerate(costs)))
    return found


class Segmenter:
    """Finds the ``n`` best segmentations of whole columns of text."""

    def __init__(self, path: str, n: int) -> None:
        self.lattice, self.n, self.table = Lattice(path), n, PieceTable(n)
        self.scores = np.zeros((0, n))

    def _slots(self, texts: w.Texts, found: w.Words) -> np.ndarray:
        keys, first, piece = np.unique(w.word_hashes(texts, found), return_index=True, return_inverse=True)
        slots, known = self.table.find(keys)
        if not known.all():
            if len(self.table.keys) > REMEMBERED // (2 * self.n):
                self.table.clear()
                self.scores, known[:] = self.scores[:0], False
            raw, new, answers = texts.data.tobytes(), first[~known], []
            scores = np.full((len(new), self.n), -np.inf)
            for k, (a, b) in enumerate(zip(found.starts[new].tolist(), found.ends[new].tolist(), strict=True)):
                best = self.lattice.best(raw[a:b], self.n)
                scores[k, : len(best)] = [score for score, _ in best]
                answers += [ids for _, ids in best] + [[]] * (self.n - len(best))
            self.table.learn(keys[~known], answers)
            self.scores = np.concatenate([self.scores, scores])
            slots, _ = self.table.find(keys)
        return slots[piece]

    def segment(self, texts: w.Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each rank: the texts that have it, their scores, all their ids, and ids per text."""
        cut = np.zeros(len(texts.data), dtype=bool)
        cut[1:] = ~self.lattice.spanned[texts.data[:-1], texts.data[1:]]
        found = pieces_of(texts, cut)
        slots, own = self._slots(texts, found), found.text_of()
        base = np.bincount(own, self.scores[slots, 0], len(texts))
        loss = self.scores[slots, 0] - self.scores[slots, 1] if self.n > 1 else np.zeros(0)
        choices = np.zeros((self.n, len(slots)), dtype=np.int64)
        costs = np.full((self.n, len(texts)), np.inf)
        costs[0] = 0
        for text, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
            if a == b or self.n == 1:
                continue
            # Only the parts with the least losses can differ among the n best.
            near = np.argpartition(loss[a:b], self.n - 2)[: self.n - 1] if b - a > self.n - 1 else np.arange(b - a)
            near = a + np.sort(near)
            options = [[row[0] - x for x in row if x > -np.inf] for row in self.scores[slots[near]].tolist()]
            for rank, (cost, choice) in enumerate(cheapest_changes(options, self.n)):
                costs[rank, text] = cost
                choices[rank, near] = choice
        for rank in range(self.n):
            has = np.isfinite(costs[rank])
            ids, bounds = self.table.gather((slots * self.n + choices[rank])[has[own]])
            sizes = np.bincount(own[has[own]], np.diff(bounds), len(texts)).astype(np.int64)
            yield np.flatnonzero(has), (base - costs[rank])[has], ids, sizes[has]


@lru_cache(maxsize=1)
def segmenter(path: str, n: int) -> Segmenter:
    """The segmenter of this Python worker, kept from task to task."""
    return Segmenter(path, n)


def encode_best(documents: DataFrame, *, model: str | None = None, n: int = 3) -> DataFrame:
    """``doc_id, rank, score, ids`` for the ``n`` best segmentations of each whole text, from rank 1.

    As usual for such models, a text is read with a space before it. ``ids`` are little-endian 32-bit.
    Null and empty texts have one segmentation without ids. A text with fewer segmentations than ``n``
    has as many rows. Repeated rows are encoded each.
    """
    path = model_file(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["text"]):
                for rank, (rows, scores, ids, sizes) in enumerate(segmenter(path, n).segment(part), 1):
                    columns = [
                        batch["doc_id"].take(pa.array(part.first + rows)),
                        pa.array(np.full(len(rows), rank, np.int32)),
                        pa.array(scores),
                        binary_array(ids.astype("<u4"), sizes),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rank", "score", "ids"])

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        run, "doc_id long, rank int, score double, ids binary"
    )


def decode(encoded: DataFrame, *, model: str | None = None) -> DataFrame:
    """Replace ``ids`` by the ``text`` that they spell, without the space before it."""
    path = model_file(model)
    names = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = Lattice(path).bytes_of
        lengths = np.array([len(x) for x in spelled], dtype=np.int64)
        opens, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(spelled), dtype=np.uint8)
        for batch in batches:
            text = []
            for part in w.texts_of(batch["ids"], 4 * w.SLICE_BYTES):
                ids = part.data.view("<u4").astype(np.int64)
                sizes = lengths[ids]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data = letters[np.arange(ends[-1]) + np.repeat(opens[ids] - ends[:-1], sizes)]
                bounds = ends[part.offsets // 4]
                keep = np.ones(len(data), dtype=bool)
                keep[bounds[:-1][np.diff(bounds) > 0]] = False
                text.append(text_array(data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]))
            columns = [batch[c] for c in names] + [pa.concat_arrays(text) if text else pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "text"])

    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes if c in names)
    return encoded.select(*names, "ids").mapInArrow(run, f"{schema}, text string")


def run_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of each document, with a digest of the text decoded from them."""
    encoded = encode_best(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    described = encoded.withColumns({"n_pieces": (F.octet_length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})
    return decode(described).select("doc_id", "rank", "score", "n_pieces", "ids_crc32", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
