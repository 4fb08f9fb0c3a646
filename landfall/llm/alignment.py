"""Alignment of the tokens of two tokenizers over the same text, and how often ids are linked.

Both tokenizers cut the same bytes. Tokens of the two overlap if they share bytes: with a row of bytes for
each token, these pairs are the product of one matrix with the other one transposed. Where both have a border at the
same byte, the text falls into groups; the product of the matrices of ids and groups links all ids of a group.

Texts are cut where neither tokenizer can join bytes, mostly between words. Each distinct part is
encoded and aligned once for each task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.llm import words as w
from landfall.llm.batches import stored
from landfall.llm.segmentation import model_file
from landfall.llm.sparse import Rows, stretches, sums_by_key
from landfall.llm.tokens import pieces_of, tokenizer_file

#: Parts whose alignment is remembered; beyond it the memory starts anew.
REMEMBERED = 1 << 18
#: Parts encoded at once; what the tokenizers return takes far more memory than the ids.
ENCODED = 1 << 13
#: Pairs of ids whose counts may be broadcast, at some 40 bytes each; more are joined by a shuffle.
BROADCAST_PAIRS = 1 << 21

_VISIBLE = w.byte_set(bytes(range(33, 127)))
_LETTERS = w.byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: Signs that never share a part with a letter before them; an apostrophe can belong to both sides.
_SIGNS = w.byte_set(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
_NEW_LINE, _LATIN = 10, 0xC3


class Spelling:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.letters[stretches(self.first[ids], self.lengths[ids])]


class ByteTokens:
    """A byte-level BPE tokenizer that splits text before white space, digits and signs first."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # in a document, their strings are plain text
        # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        names = [self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size())]
        self.spelling = Spelling([bytes(byte_of.get(c, 0) for c in name) for name in names])

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(parts, add_special_tokens=False)]


class PieceTokens:
    """A SentencePiece model, applied to parts as they stand, without a space put before them."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        tokens = []
        #: Pairs of bytes that stand next to each other in some piece.
        self.joined = np.zeros((256, 256), dtype=bool)
        for i in range(self.model.get_piece_size()):
            name = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                tokens.append(bytes([int(name[1:-1], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                tokens.append(b"")
            else:
                tokens.append(name.replace("▁", " ").encode())
                self.joined[list(tokens[-1][:-1]), list(tokens[-1][1:])] = True
        self.spelling = Spelling(tokens)
        if self.joined[_NEW_LINE].any() or self.joined[:, _NEW_LINE].any():
            raise ValueError("pieces with line ends are not supported")

    def encode(self, parts: list[str]) -> list[list[int]]:
        # No piece holds a line end, so one in front keeps the model's own space away from the part.
        return [ids[2:] for ids in self.model.encode(["\n" + p for p in parts], num_threads=1)]


class Aligner:
    """Aligns whole columns of text; remembers the parts it has seen."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_file)
        self.width = len(self.b.spelling.lengths)
        self.clear()

    def clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.written: list[bytes] = []
        #: For each part: tokens of both kinds, groups, overlaps, and 1 if the two spell something else.
        self.counts = np.zeros((0, 5), np.int32)
        self.ends, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _parts(self, texts: w.Texts) -> w.Words:
        data = texts.data
        solid = _VISIBLE[data]  # the last byte of a character that certainly is no white space
        solid[1:] |= (data[:-1] == _LATIN) & (data[1:] >= 128)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = solid[:-1] & ((data[1:] == 32) | (data[1:] == _NEW_LINE)) | _LETTERS[data[:-1]] & _SIGNS[data[1:]]
        cut[1:] &= ~self.b.joined[data[:-1], data[1:]]
        # A single line end between visible characters is a part of its own.
        cut[1:] |= cut[:-1] & (data[:-1] == _NEW_LINE) & (_VISIBLE[data[1:]] | (data[1:] == _LATIN))
        return pieces_of(texts, cut)

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        n, strings = len(parts), [p.decode() for p in parts]
        want, lengths = np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, n)
        ids, owner, same = [], [], np.ones(n, dtype=bool)
        for side in (self.a, self.b):
            sizes, own = [], []
            for k in range(0, n, ENCODED):
                for row in side.encode(strings[k : k + ENCODED]):
                    sizes.append(len(row))
                    own.extend(row)
            ids.append(np.array(own, dtype=np.int64))
            owner.append(np.repeat(np.arange(n), sizes))
            spelled = np.bincount(owner[-1], side.spelling.lengths[ids[-1]], n).astype(np.int64)
            same &= spelled == lengths
        # Parts of equal length are compared byte by byte.
        first, equal = np.cumsum(lengths) - lengths, np.flatnonzero(same)
        place = stretches(first[equal], lengths[equal])
        for side, own, of in zip((self.a, self.b), ids, owner, strict=True):
            wrong = side.spelling.of(own[same[of]]) != want[place]
            same[np.repeat(equal, lengths[equal])[wrong]] = False
        ids = [own[same[of]] for own, of in zip(ids, owner, strict=True)]
        owner = [of[same[of]] for of in owner]
        ends = [np.cumsum(side.spelling.lengths[own]) for side, own in zip((self.a, self.b), ids, strict=True)]
        borders = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(borders, end) for end in ends]

        total = int(lengths[same].sum())
        covers = [
            Rows.of(np.repeat(np.arange(len(own)), side.spelling.lengths[own]), np.arange(total), len(own), total)
            for side, own in zip((self.a, self.b), ids, strict=True)
        ]
        overlaps = covers[0].times(covers[1].transposed())

        height = len(self.a.spelling.lengths), self.width
        named, members = [], []
        for own, of, at, size in zip(ids, owner, group, height, strict=True):
            names, row = np.unique(of * size + own, return_inverse=True)
            named.append(names)
            members.append(Rows.of(row, at, len(names), len(borders)))
        links = members[0].times(members[1].transposed())
        a, b = named[0][links.row_of()], named[1][links.columns]
        part, pair = a // height[0], a % height[0] * self.width + b % self.width

        counts = np.stack([
            np.bincount(owner[0], minlength=n),
            np.bincount(owner[1], minlength=n),
            np.bincount(owner[0][np.searchsorted(ends[0], borders)], minlength=n),
            np.bincount(owner[0][overlaps.row_of()], minlength=n),
            ~same,
        ], axis=1)
        slots = len(self.written) + np.arange(n)
        self.written += self._written(ids, owner, group, n)
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(part, minlength=n))])
        self.pairs = np.concatenate([self.pairs, pair])
        self.times = np.concatenate([self.times, links.values.astype(np.int32)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)

    @staticmethod
    def _written(ids: list, owner: list, group: list, n: int) -> list[bytes]:
        """For each part, its groups as ``a1,a2|b1;``."""
        order = np.argsort(np.concatenate(group), kind="stable")
        group, owner = np.concatenate(group)[order], np.concatenate(owner)[order]
        second = (order >= len(ids[0])).astype(np.int64)
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        turns = np.append(second[1:] != second[:-1], True)[: len(group)]
        signs = np.where(last, ";", np.where(turns, "|", ",")).tolist()
        items = [f"{i}{sign}" for i, sign in zip(np.concatenate(ids)[order].tolist(), signs, strict=True)]
        bounds = np.searchsorted(owner, np.arange(n + 1)).tolist()
        return ["".join(items[a:b]).encode() for a, b in zip(bounds, bounds[1:])]

    def align(self, texts: w.Texts) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and written groups of each text; then all links: how many a text has, their pairs, and how often."""
        found = self._parts(texts)
        keys, first, piece = np.unique(w.word_hashes(texts, found), return_index=True, return_inverse=True)
        slots, known = self._find(keys)
        if not known.all():
            if len(self.keys) > REMEMBERED:
                self.clear()
                known[:] = False
            raw, new = texts.data.tobytes(), first[~known]
            self._learn(keys[~known], [raw[a:b] for a, b in zip(found.starts[new], found.ends[new], strict=True)])
            slots, _ = self._find(keys)
        slots, n = slots[piece], len(texts)
        sums = np.zeros((len(slots) + 1, 5), np.int64)
        np.cumsum(self.counts[slots], axis=0, dtype=np.int64, out=sums[1:])
        counts = np.diff(sums[found.bounds], axis=0)
        broken = counts[:, 4] > 0
        counts[broken] = 0
        rows, bounds, written = slots.tolist(), found.bounds.tolist(), self.written
        groups = [b"" if skip else b"".join([written[s] for s in rows[a:b]])[:-1]
                  for a, b, skip in zip(bounds, bounds[1:], broken.tolist())]
        kept = ~broken[found.text_of()]
        slots, text = slots[kept], found.text_of()[kept]
        lengths = self.ends[slots + 1] - self.ends[slots]
        taken = stretches(self.ends[slots], lengths)
        span = len(self.a.spelling.lengths) * self.width
        places, times = sums_by_key(np.repeat(text, lengths) * span + self.pairs[taken], self.times[taken].astype(np.int64))
        return counts[:, :4], groups, np.bincount(places // span, minlength=n), places % span, times

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.slots[at], self.keys[at] == keys


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    return Aligner(byte_file, piece_file)


def align_tokens(documents: DataFrame, *, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (a) and a SentencePiece model (b) over each whole text.

    Both read the text with a space before it. Added columns, which replace own ones of the same name:
    ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_overlaps``, the token pairs that share bytes; ``groups``, the ids of each
    group as in ``a1,a2|b1;a3|b2``; and ``links``, each pair of ids that share a group, with how often they do. Null
    and empty texts, and those that one tokenizer changes, have no tokens: zeros and an empty string.
    """
    files = tokenizer_file(byte_file), model_file(piece_file)
    added = StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<struct<a: int, b: int, n: int>>"
    )
    kept = [f.name for f in documents.schema if f.name.lower() not in added.names]
    own = documents.select(*[f"`{c}`" for c in kept])
    schema = StructType(own.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["_read"], w.SLICE_BYTES // 2):
                tool = aligner(*files)
                counts, groups, sizes, pairs, times = tool.align(part)
                links = [pairs // tool.width, pairs % tool.width, times]
                links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in links], ["a", "b", "n"])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                columns = [batch[c].slice(part.first, len(part)) for c in kept]
                columns += [pa.array(np.ascontiguousarray(counts[:, k])) for k in range(4)]
                columns += [pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(offsets, links)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    read = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("_read")
    return own.select("*", read).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: in how many documents two ids are linked, and whether no other b has more for this a."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("n").alias("documents"))
    counts = stored(counts, "link-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the size of its alignment and how usual its links are in the whole corpus."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    sizes = ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps"]
    aligned = stored(
        align_tokens(documents).select(F.monotonically_increasing_id().alias("row"), *sizes, digest, "links"), "aligned"
    )
    counts = stored(link_counts(aligned), "usual-links")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (
        aligned.select("row", F.inline("links"))
        .join(counts, ["a", "b"])
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("documents")).alias("count_sum"),
        )
    )
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select(*sizes, *totals, "groups_sha256")
