"""Token ids of whole text columns from a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from landfall.llm import words as w

#: Pieces whose ids are remembered; beyond it the memory starts anew.
REMEMBERED = 1 << 21
_LETTERS = w.byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: ASCII signs that never share a part with a letter before them; an apostrophe can belong to both sides.
_SIGNS = w.byte_set(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
_NOT_AFTER_CUT = w.byte_set(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_VISIBLE = w.byte_set(bytes(range(33, 127)))
_NEW_LINE = 10
#: All that a cut needs to know of a byte, so that a text is looked up once.
_LETTER, _SIGN, _SEEN, _OPENS = 1, 2, 4, 8
_KINDS = (_LETTERS * _LETTER + _SIGNS * _SIGN + _VISIBLE * _SEEN + ~_NOT_AFTER_CUT * _OPENS).astype(np.uint8)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def flat_answers(answers: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all answers in a row, and the length of each answer."""
    lengths = np.fromiter(map(len, answers), dtype=np.int64, count=len(answers))
    return np.fromiter(chain.from_iterable(answers), dtype=np.uint32, count=int(lengths.sum())), lengths


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where one of each stands, and the number of each key among them."""
    order = np.argsort(keys)
    ranked, new = keys[order], np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return ranked[new], order[new], number


class PieceTable:
    """Ids already worked out for pieces of text, found by the hash of a piece.

    A piece may have several answers; ``width`` of them are kept for each, one after another.
    """

    def __init__(self, width: int = 1) -> None:
        self.width = width
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int64)
        self.ends = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each key, and which keys are known."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.slots[at], self.keys[at] == keys

    def learn(self, keys: np.ndarray, answers: list[list[int]]) -> None:
        self.add(keys, *flat_answers(answers))

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Keep the answers of new keys, given as all their ids in a row and the length of each answer."""
        order = np.argsort(keys)
        slots = (len(self.ends) - 1) // self.width + order
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.slots = np.insert(self.keys, at, keys[order]), np.insert(self.slots, at, slots)

    def gather(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given answers in a row, and the bounds between them."""
        lengths = self.ends[answers + 1] - self.ends[answers]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(total[-1]) + np.repeat(self.ends[answers] - total[:-1], lengths)], total


def pieces_of(texts: w.Texts, cut: np.ndarray) -> w.Words:
    """Pieces of the texts, each from one flagged byte to the next."""
    flags = np.append(cut, True)
    flags[texts.offsets] = True
    edges = np.flatnonzero(flags)
    return w.Words(edges[:-1], edges[1:], np.searchsorted(edges[:-1], texts.offsets))


class Encoder:
    """Encodes each distinct piece of text once.

    The tokenizer first splits a text into parts and encodes them on their own. A space before a
    visible character always opens a part, and so does a sign after a letter. A single line end between
    visible characters is a part of its own. A text may thus be cut there without any change in its ids. No
    cut is made before what may be Unicode white space.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in a document, their strings are plain text
        self.table = PieceTable()
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for; a token is written with one character for each of them.
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has; ``end`` closes every text."""
        parts, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for texts in w.texts_of(column):
            ids, n = self._encode(texts)
            if end is not None:
                ids = np.insert(ids, np.cumsum(n), end)
                n = n + 1
            parts.append(ids)
            lengths.append(n)
        return np.concatenate(parts), np.concatenate(lengths)

    def _encode(self, texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        cut = np.zeros(len(data), dtype=bool)
        kinds = _KINDS.take(data)
        letter, sign, seen, opens = (kinds & kind > 0 for kind in (_LETTER, _SIGN, _SEEN, _OPENS))
        cut[:-1] = (data[:-1] == 32) & opens[1:]
        cut[1:] |= letter[:-1] & sign[1:]
        alone = seen[:-2] & (data[1:-1] == _NEW_LINE) & seen[2:]
        cut[1:-1] |= alone
        cut[2:] |= alone
        found = pieces_of(texts, cut)
        keys, place, piece = distinct(w.word_hashes(texts, found))
        slots, known = self.table.find(keys)
        if not known.all():
            if len(self.table.keys) > REMEMBERED:
                self.table.clear()
                known[:] = False
            new = place[~known]
            self._learn(data, keys[~known], found.starts[new], found.ends[new])
            slots, _ = self.table.find(keys)
        ids, bounds = self.table.gather(slots[piece])
        return ids, np.diff(bounds[found.bounds])

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces. Those that begin with a space and a visible character open a part after any
        text, so they are encoded in a row, and the bytes of the ids tell where each piece ends."""
        spaced = (ends - starts > 1) & (data[starts] == 32) & ~_NOT_AFTER_CUT[data[np.minimum(starts + 1, len(data) - 1)]]
        sizes = (ends - starts)[spaced]
        upto = np.cumsum(sizes)
        row = data[np.arange(sizes.sum()) + np.repeat(starts[spaced] - (upto - sizes), sizes)].tobytes().decode()
        raw = data.tobytes()
        alone = [raw[a:b].decode() for a, b in zip(starts[~spaced], ends[~spaced], strict=True)]
        first, *others = self.tokenizer.encode_batch_fast([row, *alone], add_special_tokens=False)
        ids = np.array(first.ids, dtype=np.uint32)
        lengths = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), upto, "right"), prepend=0)
        more, n = flat_answers([e.ids for e in others])
        keys = np.concatenate([keys[spaced], keys[~spaced]])
        self.table.add(keys, np.concatenate([ids, more]), np.concatenate([lengths, n]))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(path)
