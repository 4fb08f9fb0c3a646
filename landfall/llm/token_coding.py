"""Compression of token ids by mixed predictions.

Two models predict the next id: what followed the last two ids, and what followed the last id. Adaptive
weights, kept for each state of confidence of both, mix them into one distribution over the events "order 2
is right", "order 1 is right" and "neither". An id that neither foresees is coded by how often such an id
occurs. A range coder writes the events and these ids.

The ids are cut into blocks of equal length. All blocks advance together, one id at a time, as arrays with
an item for each block. They share the models, so each learns from what the others have seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np

#: Most ids in a block. Shorter blocks are faster in long inputs, and know less of what came before.
BLOCK_IDS = 1024
#: Probabilities of events, and of single ids, are multiples of these powers of a half.
_EVENT_BITS, _ID_BITS = 15, 20
_ONE_BITS, _TWO_BITS = 16, 20
#: A state is how far each of both models is trusted (4 levels), and whether they agree.
_STATES, _EVENTS = 2 * 4 * 4, 3
#: Steps for which the weights stay as they are.
_STEADY = 8
_U = np.uint64
_WORD = _U(32)
#: The state of a block's coder is between this and ``2**63``, and moves by words of 32 bits.
_LEAST = _U(1 << 31)
#: Before the coded words: ids, those that no model foresaw, distinct ones of these, bytes of their law,
#: words of the events, and the checksum of all ids.
_HEAD = 6


def _shape(n: int) -> tuple[int, int]:
    """Steps and blocks for ``n`` items; the last places may stay free."""
    blocks = max(-(-n // BLOCK_IDS), 1)
    return -(-n // blocks), blocks


def _code(intervals: Callable[[int], tuple[np.ndarray, np.ndarray]], steps: int, blocks: int, bits: int) -> np.ndarray:
    """Code an interval of ``0 .. 2**bits`` for each step and block; ``intervals`` gives the starts and sizes
    of a step. It works backwards, so that reading goes forwards (asymmetric numeral systems)."""
    state, words = np.full(blocks, _LEAST), []
    for step in range(steps - 1, -1, -1):
        start, size = intervals(step)
        size = size.astype(_U)
        full = np.flatnonzero(state >= size << _U(63 - bits))
        if len(full):
            over = state[full]
            words.append(over.astype("<u4"))
            state[full] = over >> _WORD
        whole = state // size
        state = (whole << _U(bits)) + (state - whole * size) + start
    return np.concatenate([state.astype("<u8").view("<u4"), *words[::-1]])


class _Reader:
    """Reads what :func:`_code` wrote: look up the place in each block, then take the interval around it."""

    def __init__(self, words: np.ndarray, blocks: int, bits: int) -> None:
        self.state = words[: 2 * blocks].view("<u8").astype(_U)
        self.words, self.at = words, 2 * blocks
        self.bits, self.mask = _U(bits), _U((1 << bits) - 1)

    def places(self) -> np.ndarray:
        self.place = (self.state & self.mask).view(np.int64)
        return self.place

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        self.state = (self.state >> self.bits) * size + (self.place - start).view(_U)
        short = np.flatnonzero(self.state < _LEAST)
        if len(short):
            upto = self.at + len(short)
            self.state[short] = (self.state[short] << _WORD) | self.words[self.at : upto]
            self.at = upto


class _Model:
    """Successors of one and of two ids, and how often each event came in each state of confidence.

    An entry of the tables holds an id and, in the two low bits, how often it was right.
    """

    def __init__(self, blocks: int) -> None:
        self.one = np.zeros(1 << _ONE_BITS, dtype=np.uint32)
        self.two = np.zeros(1 << _TWO_BITS, dtype=np.uint32)
        self.last = self.before = np.zeros(blocks, dtype=np.uint32)
        self.counts = np.ones(_STATES * _EVENTS, dtype=np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Look up both predictions, and where the weights of their state stand."""
        if self.steps % _STEADY == 0:
            self._weigh()
        self.steps += 1
        both = (self.last ^ self.before) * np.uint32(0x85EBCA6B)
        self.at_one = (self.last >> np.uint32(32 - _ONE_BITS)).astype(np.int64)
        self.at_two = (both >> np.uint32(32 - _TWO_BITS)).astype(np.int64)
        self.one_entry, self.two_entry = self.one[self.at_one], self.two[self.at_two]
        self.one_id, self.two_id = self.one_entry >> 2, self.two_entry >> 2
        agree = (self.one_id == self.two_id).astype(np.uint32)
        state = (((agree << 2) + (self.two_entry & 3)) << 2) + (self.one_entry & 3)
        self.state = state.astype(np.int64) * _EVENTS

    def _weigh(self) -> None:
        """Turn the counts of each state into sizes of at least 1 that fill the range."""
        counts = self.counts.reshape(_STATES, _EVENTS)
        room = (1 << _EVENT_BITS) - _EVENTS
        ends = np.cumsum(counts * room // counts.sum(axis=1, keepdims=True) + 1, axis=1)
        ends[:, -1] = 1 << _EVENT_BITS
        self.ends, self.sizes = ends.ravel(), np.diff(ends, axis=1, prepend=0).ravel()
        self.starts = self.ends - self.sizes

    def update(self, ids: np.ndarray, cell: np.ndarray) -> None:
        """Learn the ids of this step and their events; a cell is an event in a state."""
        self.counts += np.bincount(cell, minlength=len(self.counts))
        new = ids << 2
        for table, at, entry, right in (
            (self.one, self.at_one, self.one_entry, self.one_id == ids),
            (self.two, self.at_two, self.two_entry, self.two_id == ids),
        ):
            trust = entry & 3
            # Where several blocks meet at an entry, the last one stays, when coding as when reading.
            table[at] = np.where(right, entry + (trust < 3), np.where(trust > 0, entry - 1, new))
        self.before, self.last = self.last >> 7, ids * np.uint32(0x9E3779B1)


def _id_bits(n_known: int) -> int:
    return max(_ID_BITS, n_known.bit_length() + 2)


def _code_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids by how often each occurs: the words, the distinct ids and their sizes within the range."""
    if not len(ids):
        return np.zeros(0, dtype="<u4"), ids, ids
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    bits = _id_bits(len(known))
    sizes = counts[known] * ((1 << bits) - len(known)) // len(ids) + 1
    sizes[np.argmax(sizes)] += (1 << bits) - sizes.sum()
    start, size = np.zeros((2, len(counts)), dtype=np.uint32)
    start[known], size[known] = np.cumsum(sizes) - sizes, sizes
    steps, blocks = _shape(len(ids))
    table = np.full(steps * blocks, known[0], dtype=np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(steps, blocks)
    return _code(lambda step: (start[table[step]], size[table[step]]), steps, blocks, bits), known, sizes


def _read_ids(words: np.ndarray, n: int, known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    steps, blocks = _shape(n)
    table = np.empty((steps, blocks), dtype=np.uint32)
    if n:
        reader = _Reader(words, blocks, _id_bits(len(known)))
        number = np.repeat(np.arange(len(known), dtype=np.min_scalar_type(len(known))), sizes)
        starts, widths = np.cumsum(sizes) - sizes, sizes.astype(_U)
        for row in table:
            at = number[reader.places()].astype(np.int64)
            reader.take(starts[at], widths[at])
            row[:] = known[at]
    return table.ravel()[:n]


def compress(ids: np.ndarray) -> bytes:
    """Code the ids of a vocabulary, with a checksum of what is written and one of the ids."""
    steps, blocks = _shape(len(ids))
    table = np.zeros(steps * blocks, dtype=np.uint32)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    starts, sizes = np.empty((2, steps, blocks), dtype=np.uint16)
    missed = np.empty((steps, blocks), dtype=bool)
    model = _Model(blocks)
    for step, own in enumerate(table):
        model.predict()
        wrong = model.two_id != own
        missed[step] = wrong & (model.one_id != own)
        cell = model.state + wrong + missed[step]
        starts[step], sizes[step] = model.starts[cell], model.sizes[cell]
        model.update(own, cell)
    events = _code(lambda step: (starts[step], sizes[step]), steps, blocks, _EVENT_BITS)
    others = table[missed]
    words, known, widths = _code_ids(others)
    # Byte by byte of all numbers, as the high ones are nearly always zero.
    law = np.concatenate([np.diff(known, prepend=0), widths]).astype("<u4").view(np.uint8).reshape(-1, 4)
    law = zlib.compress(law.T.tobytes())
    check = zlib.crc32(ids.astype("<u4").tobytes())
    head = np.array([len(ids), len(others), len(known), len(law), len(events), check], dtype="<u4")
    body = b"".join([head.tobytes(), events.tobytes(), words.tobytes(), law])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decompress(raw: bytes) -> np.ndarray:
    """Ids of :func:`compress`; raises ValueError when they do not match their checksum."""
    body = memoryview(raw)[4:]
    if zlib.crc32(body) != int.from_bytes(raw[:4], "little"):
        raise ValueError("coded ids do not match their checksum")
    n, n_others, n_known, n_law, n_events, check = np.frombuffer(body, "<u4", _HEAD).tolist()
    law = np.frombuffer(zlib.decompress(body[len(body) - n_law :]), dtype=np.uint8).reshape(4, -1)
    law = np.ascontiguousarray(law.T).view("<u4").ravel().astype(np.int64)
    words = np.frombuffer(body[4 * _HEAD : len(body) - n_law], dtype="<u4")
    others = _read_ids(words[n_events:], n_others, np.cumsum(law[:n_known]), law[n_known:])
    steps, blocks = _shape(n)
    table = np.empty((steps, blocks), dtype=np.uint32)
    reader, model, used = _Reader(words[:n_events], blocks, _EVENT_BITS), _Model(blocks), 0
    for own in table:
        model.predict()
        place = reader.places()
        wrong = place >= model.ends[model.state]
        missed = place >= model.ends[model.state + 1]
        cell = model.state + wrong + missed
        reader.take(model.starts[cell], model.sizes[cell].view(_U))
        own[:] = np.where(wrong, model.one_id, model.two_id)
        upto = used + np.count_nonzero(missed)
        own[missed] = others[used:upto]
        used = upto
        model.update(own, cell)
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("ids do not match their checksum")
    return ids
