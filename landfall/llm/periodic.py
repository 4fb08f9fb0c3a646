"""Periodic runs: stretches in which the same few words follow each other again and again.

A run is a longest stretch of words with a smallest period. Every run holds a Lyndon word of that period
which is the longest one to start at its place, under one of two opposite orders of the words. There are
two such words at each place, so a text has few candidates. How far the period reaches to both sides of a
candidate is the longest common extension of two places: the depth of their lowest common ancestor in
the suffix tree of the text, and in that of its reversal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import add_columns, text_array


def suffix_tree(codes: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last code is unique.

    For each node: its children by the first code of their edge (none for a leaf), and the stretch of
    ``codes`` on the edge to it. Leaves are made in the order of their suffixes.
    """
    n = len(codes)
    children: list[dict[int, int] | None] = [{}]
    begin, end, link = [0], [0], [0]
    node = edge = length = open_suffixes = 0
    for i, code in enumerate(codes):
        open_suffixes += 1
        unlinked = 0
        while open_suffixes:
            if not length:
                edge = i
            below = children[node].get(codes[edge])
            if below is None:
                children[node][codes[edge]] = len(begin)
                branch = node
            else:
                span = end[below] - begin[below]
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                middle = begin[below] + length
                if codes[middle] == code:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                branch = len(begin)
                children[node][codes[edge]] = branch
                children.append({codes[middle]: below, code: branch + 1})
                begin.append(begin[below])
                end.append(middle)
                link.append(0)
                begin[below] = middle
            children.append(None)
            begin.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = branch
            unlinked = branch if branch != node else 0
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - open_suffixes + 1
    return children, begin, end


class Extensions:
    """How many codes are equal from two places on, in constant time for each pair.

    A tour of the suffix tree visits the leaves in the order of their suffixes. Between two leaves, the
    tour turns at their lowest common ancestor, its least deep node on the way.
    """

    def __init__(self, codes: list[int]) -> None:
        children, begin, end = suffix_tree(codes)
        n = len(codes)
        order, turns, turn = [], [], n
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            if above < turn:
                turn = above
            below = children[node]
            if below is None:
                order.append(n - depth)
                turns.append(turn)
                turn = n
            else:
                for code in sorted(below, reverse=True):
                    child = below[code]
                    stack.append((child, depth, depth + end[child] - begin[child]))
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[order] = np.arange(n)
        least = [np.array(turns, dtype=np.int32)]
        while 2 << len(least) - 1 <= n:
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1], np.append(least[-1][half:], np.full(half, n, np.int32))))
        self.least = np.stack(least)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different places."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)]).astype(np.int64)


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the next smaller one; the length if there is none."""
    out, open_places = np.full(len(values), len(values)), []
    found = out.tolist()
    values = values.tolist()
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return np.array(found, dtype=np.int64)


def runs_of(codes: np.ndarray, shortest: int, exponent: int) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and then period.

    Runs have ``shortest`` codes and ``exponent`` periods at least. The first and the last code must be unique.
    """
    forward, backward = Extensions(codes.tolist()), Extensions(codes[::-1].tolist())
    n = len(codes)
    places = np.arange(n)
    # A longest Lyndon word ends before the next suffix that comes earlier in the order.
    ends = np.concatenate([_next_smaller(forward.rank), _next_smaller(-forward.rank)])
    start = np.tile(places, 2)
    inner = (start > 0) & (ends < n)
    start, period = start[inner], (ends - start)[inner]
    after = forward(start, start + period)
    before = backward(n - start, n - start - period)
    length = before + period + after
    found = length >= np.maximum(shortest, exponent * period)
    runs = np.stack([start - before, period, length], axis=1)[found]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _repetitive(hashes: np.ndarray, owner: np.ndarray, shortest: int, exponent: int) -> np.ndarray:
    """Flags of the words that may lie in a run; all others certainly do not.

    A run holds each of its short word sequences twice or more. Stretches of repeated sequences are
    narrowed down, first within a text and then within themselves, while that halves them.
    """
    size = min(max(shortest, exponent * q) + 1 - 2 * q for q in range(1, shortest + 1))
    at = np.arange(len(hashes))
    while len(at):
        first = np.arange(max(0, len(at) - size + 1))
        last = first + size - 1
        first = first[(at[last] - at[first] == size - 1) & (owner[at[last]] == owner[at[first]])]
        keys = w.stretch_hashes(hashes[at], first, first + size) + w.mix(owner[at[first]].astype(np.uint64))
        kept = w.covered(first[w.repeated(w.mix(keys))[0]], size, len(at))
        before, at = len(at), at[kept]
        owner = owner.copy()
        opens = np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) != 0))[: len(at)]
        owner[at] = np.cumsum(opens)
        if 2 * len(at) > before:
            break
    flags = np.zeros(len(hashes), dtype=bool)
    flags[at] = True
    return flags


def _runs_in(hashes: np.ndarray, found: w.Words, shortest: int, exponent: int) -> np.ndarray:
    """Runs of some texts, with the start as a number among all their words."""
    owner = found.text_of()
    at = np.flatnonzero(_repetitive(hashes, owner, shortest, exponent))
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # Stretches stand in one sequence, with a code of its own between each two, which no run can cross.
    opens = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) != 0)))
    names, codes = np.unique(hashes[at], return_inverse=True)
    fences = len(names) + np.arange(len(opens) + 1)
    where = np.append(np.insert(at, opens, -1), -1)
    codes = np.append(np.insert(codes, opens, fences[:-1]), fences[-1])
    runs = runs_of(codes, shortest, exponent)
    runs[:, 0] = where[runs[:, 0]]
    return runs


def collapse_runs(documents: DataFrame, *, shortest: int = 6, exponent: int = 4) -> DataFrame:
    """Reduce every periodic run of words to its first period.

    Runs have ``shortest`` words and ``exponent`` periods at least, two or more. The result has all rows and columns of
    ``documents``, with ``text`` cut, and adds ``n_words``, ``n_removed`` and ``runs``: ``start``, ``length`` and
    ``period`` of each, in words of the whole text, by start and then period. Columns of these names are
    replaced. A word goes if any run holds it after its first period. White space between the kept words
    stays. Null text has no words and stays null; rows are judged each on their own.
    """

    def step(batch: pa.RecordBatch) -> list:
        texts, totals, removed, runs, per_text = [], [], [], [], []
        for part in w.texts_of(batch["text"]):
            found = w.split(part)
            own = _runs_in(w.word_hashes(part, found), found, shortest, exponent)
            steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
            np.add.at(steps, own[:, 0] + own[:, 2], 1)
            np.subtract.at(steps, own[:, 0] + own[:, 1], 1)
            gone = np.cumsum(steps[:-1]) > 0
            text = found.text_of()
            # A word goes with the white space before it; a run's first period, and so its text's first word, stays.
            edges = np.zeros(len(part.data) + 1, dtype=np.int8)
            np.add.at(edges, found.ends[np.flatnonzero(gone) - 1], 1)
            np.subtract.at(edges, found.ends[gone], 1)
            keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
            texts.append(text_array(part.data[keep], np.concatenate([[0], np.cumsum(part.count(keep))])))
            totals.append(found.counts())
            removed.append(np.bincount(text[gone], minlength=len(part)))
            owner = text[own[:, 0]]
            per_text.append(np.bincount(owner, minlength=len(part)))
            runs.append(own - np.stack([found.bounds[owner], 0 * owner, 0 * owner], axis=1))
        none = [np.zeros(0, np.int64)]
        flat = np.concatenate(runs or [np.zeros((0, 3), np.int64)])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(per_text or none))]).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
        text = pa.concat_arrays(texts) if texts else pa.array([], pa.string())
        if batch["text"].null_count:
            text = pc.if_else(batch["text"].is_valid(), text, pa.scalar(None, pa.string()))
        return [text, np.concatenate(totals or none), np.concatenate(removed or none), pa.ListArray.from_arrays(offsets, items)]

    added = "text string, n_words long, n_removed long, runs array<struct<start: long, length: long, period: long>>"
    names = [c for c in documents.columns if c.lower() not in ("n_words", "n_removed", "runs")]
    cut = add_columns(documents, added, lambda: step)
    return cut.select(*[f"`{c}`" for c in names], "n_words", "n_removed", "runs")


def describe_runs(documents: DataFrame) -> DataFrame:
    """For each document, its number of runs, the longest one, and digests of all runs and of the cut text.

    Of equally long runs, the one that starts first counts, then that with the shorter period.
    """
    cut = collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    best = cut.withColumn("best", longest).withColumns(
        {"length": F.col("best").getField("length"), "period": F.col("best").getField("period")}
    )
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best").getField("start").alias("start"),
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )
