"""Quality rules: fixed limits on simple counts, then a calibrated classifier.

The classifier is a logistic regression over hashed word and character n-grams. An n-gram's feature
is its share of the text's n-grams, so long and short texts are judged alike. Its log-odds are then
calibrated on labelled rows that it was not fitted on.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import add_columns
from landfall.llm.fitting import fit_in_one_task, labelled_sample

#: Hash buckets of word n-grams, and as many again for character n-grams, as a power of two.
BUCKET_BITS = 17
#: Bytes in a character n-gram.
GRAM = 4
#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 3
_SYMBOLS = w.byte_set(b"#*$%&|<>")
_GAPS = w.byte_set(w.WHITE_SPACE)
_NEWLINE = w.byte_set(b"\n")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(texts: w.Texts, found: w.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The figures that the fixed rules look at, for each text."""
    inside = ~_GAPS[texts.data] & ((texts.data & 0xC0) != 0x80)
    lines = w.split(texts, _NEWLINE)
    worded = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    salt = w.mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    line_keys = w.word_hashes(texts, lines) ^ salt[lines.text_of()]
    _, copies = w.repeated(line_keys[worded])
    starts, keys = w.windows(hashes, found, WINDOW)
    twice, _ = w.repeated(keys ^ salt[found.text_of()[starts]])
    again = w.covered(starts[twice], WINDOW, len(hashes))
    n = len(texts)
    return {
        "n_words": found.counts(),
        "word_chars": texts.count(inside),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(lines.text_of()[worded][copies], minlength=n),
        "n_repeat_words": np.bincount(found.text_of()[again], minlength=n),
    }


def features(texts: w.Texts, found: w.Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text and bucket of each n-gram: single words, pairs of words, and characters."""
    shift, own = np.uint64(64 - BUCKET_BITS), found.text_of()
    starts, pairs = w.windows(hashes, found, 2)
    units = np.concatenate([own, own[starts]]), (np.concatenate([hashes, pairs]) >> shift).astype(np.int32)
    grams = np.zeros(max(0, len(texts.data) - GRAM + 1), dtype=np.uint32)
    for k in range(GRAM):
        grams |= texts.data[k : k + len(grams)].astype(np.uint32) << np.uint32(8 * k)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    room = np.maximum(np.diff(texts.offsets) - GRAM + 1, 0)
    within = np.repeat(np.arange(len(texts)), room)
    at = np.arange(len(within)) - np.repeat(np.cumsum(room) - room, room) + np.repeat(texts.offsets[:-1], room)
    return [units, (within, grams[at].astype(np.int32) + (1 << BUCKET_BITS))]


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def dump(self) -> bytes:
        np.savez(out := io.BytesIO(), weights=self.weights, rest=[self.bias, self.slope, self.shift])
        return out.getvalue()

    @staticmethod
    def load(raw: bytes) -> Model:
        parts = np.load(io.BytesIO(raw))
        return Model(parts["weights"], *map(float, parts["rest"]))

    def log_odds(self, kinds: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        total = np.full(n, self.bias)
        for text, bucket in kinds:
            total += np.bincount(text, self.weights[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1)
        return total

    def probability(self, kinds: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(kinds, n) + self.shift, -30, 30)))


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds into probabilities, by Newton steps on smoothed labels."""
    good = label.sum()
    if not len(label) or good in (0, len(label)):
        return 1.0, 0.0
    target = np.where(label > 0, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    at = np.array([1.0, 0.0])
    columns = np.stack([score, np.ones_like(score)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ at, -30, 30)))
        bend = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, columns.T @ (p - target) + 1e-3 * (at - [1, 0]))
        at = at - np.clip(step, -1, 1)
    return float(max(at[0], 1e-3)), float(at[1])


def fit(sample: pa.Table, *, epochs: int = 15, rate: float = 0.3) -> bytes:
    """Fit on four fifths of the sample by stochastic gradients, and calibrate on the rest."""
    label = sample["label"].to_numpy().astype(np.float64)
    kinds = [([], []), ([], [])]
    for part in w.texts_of(sample["text"]):
        found = w.split(part)
        for (texts, buckets), (text, bucket) in zip(
            kinds, features(part, found, w.word_hashes(part, found)), strict=True
        ):
            texts.append((text + part.first).astype(np.int32))
            buckets.append(bucket)
    none = [np.zeros(0, np.int32)]
    kinds = [(np.concatenate(a or none), np.concatenate(b or none)) for a, b in kinds]
    kinds = [(text[o := np.argsort(text, kind="stable")], bucket[o]) for text, bucket in kinds]
    bounds = [np.searchsorted(text, np.arange(len(label) + 1)) for text, _ in kinds]
    test = np.arange(len(label)) % 5 == 4
    draw = np.random.default_rng(1)
    model = Model(np.zeros(2 << BUCKET_BITS), 0.0, 1.0, 0.0)
    grown = np.full(len(model.weights), 1e-6)
    for _ in range(epochs):
        order = draw.permutation(np.flatnonzero(~test))
        for first in range(0, len(order), 256):
            batch = order[first : first + 256]
            some = [_take(kind, bound, batch) for kind, bound in zip(kinds, bounds, strict=True)]
            error = 1 / (1 + np.exp(-np.clip(model.log_odds(some, len(batch)), -30, 30))) - label[batch]
            for text, bucket in some:
                each = error / np.maximum(np.bincount(text, minlength=len(batch)), 1) / len(batch)
                slope = np.bincount(bucket, each[text], len(grown))
                grown += slope**2
                model.weights[:] -= rate * slope / np.sqrt(grown)
            model = model._replace(bias=model.bias - 0.1 * float(error.mean()))
    score = model.log_odds(kinds, len(label))[test]
    slope, shift = _calibrate(score, label[test])
    return model._replace(weights=model.weights.astype(np.float32), slope=slope, shift=shift).dump()


def _take(kind: tuple[np.ndarray, np.ndarray], bounds: np.ndarray, batch: np.ndarray):
    lengths = bounds[batch + 1] - bounds[batch]
    at = np.arange(lengths.sum()) + np.repeat(bounds[batch] - (np.cumsum(lengths) - lengths), lengths)
    return np.repeat(np.arange(len(batch)), lengths), kind[1][at]


def train(documents: DataFrame, labels: DataFrame, *, max_documents: int = 4000) -> bytes:
    """Fit a model on at most ``max_documents`` labelled documents (``labels``: doc_id, quality)."""
    return fit_in_one_task(labelled_sample(documents, labels, "quality", max_documents), fit)


def assess_quality(
    documents: DataFrame,
    model: bytes,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the counts of ``COUNTS``, ``base_failed``, ``probability`` and ``kept`` to each document.

    A document fails the base rules with fewer than ``min_words`` words, or when more than
    ``max_repeat_percent`` of its words stand in repeated windows of three words. Of the others, those
    are kept whose calibrated probability of good quality reaches ``min_probability``. Null text
    counts as no words. All rows and columns stay; a column of an added name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = Model.load(shared.value)

        def step(batch: pa.RecordBatch) -> list:
            parts = []
            for part in w.texts_of(batch["text"]):
                found = w.split(part)
                hashes = w.word_hashes(part, found)
                figures = counts(part, found, hashes)
                parts.append(
                    [*(figures[c] for c in COUNTS), fitted.probability(features(part, found, hashes), len(part))]
                )
            if not parts:
                return [np.zeros(0, np.int64) for _ in COUNTS] + [np.zeros(0)]
            return [np.concatenate(x) for x in zip(*parts, strict=True)]

        return step

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", probability double"
    scored = add_columns(documents, schema, start)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with a model fitted on the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return assess_quality(documents, model).select("doc_id", *COUNTS, "base_failed", "kept", "probability")
