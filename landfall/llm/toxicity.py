"""Toxicity scores from a factorization machine over hashed terms.

Terms are the lower-cased words of a text and the first bytes of its longer words, so that forms of
one stem share a term. Besides a weight for each term, the model has a short vector for each, and
the inner product of two vectors weighs that pair. It can thus learn that an insult next to the
mention of a group counts for more than either alone.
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

#: Hash buckets of terms, as a power of two.
BUCKET_BITS = 22
STEM_BYTES = 5
_LOWER = w.lower_case()
#: ASCII that is neither letter nor digit separates terms.
_PUNCTUATION = w.byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))


class Machine(NamedTuple):
    """``rows`` maps a bucket to its line in ``weights`` and ``factors``; line 0 is for unknown terms."""

    bias: float
    rows: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def dump(self) -> bytes:
        known = np.flatnonzero(self.rows).astype(np.uint32)
        np.savez(out := io.BytesIO(), bias=self.bias, known=known, weights=self.weights, factors=self.factors)
        return out.getvalue()

    @staticmethod
    def load(raw: bytes) -> Machine:
        parts = np.load(io.BytesIO(raw))
        rows = np.zeros(1 << BUCKET_BITS, dtype=np.int32)
        rows[parts["known"]] = np.arange(1, len(parts["known"]) + 1)
        return Machine(float(parts["bias"]), rows, parts["weights"], parts["factors"])


def terms(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every term, repeats included."""
    found = w.split(texts, _PUNCTUATION)
    codes = w.mix(_LOWER.astype(np.uint64) + np.uint64(1))[texts.data]
    whole = w.stretch_hashes(codes, found.starts, found.ends)
    long = np.flatnonzero(found.ends - found.starts > STEM_BYTES)
    stems = w.mix(w.stretch_hashes(codes, found.starts[long], found.starts[long] + STEM_BYTES))
    text = found.text_of()
    shift = np.uint64(64 - BUCKET_BITS)
    return np.concatenate([text, text[long]]), (np.concatenate([whole, stems]) >> shift).astype(np.int64)


def _distinct(text: np.ndarray, term: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text * size + term)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return np.divmod(keys, size)


def margins(bias: float, weights: np.ndarray, factors: np.ndarray, text: np.ndarray, term: np.ndarray, n: int):
    """Log-odds of ``n`` texts from their distinct terms, with the summed factors of each text."""
    own = factors[term]
    sums = np.stack([np.bincount(text, own[:, k], n) for k in range(factors.shape[1])], axis=1)
    pairs = (sums**2).sum(axis=1) - np.bincount(text, (own**2).sum(axis=1), n)
    return bias + np.bincount(text, weights[term], n) + pairs / 2, sums


def fit(
    sample: pa.Table, *, size: int = 4, epochs: int = 30, rate: float = 0.2, decay: float = 1e-5, lean: float = 5.0
) -> bytes:
    """Fit by stochastic gradients with per-term step sizes.

    A term enters the model if its share of toxic texts differs from that of all texts by ``lean``
    standard errors; the many others would add up to noise in long texts. Terms that tell nothing
    alone enter too if the first model errs where two of them meet, and the model is then fitted
    again. Without labels, scores are 0.5.
    """
    label = sample["label"].to_numpy().astype(np.float64)
    text, bucket = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in w.texts_of(sample["text"]):
        a, b = _distinct(*terms(part), 1 << BUCKET_BITS)
        text.append(a + part.first)
        bucket.append(b)
    text, bucket = np.concatenate(text), np.concatenate(bucket)
    seen = np.bincount(bucket, minlength=1 << BUCKET_BITS)
    marked = np.bincount(bucket, label[text], minlength=1 << BUCKET_BITS)
    share = label.mean() if len(label) else 0.5
    known = np.flatnonzero((marked - share * seen) ** 2 > lean**2 * (share * (1 - share) * seen + 1))
    machine = _descend(label, text, bucket, known, size, epochs, rate, decay)
    paired = telling_pairs(label - _fitted(machine, text, bucket, len(label)), text, bucket, lean)
    more = np.union1d(known, paired)
    if len(more) > len(known):
        machine = _descend(label, text, bucket, more, size, epochs, rate, decay)
    return machine.dump()


def telling_pairs(error: np.ndarray, text: np.ndarray, bucket: np.ndarray, lean: float, block: int = 512) -> np.ndarray:
    """Terms of the pairs in whose texts the mean ``error`` is off by ``lean`` standard errors.

    Only terms of enough texts that are taken for harmless by mistake can form such a pair. Pairs are
    counted as products of blocks of the text-term matrix, so memory grows with the terms, not their pairs.
    """
    missed = error > 0.5
    seen = np.bincount(bucket[missed[text]], minlength=1 << BUCKET_BITS)
    some = np.flatnonzero(seen > lean)
    if not len(some):
        return some
    column = np.full(1 << BUCKET_BITS, -1)
    column[some] = np.arange(len(some))
    column = column[bucket]
    text, column = text[column >= 0], column[column >= 0]
    bounds = np.searchsorted(text, np.arange(0, len(error) + block, block))
    error = (error - error.mean()).astype(np.float32)
    spread, found = float((error**2).mean()), np.zeros(len(some), dtype=bool)
    for first in range(0, len(some), block):
        width = min(block, len(some) - first)
        sums = np.zeros((2 * width, len(some)), dtype=np.float32)
        for k, (since, until) in enumerate(zip(bounds[:-1], bounds[1:])):
            has = np.zeros((min(block, len(error) - k * block), len(some)), dtype=np.float32)
            has[text[since:until] - k * block, column[since:until]] = 1
            own = has[:, first : first + width]
            sums += np.hstack([own * error[k * block : k * block + len(has), None], own]).T @ has
        telling = sums[:width] ** 2 > lean**2 * (spread * sums[width:] + 1)
        found |= telling.any(axis=0)
    return some[found]


def _fitted(machine: Machine, text: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
    """Probabilities of ``n`` texts from their distinct buckets."""
    term = machine.rows[bucket].astype(np.int64)
    score, _ = margins(machine.bias, machine.weights, machine.factors, text[term > 0], term[term > 0], n)
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _descend(label, text, bucket, known, size: int, epochs: int, rate: float, decay: float) -> Machine:
    """Fit weights and factors of the ``known`` buckets."""
    share = label.mean() if len(label) else 0.5
    rows = np.zeros(1 << BUCKET_BITS, dtype=np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    term = rows[bucket]
    text, term = text[term > 0], term[term > 0]
    draw = np.random.default_rng(1)
    weights = np.zeros(len(known) + 1)
    factors = draw.normal(0, 0.01, (len(known) + 1, size))
    factors[0] = 0
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    grown_w, grown_f = np.full(len(weights), 1e-3), np.full(factors.shape, 1e-3)
    bounds = np.searchsorted(text, np.arange(len(label) + 1))
    for _ in range(epochs):
        order = draw.permutation(len(label))
        for first in range(0, len(order), 128):
            batch = order[first : first + 128]
            lengths = bounds[batch + 1] - bounds[batch]
            own = np.repeat(np.arange(len(batch)), lengths)
            at = np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            used, line = np.unique(term[at + np.repeat(bounds[batch], lengths)], return_inverse=True)
            score, sums = margins(bias, weights[used], factors[used], own, line, len(batch))
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label[batch]
            slope = np.bincount(line, error[own], len(used)) / len(batch) + decay * weights[used]
            grown_w[used] += slope**2
            step = error[own, None] * (sums[own] - factors[used][line])
            bend = np.stack([np.bincount(line, step[:, k], len(used)) for k in range(size)], axis=1) / len(batch)
            bend += decay * factors[used]
            grown_f[used] += bend**2
            weights[used] -= rate * slope / np.sqrt(grown_w[used])
            factors[used] -= rate / 4 * bend / np.sqrt(grown_f[used])
            bias -= rate * float(error.mean())
    return Machine(bias, rows, weights.astype(np.float32), factors.astype(np.float32))


def probabilities(machine: Machine, column: pa.Array) -> np.ndarray:
    """Probability of being toxic for each text of a column."""
    out = np.empty(len(column))
    for part in w.texts_of(column):
        text, bucket = terms(part)
        term = machine.rows[bucket].astype(np.int64)
        text, term = _distinct(text[term > 0], term[term > 0], len(machine.weights))
        score, _ = margins(machine.bias, machine.weights, machine.factors, text, term, len(part))
        out[part.first : part.first + len(part)] = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return out


def train(documents: DataFrame, labels: DataFrame, *, max_documents: int = 10_000) -> bytes:
    """Fit a machine on at most ``max_documents`` labelled documents (``labels``: doc_id, toxic)."""
    return fit_in_one_task(labelled_sample(documents, labels, "toxic", max_documents), fit)


def score_toxicity(documents: DataFrame, model: bytes) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is toxic, to each document.

    The whole text counts, whatever its length. Null and empty texts have no terms, so the model's
    bias alone scores them. All rows and columns stay; an existing ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        machine = Machine.load(shared.value)
        return lambda batch: [probabilities(machine, batch["text"])]

    return add_columns(documents, "score double", start)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has seen no label of the held-out fifth of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = train(documents, labels.where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
