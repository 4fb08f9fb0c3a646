"""Removal of runs of lines that an earlier document, or an earlier part of the same one, has already.

A run counts by its text: it needs enough lines or enough characters, so one long line is a run too.
The maximal repeated runs can have any length, but need not be searched for as such. For each line,
take the shortest run that begins there and counts, and the shortest one that ends there. Whether a
run counts depends on its lines alone, so every copy of it is cut out in the same way, and equal runs
meet under one hash.

These shortest runs add up to exactly the maximal ones. Take a line inside a maximal run. If the part
up to this line counts, the shortest run that ends here lies within it. If not, the shortest run
that begins at the first line reaches beyond this one. Either way the line is covered by a shortest
run with an earlier copy, and no shortest run with an earlier copy reaches beyond a maximal one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import stored
from landfall.llm.cutting import cut_stretches, row_key

_NEWLINE = w.byte_set(b"\n")


def _lines(texts: w.Texts) -> tuple[w.Words, np.ndarray]:
    """Lines that hold a word, each with its line end."""
    lines, found = w.split(texts, _NEWLINE), w.split(texts)
    worded = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    starts, ends = lines.starts[worded], lines.ends[worded]
    limit = np.repeat(texts.offsets[1:], np.diff(np.searchsorted(starts, texts.offsets)))
    return w.Words(starts, ends, np.searchsorted(starts, texts.offsets)), np.minimum(ends + 1, limit)


def _shortest_runs(texts: w.Texts, lines: w.Words, size: int, characters: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of each shortest run of ``size`` lines or of ``characters`` in its lines."""
    # Bytes that continue a character don't count.
    sums = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    text = np.concatenate([[0], np.cumsum(sums[lines.ends] - sums[lines.starts])])
    at, bounds, of = np.arange(len(lines.starts)), lines.bounds, lines.text_of()
    until = np.minimum(at + size, np.searchsorted(text, text[:-1] + characters))
    since = np.maximum(at + 1 - size, np.searchsorted(text, text[1:] - characters, "right") - 1)
    ahead, back = until <= bounds[of + 1], since >= bounds[of]
    runs = np.concatenate([at[ahead] * len(text) + until[ahead], since[back] * len(text) + at[back] + 1])
    return np.divmod(np.unique(runs), len(text))


def _runs(documents: DataFrame, size: int, characters: int) -> DataFrame:
    """``row_key, doc_id, start, length, run`` of each shortest run; equal runs have equal numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["text"]):
                lines, _ = _lines(part)
                first, end = _shortest_runs(part, lines, size, characters)
                text = lines.text_of()[first]
                rows = pa.array(part.first + text)
                numbers = w.stretch_hashes(w.word_hashes(part, lines), first, end).view(np.int64)
                at, length = (first - lines.bounds[text]).astype(np.int32), (end - first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["row_key"].take(rows), batch["doc_id"].take(rows), pa.array(at), pa.array(length), pa.array(numbers)],
                    ["row_key", "doc_id", "start", "length", "run"],
                )

    texts = documents.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "row_key long, doc_id long, start int, length int, run long")


def remove_repeated_lines(documents: DataFrame, *, size: int = 3, characters: int = 50) -> DataFrame:
    """Cut all runs of lines that stand earlier already, whole and whatever their length; the first copy stays.

    A run needs ``size`` lines or, in fewer lines, ``characters`` of text without line ends; shorter
    ones are common phrases. Lines are equal if all their characters are. Lines without a word count
    for nothing and stay. Documents come in the order of their ids, those without id first. The
    result has all rows and columns, with ``text`` cut, and adds ``n_lines`` and ``n_removed``;
    columns of these names are replaced. Null text stays null. Rows that repeat both id and text
    count as one document.
    """
    runs = _runs(documents, size, characters)
    # Most runs have no copy; a plain count drops them before places are compared.
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    runs = stored(runs.join(shared, "run"), "line-runs")
    place = F.struct("doc_id", "row_key", "start")
    first = runs.groupBy("run").agg(F.min(place).alias("first"))
    copies = runs.join(first, "run").where(~place.eqNullSafe(F.col("first")))
    marks = copies.select("row_key", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("start"))
    return cut_stretches(documents, marks, 1, _lines, "n_lines", "n_removed")


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many lines were removed and a digest of the text that is left."""
    cut = remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_removed", F.char_length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
