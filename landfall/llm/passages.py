"""Removal of passages that stand at more than one place of a corpus.

A passage counts when a window of ``size`` consecutive words occurs twice or more, in one document
or in several. Three scans of the text find all of them and keep few rows in flight:

1. A count-min sketch. Each window is represented by the smallest hash among its shorter word runs,
   its anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a
   tenth of the positions is counted. Every task counts its own share into the cells of two hash
   rows, and the sums of all shares decide which cells were hit more than once. An anchor's
   estimate is the smaller of its two cells. It never is below the true number, so no repeated
   window is lost.
2. An exact count of the full hashes of those windows whose anchor may be repeated.
3. The removal of the words that repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import CellSet, stored
from landfall.llm.cutting import cut_stretches, row_key

#: Cells in each of the two rows of the sketch, as a power of two: 16 MB of bits for each row.
SKETCH_BITS = 27


def _anchors(hashes: np.ndarray, found: w.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every window, and flags of the windows that bring a new anchor."""
    part = max(1, size // 2)
    starts, _ = w.windows(hashes, found, size)
    runs = w.stretch_hashes(hashes, np.arange(max(0, len(hashes) - part + 1)), np.arange(part, len(hashes) + 1))
    least, reach, width = runs, 1, size - part + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    anchors = least[starts]
    fresh = np.ones(len(starts), dtype=bool)
    # The anchor stays the same run of words unless it changes or has just left the window.
    same = (starts[1:] == starts[:-1] + 1) & (anchors[1:] == anchors[:-1]) & (runs[starts[:-1]] != anchors[:-1])
    fresh[1:] = ~same
    return starts, anchors, fresh


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in each of the two rows."""
    shift = np.uint64(64 - SKETCH_BITS)
    return (w.mix(anchors) >> shift).astype(np.int64), (w.mix(~anchors) >> shift).astype(np.int64)


def _sketch(texts: DataFrame, size: int) -> list[CellSet]:
    """For each row of the sketch, the cells that were counted more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.texts_of(batch["text"]):
                found = w.split(part)
                _, anchors, fresh = _anchors(w.word_hashes(part, found), found, size)
                for row, cells in enumerate(_cells(anchors[fresh])):
                    cells, n = np.unique(cells, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells + (row << SKETCH_BITS)), pa.array(n.astype(np.int64))], ["cell", "n"]
                    )

    sums = texts.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    hit = stored(sums.where("n > 1").select("cell"), "sketch")
    width = 1 << SKETCH_BITS
    return [
        CellSet.collect(hit.where(F.shiftright("cell", SKETCH_BITS) == row).select(F.col("cell") % width), SKETCH_BITS)
        for row in range(2)
    ]


def _suspects(texts: DataFrame, size: int, sketch: list[CellSet]) -> DataFrame:
    """``row_key, start, window`` of each window whose anchor may occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for part in w.texts_of(batch["text"]):
                found = w.split(part)
                hashes = w.word_hashes(part, found)
                starts, anchors, _ = _anchors(hashes, found, size)
                maybe = [row.has(cells) for row, cells in zip(sketch, _cells(anchors), strict=True)]
                starts = starts[maybe[0] & maybe[1]]
                text = found.text_of()[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[part.first + text]),
                        pa.array((starts - found.bounds[text]).astype(np.int32)),
                        pa.array(w.stretch_hashes(hashes, starts, starts + size).view(np.int64)),
                    ],
                    ["row_key", "start", "window"],
                )

    return texts.mapInArrow(run, "row_key long, start int, window long")


def _words(texts: w.Texts) -> tuple[w.Words, np.ndarray]:
    """Words, each with the white space up to the next word of its text."""
    found = w.split(texts)
    until = np.append(found.starts[1:], len(texts.data))
    some = found.counts() > 0
    until[found.bounds[1:][some] - 1] = texts.offsets[1:][some]
    return found, until


def remove_repeated_passages(documents: DataFrame, *, size: int = 35) -> DataFrame:
    """Cut every word that a repeated window of ``size`` words covers, first copies included.

    Windows are judged on the input as it stands. The result has all rows and columns of
    ``documents``, with ``text`` cut, and adds ``n_words`` and ``n_removed``; columns of these names
    are replaced. White space between the kept words stays. Null text has no words and stays null.
    Rows that repeat a document are further places where its words stand, so all are cut.
    """
    texts = documents.select(row_key().alias("row_key"), "text")
    suspects = _suspects(texts, size, _sketch(texts, size))
    repeated = suspects.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    marks = suspects.join(repeated, "window", "left_semi").select("row_key", "start")
    return cut_stretches(documents, marks, size, _words, "n_words", "n_removed")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many words were removed and a digest of the words that are left."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
