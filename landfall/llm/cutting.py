"""Removal of marked stretches of words or lines from texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import words as w
from landfall.llm.batches import add_columns, text_array

#: Splits texts into units and tells where the bytes end that go with each.
Units = Callable[[w.Texts], tuple[w.Words, np.ndarray]]


def row_key() -> Column:
    """The number by which marks find their text again; rows equal in id and text share it."""
    return F.xxhash64("doc_id", "text")


def cut_stretches(documents: DataFrame, marks: DataFrame, size: int, units: Units, total: str, removed: str) -> DataFrame:
    """Cut ``size`` units from each marked one on.

    ``marks`` has ``row_key`` and ``start``, a unit's number in its text. ``text`` is replaced, and the
    columns ``total`` and ``removed`` count units. Null text stays null.
    """
    starts = marks.groupBy("row_key").agg(F.collect_set("start").alias("starts"))
    # Columns go by numbers on the way, so that none can have the name of a helper column.
    names = {c: "text" if c.lower() == "text" else f"own_{i}" for i, c in enumerate(documents.columns)}
    keyed = documents.select(row_key().alias("row_key"), *[F.col(f"`{c}`").alias(k) for c, k in names.items()])
    cut = add_columns(
        keyed.join(starts, "row_key", "left"),
        "text string, n_units long, n_cut long",
        lambda: lambda batch: _cut(batch, size, units),
    )
    kept = [F.col(k).alias(c) for c, k in names.items() if c.lower() not in (total, removed)]
    return cut.select(*kept, F.col("n_units").alias(total), F.col("n_cut").alias(removed))


def _cut(batch: pa.RecordBatch, size: int, units: Units) -> list:
    lengths = batch["starts"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marked = batch["starts"].flatten().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(lengths)])
    none = [np.zeros(0, np.int64)]
    kept, total, gone = [], [], []
    for part in w.texts_of(batch["text"]):
        found, until = units(part)
        rows = slice(part.first, part.first + len(part))
        own = marked[first[rows.start] : first[rows.stop]] + np.repeat(found.bounds[:-1], lengths[rows])
        removed = w.covered(own, size, len(found.starts))
        steps = np.zeros(len(part.data) + 1, dtype=np.int8)
        np.add.at(steps, found.starts[removed], 1)
        np.subtract.at(steps, until[removed], 1)
        keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
        kept.append(text_array(part.data[keep], np.concatenate([[0], np.cumsum(part.count(keep))])))
        total.append(found.counts())
        gone.append(np.bincount(found.text_of()[removed], minlength=len(part)))
    text = pa.concat_arrays(kept) if kept else pa.array([], pa.string())
    if batch["text"].null_count:
        text = pc.if_else(batch["text"].is_valid(), text, pa.scalar(None, pa.string()))
    return [text, np.concatenate(total or none), np.concatenate(gone or none)]
