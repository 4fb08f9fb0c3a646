"""Shared steps for classifiers that are fitted on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_SAMPLE = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """``text, label`` of at most ``max_documents`` labelled documents, drawn by a hash of their id.

    The draw depends on the ids alone, so a rerun fits the same model. A document labelled more than
    once has its largest label; rows without id or label are left out.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    marks = marks.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    drawn = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # At most max_documents ids are broadcast.
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Run ``fit`` over a bounded sample inside one task; only the finished model reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        table = pa.Table.from_batches(parts) if parts else EMPTY_SAMPLE
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit(table)], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "text")
    row = ordered.mapInArrow(run, "model binary").first()
    # Spark runs no task at all for a sample that it knows to be empty.
    return row["model"] if row else fit(EMPTY_SAMPLE)
