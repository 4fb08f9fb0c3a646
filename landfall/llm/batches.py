"""Helpers for steps that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.session import fresh_dir

Step = Callable[[pa.RecordBatch], list]


def add_columns(frame: DataFrame, added: str, start: Callable[[], Step]) -> DataFrame:
    """Append columns computed from Arrow batches; a column of the same name is replaced.

    ``start`` runs once in each task and returns the function that turns a batch into the new
    columns, in the order of the ``added`` schema.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [k for k, f in enumerate(frame.schema) if f.name.lower() not in names]
    schema = StructType([frame.schema[k] for k in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            columns = [batch.column(k) for k in kept] + [_array(x) for x in step(batch)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return frame.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from its bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2]).cast(pa.string())


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are ``lengths`` consecutive items of ``data``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths * data.itemsize, out=offsets[1:])
    data = np.ascontiguousarray(data).view(np.uint8)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    ).cast(pa.binary())


def stored(frame: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that later steps, and repeats after a
    lost executor, start from the files."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def cell(column, bits: int):
    """The cell from 0 to ``2**bits - 1`` of a 64-bit hash column."""
    return F.shiftrightunsigned(column, 64 - bits)


class CellSet:
    """A set of cells as one bit each. Its size depends on ``bits`` alone, so it may be broadcast."""

    def __init__(self, spark: SparkSession, raw: bytes) -> None:
        self.raw = spark.sparkContext.broadcast(raw)

    @staticmethod
    def collect(cells: DataFrame, bits: int) -> CellSet:
        """Build from a one-column frame of cells; executors merge the bits in blocks of 4 KB."""
        at = F.col(cells.columns[0]) + 1
        blocks = cells.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("set")
        )
        out = np.zeros(max(1 << bits >> 3, 4096), dtype=np.uint8)
        for row in blocks.toLocalIterator():
            first = (row["block"] - 1) * 4096
            out[first : first + 4096] = np.frombuffer(row["set"], dtype=np.uint8)
        return CellSet(cells.sparkSession, out.tobytes())

    def __getstate__(self):
        return self.raw

    def __setstate__(self, raw) -> None:
        self.raw = raw

    def has(self, cells: np.ndarray) -> np.ndarray:
        """Which of the cells are in the set."""
        bits = np.frombuffer(self.raw.value, dtype=np.uint8)
        return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
