"""CSV exports that land in a bucket, read from a table of objects with their content.

The objects table has one row per uploaded object (``object_id``, ``bucket``, ``object_key``,
``uploaded_at``, ``size_bytes``, ``body``). Records are split out of ``body`` with Spark
expressions, so each object is parsed by the task that holds it and no file is staged.

Columns are located through each file's own header, so files whose headers differ in order or
width line up by name. Only the distinct headers (a few short strings) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.csv_text import csv_fields, csv_records, field_by_name

USER_PREFIX = "user/"
STORE_MASTER_PREFIX = "store-master/"


def current_versions(objects: DataFrame) -> DataFrame:
    """Latest upload of each (bucket, object_key); equal upload times go to the larger object_id.

    The choice is made on the small key columns, then the bodies are kept with a semi-join, so
    object content crosses the network at most once.
    """
    latest = objects.groupBy("bucket", "object_key").agg(
        F.max(F.struct("uploaded_at", "object_id")).alias("_v")
    )
    return objects.join(latest.select(F.col("_v.object_id").alias("object_id")), "object_id", "left_semi")


def under_prefix(objects: DataFrame, prefix: str, suffixes: Sequence[str] = ()) -> DataFrame:
    """Objects whose key starts with ``prefix`` and, when given, ends with one of ``suffixes``."""
    cond = F.col("object_key").startswith(prefix)
    if suffixes:
        ends = F.lit(False)
        for s in suffixes:
            ends = ends | F.col("object_key").endswith(s)
        cond = cond & ends
    return objects.where(cond)


def split_records(objects: DataFrame, keep: Sequence[str] = ("object_id", "object_key")) -> DataFrame:
    """One row per data record: ``keep`` columns, ``header`` (field names), ``record_no``
    (1 = first record after the header), ``record`` (raw text) and ``fields`` (values).

    Empty objects and header-only objects give no rows.
    """
    recs = objects.select(*keep, csv_records(F.col("body")).alias("_recs"))
    body_recs = F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    exploded = recs.select(
        *keep,
        csv_fields(F.get(F.col("_recs"), 0)).alias("header"),
        F.posexplode(body_recs).alias("_pos", "record"),
    )
    return exploded.select(
        *keep,
        "header",
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        "record",
        csv_fields(F.col("record")).alias("fields"),
    )


def object_headers(objects: DataFrame, keep: Sequence[str] = ("object_id", "object_key")) -> DataFrame:
    """One row per non-empty object: ``keep`` columns, ``header`` (field names) and ``records``
    (data records after the header)."""
    recs = objects.select(*keep, csv_records(F.col("body")).alias("_recs")).where(F.size("_recs") > 0)
    return recs.select(
        *keep,
        csv_fields(F.get(F.col("_recs"), 0)).alias("header"),
        (F.size("_recs") - 1).cast("bigint").alias("records"),
    )


def distinct_headers(objects: DataFrame) -> list[list[str]]:
    """The distinct headers among the objects (metadata only)."""
    rows = object_headers(objects, keep=()).select("header").distinct().collect()
    return sorted([list(r.header) for r in rows if r.header is not None])


def align_columns(records: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Values of ``columns`` for each record, looked up by name in the record's header.

    A column the header lacks, or a record too short to reach it, gives null.
    """
    return records.select(
        *keep, *[field_by_name(F.col("header"), F.col("fields"), c).alias(c) for c in columns]
    )


def read_landed_csv(
    objects: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    align_by_name: bool = False,
    keep: Sequence[str] = ("object_id", "object_key"),
) -> DataFrame:
    """All data records of the objects as string columns.

    Without ``align_by_name`` every object must carry the same header, else ``ValueError`` is
    raised instead of lining values up by position. With it, columns are matched by name and a
    column an object lacks is null. ``columns`` defaults to the union of the header names, in the
    order they first appear.
    """
    if not align_by_name or columns is None:
        headers = distinct_headers(objects)
        if not align_by_name and len(headers) > 1:
            raise ValueError(f"objects carry differing CSV headers: {[','.join(h) for h in headers]}")
        if columns is None:
            columns = []
            for h in headers:
                columns.extend(n for n in h if n not in columns)
    return align_columns(split_records(objects, keep), columns, keep)
