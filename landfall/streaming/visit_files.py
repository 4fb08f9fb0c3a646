"""Landed visit files as one compact dataset, while further files keep landing.

Each micro-batch writes the records of its files to a folder of its own. A merge replaces all folders of the
moment by one with few large files and drops records of replaced uploads. Readers take the set of folders as it
stands, so they see each record once, whether or not a merge is under way.

Every upload also leaves one row without a record, its mark. The newest mark of a key decides which
upload counts, even if that one is empty, so the order in which files arrive makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.csv_text import csv_fields, csv_records, field_by_name
from landfall.sinks.folders import FolderSet
from landfall.streaming.changelog import file_stream

FILE_COLUMNS = ["visit_date", "week_name", "visit_hour", "visit_count", "store_code"]
_UPLOAD = ["bucket", "object_key", "uploaded_at", "object_id"]
#: ``record_no`` is 0 for the mark of an upload; ``unfit`` holds a record that does not fit its header.
_ROWS = (
    "bucket string, object_key string, uploaded_at timestamp_ntz, object_id long, record_no int, unfit string, "
    + ", ".join(f"{c} string" for c in FILE_COLUMNS)
)


def file_rows(objects: DataFrame) -> DataFrame:
    """The mark and the records of each upload, with text as landed and empty fields as null."""
    split = objects.select(*_UPLOAD, csv_records(F.col("body")).alias("records"))
    headed = split.withColumn("header", csv_fields(F.get("records", F.lit(0))))
    # The header's own row, or that of an empty file, serves as the mark.
    rows = headed.select(*_UPLOAD, "header", F.posexplode_outer("records").alias("at", "record"))
    rows = rows.withColumns({"record_no": F.coalesce("at", F.lit(0)), "fields": csv_fields(F.col("record"))})
    data, fits = F.col("record_no") > 0, F.size("fields") == F.size("header")
    values = [F.when(data & fits, F.nullif(field_by_name(F.col("header"), F.col("fields"), c), F.lit(""))) for c in FILE_COLUMNS]
    return rows.select(
        *_UPLOAD, "record_no", F.when(data & ~fits, F.col("record")).alias("unfit"),
        *[v.alias(c) for v, c in zip(values, FILE_COLUMNS, strict=True)],
    )


def start_visit_file_rows(
    spark: SparkSession, source: str, schema: StructType, checkpoint: str, target: str, *, files_per_batch: int | None = None
) -> None:
    """Take in all files that have landed in ``source`` since the last call with this checkpoint.

    A batch that is repeated after a stop is skipped if its folder is part of the dataset already.
    """
    rows = FolderSet(spark, target)

    def write(batch: DataFrame, number: int) -> None:
        label = f"batch {number}"
        if not rows.had(label):
            folder = rows.new_folder()
            file_rows(batch).write.parquet(folder)
            rows.replace({folder: label})

    stream = file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(write)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _current(rows: DataFrame) -> DataFrame:
    """Rows of the newest upload of each key; of equally new ones, that with the larger ``object_id``."""
    marks = rows.where("record_no = 0").groupBy("bucket", "object_key")
    newest = marks.agg(F.max(F.struct("uploaded_at", "object_id")).alias("v")).select("v.object_id")
    return rows.join(newest, "object_id", "left_semi").select(*_UPLOAD, "record_no", "unfit", *FILE_COLUMNS)


def merge_visit_file_rows(spark: SparkSession, target: str) -> None:
    """Replace all folders by one. Batches that are written meanwhile stay as they are until the next merge.

    One merge at a time; it may run beside the stream. A merge that stops midway changes nothing.
    """
    rows = FolderSet(spark, target)
    merged = [folder for folders in rows.labels().values() for folder in folders]
    if len(merged) > 1:
        folder = rows.new_folder()
        # Rebalancing makes files of the session's advisory partition size.
        _current(rows.read(_ROWS, merged)).hint("rebalance").write.parquet(folder)
        rows.replace({folder: "merged"}, merged)


def visit_file_records(spark: SparkSession, target: str) -> DataFrame:
    """All records of the current uploads that fit their header; repeated records are repeated rows."""
    current = _current(FolderSet(spark, target).read(_ROWS))
    return current.where("record_no > 0 AND unfit IS NULL").select("object_key", "object_id", *FILE_COLUMNS)


def unfit_visit_records(spark: SparkSession, target: str) -> DataFrame:
    """Records of the current uploads that have more or fewer fields than their header."""
    return _current(FolderSet(spark, target).read(_ROWS)).where("unfit IS NOT NULL").select(
        "object_key", "object_id", "record_no", F.col("unfit").alias("record")
    )
