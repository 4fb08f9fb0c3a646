"""Erasure of withdrawn members from the landed member exports and the key-value put log.

Nothing is written over the input: the cleaned exports and the cleaned log are new datasets. All
records that stay keep their text, line ends and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.csv_text import csv_lines, field_by_name
from landfall.functions.items import item_key, parse_item
from landfall.session import fresh_dir, load_table
from landfall.sources.landing import USER_PREFIX, split_records, under_prefix


def withdrawn_ids(member_roster: DataFrame) -> DataFrame:
    return member_roster.where(F.col("status") == "withdrawn").select("id").distinct()


def export_records_of(exports: DataFrame, ids: DataFrame) -> DataFrame:
    """Data records that name one of ``ids``: ``id, object_id, record_no``.

    A record names the id in its ``id`` column. One with too few or too many fields may have it
    anywhere, so there each field counts.
    """
    records = split_records(exports, keep=("object_id",))
    whole = F.size("fields") == F.size("header")
    named = F.when(whole, F.array(field_by_name(F.col("header"), F.col("fields"), "id"))).otherwise(F.array_distinct("fields"))
    found = records.select("object_id", "record_no", F.explode(named).alias("id"))
    return found.join(ids, "id", "left_semi").select("id", "object_id", "record_no")


def without_records(exports: DataFrame, removed: DataFrame) -> DataFrame:
    """The exports without the ``removed`` records (``object_id, record_no``), with their new size.

    Only the numbers of removed records are gathered per object; texts stay where they are.
    """
    numbers = removed.groupBy("object_id").agg(F.collect_set(F.col("record_no").cast("int")).alias("_gone"))
    lines = csv_lines(F.col("body"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    body = F.array_join(F.transform(kept, lambda n: F.get(F.col("_lines"), n)), "")
    cut = exports.join(numbers, "object_id", "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines))
    new = cut.withColumn("body", F.when(F.col("_gone").isNull(), F.col("body")).otherwise(body))
    return new.withColumn("size_bytes", F.octet_length("body").cast("bigint")).select(*exports.columns)


def erase_members(objects: DataFrame, puts: DataFrame, ids: DataFrame, target: str) -> DataFrame:
    """Write cleaned copies of the member exports and the put log, and report what was removed.

    Under the new folder ``target``: ``exports``, ``puts``, ``unreadable_puts`` (items that cannot be
    parsed, for review) and ``removed``. Returns ``source, id, removed, places``: records or rows
    removed, and how many objects or puts they were in.
    """
    spark = objects.sparkSession
    exports = under_prefix(objects, USER_PREFIX, (".csv",))
    export_records_of(exports, ids).write.parquet(f"{target}/removed")
    removed = spark.read.parquet(f"{target}/removed")
    without_records(exports, removed).write.parquet(f"{target}/exports")

    keyed = puts.withColumn("_item", parse_item(F.col("item"))).withColumn("id", item_key(F.col("_item")))
    keyed.join(ids, "id", "left_anti").select(*puts.columns).write.parquet(f"{target}/puts")
    keyed.where("_item IS NULL").select(*puts.columns).write.parquet(f"{target}/unreadable_puts")

    in_exports = removed.select(F.lit("user_exports").alias("source"), "id", F.col("object_id").alias("place"))
    in_puts = keyed.join(ids, "id", "left_semi").select(F.lit("kv_puts").alias("source"), "id", F.col("put_id").alias("place"))
    return in_exports.unionByName(in_puts).groupBy("source", "id").agg(
        F.count(F.lit(1)).alias("removed"), F.countDistinct("place").alias("places")
    )


def run_erase_withdrawn_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erase_members(
        load_table(spark, tables_dir, "landing_objects"),
        load_table(spark, tables_dir, "kv_puts"),
        withdrawn_ids(load_table(spark, tables_dir, "member_roster")),
        fresh_dir(spark, "erase-members"),
    )
