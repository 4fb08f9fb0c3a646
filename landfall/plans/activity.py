"""Distinct active members over any span of days, from one stored summary for each day.

A summary holds a sketch of the day's members. Sketches can be merged, and merging one twice does no harm.
So sketches of 1, 2, 4, 8 and more days up to each day are enough: any span is the union of two of them that may
overlap. The put log is read once, when a day is taken in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import fresh_dir, load_table
from landfall.sinks.folders import FolderSet
from landfall.sources.items import valid_puts

#: Sketches have 2**14 cells of up to a byte; a count is mostly within one percent.
SKETCH_BITS = 14
_DAY = "table_name string, day date, puts long, members binary"


def take_in_days(puts: DataFrame, path: str) -> None:
    """Store the summaries of all days in ``puts`` below ``path``.

    A day comes whole; if it comes again, its new summary replaces the old one. Copies of a put count once.
    """
    days = FolderSet(puts.sparkSession, path)
    once = valid_puts(puts).select("table_name", F.to_date("put_at").alias("day"), "put_id", "Id").distinct()
    summaries = once.groupBy("table_name", "day").agg(
        F.count("put_id").alias("puts"), F.hll_sketch_agg("Id", SKETCH_BITS).alias("members")
    )
    folder, held = days.new_folder(), days.labels()
    summaries.withColumn("of", F.col("day")).repartition("of").write.partitionBy("of").parquet(folder)
    taken = [str(r.day) for r in puts.sparkSession.read.schema(_DAY).parquet(folder).select("day").distinct().collect()]
    if taken:
        days.replace({f"{folder}/of={day}": day for day in taken}, [f for day in taken for f in held.get(day, [])])


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``table_name, day, puts, members`` of all days taken in."""
    return FolderSet(spark, path).read(_DAY)


def members_by_span(days: DataFrame) -> DataFrame:
    """``table_name, first_day, last_day, puts, members`` for every two days with puts in a table.

    ``puts`` is exact, ``members`` an estimate.
    """
    by_day = Window.partitionBy("table_name").orderBy("day")
    numbered = days.select(
        "table_name", "day", "puts", "members", F.row_number().over(by_day).alias("at"), F.sum("puts").over(by_day).alias("total")
    )
    # Level k has the union of the 2**k days up to each day.
    level = numbered.select("table_name", "at", F.lit(0).alias("level"), "members")
    levels, width = level, 1
    most = numbered.agg(F.max("at")).first()[0] or 0
    while 2 * width <= most:
        earlier = level.select("table_name", (F.col("at") + width).alias("at"), F.col("members").alias("before"))
        level = level.join(earlier, ["table_name", "at"]).select(
            "table_name", "at", (F.col("level") + 1).alias("level"), F.hll_union("members", "before").alias("members")
        )
        levels, width = levels.unionByName(level), 2 * width
    first = numbered.select("table_name", F.col("day").alias("first_day"), F.col("at").alias("a"), (F.col("total") - F.col("puts")).alias("before"))
    last = numbered.select("table_name", F.col("day").alias("last_day"), F.col("at").alias("b"), "total")
    spans = first.join(last, "table_name").where("a <= b")
    spans = spans.withColumn("level", F.floor(F.log2(F.col("b") - F.col("a") + 1)).cast("int"))
    spans = spans.withColumn("middle", F.col("a") + F.pow(F.lit(2), F.col("level")).cast("int") - 1)
    start = levels.select("table_name", F.col("at").alias("middle"), "level", F.col("members").alias("start"))
    end = levels.select("table_name", F.col("at").alias("b"), "level", F.col("members").alias("end"))
    both = spans.join(start, ["table_name", "middle", "level"]).join(end, ["table_name", "b", "level"])
    return both.select(
        "table_name", "first_day", "last_day", (F.col("total") - F.col("before")).alias("puts"),
        F.hll_sketch_estimate(F.hll_union("start", "end")).alias("members"),
    )


def run_active_members_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "member-days")
    take_in_days(load_table(spark, tables_dir, "kv_puts"), path)
    return members_by_span(daily_summaries(spark, path))
