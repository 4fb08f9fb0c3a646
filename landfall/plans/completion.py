"""The hourly visit table without gaps: gate-hours that never arrived are estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.visits import WINDOW_DAYS, WINDOW_START
from landfall.plans.visits import CLEAN_VISITS_CTE, visit_counts
from landfall.session import fresh_dir, load_table


def completed_hours(visit_hours: DataFrame, *, first_day: str = WINDOW_START, days: int = WINDOW_DAYS) -> DataFrame:
    """Visits of each store and hour over the window: ``visits`` counted, ``estimated`` for silent gates.

    A silent gate-hour is worth the mean of the gate's counts at the same weekday and hour. Gates
    without any such count are told by ``unknown_gates``. Every gate with a count in the window is expected
    in all its hours.

    Rows of a gate are brought together once. Cleaned, they are one for each hour at most, so no gate is large.
    """
    start = F.lit(first_day).cast("date")
    counts = visit_counts(visit_hours).where(F.col("visit_date").between(start, F.date_add(start, days - 1)))
    day = F.datediff("visit_date", start)
    slots = counts.repartition("store", "gate_id").groupBy("store", "gate_id", (day % 7 * 24 + F.col("hour")).alias("slot")).agg(
        F.map_from_entries(F.collect_list(F.struct(day, "visit_count"))).alias("counts"), F.avg("visit_count").alias("mean")
    )
    gates = slots.groupBy("store", "gate_id").agg(F.collect_list(F.struct("slot", "counts", "mean")).alias("known"))
    silent = F.array_except(F.sequence(F.lit(0), F.lit(min(days, 7) * 24 - 1)), F.col("known.slot"))
    unknown = F.transform(silent, lambda slot: F.struct(
        slot.alias("slot"), F.lit(None).cast("map<int,bigint>").alias("counts"), F.lit(None).cast("double").alias("mean")
    ))
    grouped = gates.select("store", F.inline(F.concat("known", unknown)))
    weekday = F.floor(F.col("slot") / 24).cast("int")
    hours = grouped.select("store", (F.col("slot") % 24).cast("int").alias("hour"), "counts", "mean",
                           F.explode(F.sequence(weekday, F.lit(days - 1), F.lit(7))).alias("day"))
    count = F.try_element_at("counts", F.col("day"))
    return hours.groupBy("store", F.date_add(start, F.col("day")).alias("visit_date"), "hour").agg(
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce(F.sum(F.when(count.isNull(), F.col("mean"))), F.lit(0.0)).alias("estimated"),
        F.count(F.when(F.col("mean").isNull(), 1)).alias("unknown_gates"),
    )


def fill_missing_visits(visit_hours: DataFrame, target: str) -> DataFrame:
    """Write the completed hourly table to the new folder ``target`` and return it."""
    completed_hours(visit_hours).write.parquet(target)
    return visit_hours.sparkSession.read.parquet(target)


FILL_MISSING_VISITS_SQL = CLEAN_VISITS_CTE + """
, kept AS (SELECT * FROM clean WHERE visit_date BETWEEN DATE '2019-05-06' AND DATE '2019-05-26'),
grid AS (SELECT g.store, g.gate_id, CAST(DATE '2019-05-06' + CAST(s // 24 AS INTEGER) AS DATE) AS visit_date,
                CAST(s % 24 AS INTEGER) AS hour
         FROM (SELECT DISTINCT store, gate_id FROM kept) g, range(0, 504) t(s)),
means AS (SELECT store, gate_id, dayofweek(visit_date) AS weekday, hour, avg(visit_count) AS mean
          FROM kept GROUP BY ALL)
SELECT g.store, g.visit_date, g.hour, CAST(coalesce(sum(k.visit_count), 0) AS BIGINT) AS visits,
       coalesce(sum(m.mean) FILTER (WHERE k.visit_count IS NULL), 0) AS estimated,
       count(*) FILTER (WHERE m.mean IS NULL) AS unknown_gates
FROM grid g
LEFT JOIN kept k ON k.store = g.store AND k.gate_id = g.gate_id AND k.visit_date = g.visit_date AND k.hour = g.hour
LEFT JOIN means m ON m.store = g.store AND m.gate_id = g.gate_id AND m.weekday = dayofweek(g.visit_date) AND m.hour = g.hour
GROUP BY g.store, g.visit_date, g.hour"""


def run_fill_missing_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_visits(load_table(spark, tables_dir, "visit_hours"), fresh_dir(spark, "completed-visits"))
