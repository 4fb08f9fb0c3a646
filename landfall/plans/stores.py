"""Visit reports joined with the store master.

Stores match the master on ``store_code`` trimmed and upper-cased. The master is small next to the
visits but grows with the chain, so no broadcast is forced: adaptive execution measures the master
side at run time and broadcasts it only when it is under the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import store_key
from landfall.functions.visits import weekday_name
from landfall.operators.keyed import latest_per_key, top_k_per_group
from landfall.plans.visits import CLEAN_VISITS_CTE, daily_visits, hourly_visits, visit_counts
from landfall.session import fresh_dir, load_table
from landfall.sinks.files import read_partitioned, write_partitioned

MASTER_COLUMNS = ["store_name", "store_type", "prefecture", "city", "address", "open_date", "close_date",
                  "floor_area_sqm", "updated_at"]

# DuckDB: one master row per normalised code (the latest update, should codes collide).
MASTER_CTE = """
, master AS (
  SELECT upper(trim(store_code)) AS store, * EXCLUDE (store_code)
  FROM store_master
  QUALIFY row_number() OVER (PARTITION BY upper(trim(store_code)) ORDER BY updated_at DESC) = 1
), totals AS (SELECT store, sum(visit_count) AS total_visits FROM clean GROUP BY store)
"""


def store_dimension(store_master: DataFrame, columns=MASTER_COLUMNS) -> DataFrame:
    """One row per normalised store code: ``store`` plus the given master columns of its latest
    update. Ask only for the columns needed: they travel packed through the aggregate, where the
    scan can no longer prune them."""
    keyed = store_master.withColumn("store", store_key(F.col("store_code")))
    return latest_per_key(keyed, ["store"], [F.col("updated_at")], list(columns))


def store_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("store").agg(F.sum("visit_count").alias("total_visits"))


def top_stores_by_prefecture(visit_hours: DataFrame, store_master: DataFrame, *, k: int = 10) -> DataFrame:
    totals = store_totals(visit_counts(visit_hours)).join(store_dimension(store_master, ["prefecture"]), "store")
    ranked = top_k_per_group(
        totals.select("prefecture", "store", "total_visits"),
        ["prefecture"],
        [F.col("total_visits").desc(), F.col("store").asc()],
        k,
    )
    return ranked.select("prefecture", F.col("rank").cast("int").alias("rank"), "store", "total_visits")


TOP_STORES_BY_PREFECTURE_SQL = CLEAN_VISITS_CTE + MASTER_CTE + """
SELECT prefecture, CAST(rank AS INTEGER) AS rank, store, total_visits FROM (
  SELECT m.prefecture, t.store, t.total_visits,
         row_number() OVER (PARTITION BY m.prefecture ORDER BY t.total_visits DESC, t.store) AS rank
  FROM totals t JOIN master m USING (store)) WHERE rank <= 10"""


def visits_per_floor_area(visit_hours: DataFrame, store_master: DataFrame) -> DataFrame:
    dim = store_dimension(store_master, ["store_type", "floor_area_sqm"])
    totals = store_totals(visit_counts(visit_hours)).join(dim, "store")
    return totals.where(F.col("floor_area_sqm") > 0).select(
        "store",
        "store_type",
        "total_visits",
        "floor_area_sqm",
        (F.col("total_visits") / F.col("floor_area_sqm")).alias("visits_per_sqm"),
    )


VISITS_PER_FLOOR_AREA_SQL = CLEAN_VISITS_CTE + MASTER_CTE + """
SELECT store, m.store_type, total_visits, m.floor_area_sqm, total_visits / m.floor_area_sqm AS visits_per_sqm
FROM totals JOIN master m USING (store) WHERE m.floor_area_sqm > 0"""


#: Visits per square metre and hour above which a store of a format needs more staff.
CAPACITY_LIMITS = {"supermarket": 0.2, "convenience": 0.3, "drugstore": 0.3, "department": 0.1, "outlet": 0.1}


def store_hour_capacity_alerts(visit_hours: DataFrame, store_master: DataFrame, *, limits=CAPACITY_LIMITS) -> DataFrame:
    """Store-hours with more visits per square metre than ``limits`` allows for the store's format.

    Stores without a master row, a format in ``limits`` or a finite floor area above 0 raise no alert.
    """
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    area = F.col("floor_area_sqm")
    dim = (
        store_dimension(store_master, ["store_type", "floor_area_sqm"])
        .withColumn("max_per_sqm", F.try_element_at(limit, F.col("store_type")))
        .where(F.col("max_per_sqm").isNotNull() & (area > 0) & (area < float("inf")))
    )
    hours = hourly_visits(visit_counts(visit_hours)).join(dim, "store")
    return (
        hours.withColumn("visits_per_sqm", F.col("visits") / area)
        .where("visits_per_sqm > max_per_sqm")
        .select("store", "visit_date", "hour", "store_type", "visits", "visits_per_sqm", "max_per_sqm")
    )


STORE_HOUR_CAPACITY_ALERTS_SQL = CLEAN_VISITS_CTE + MASTER_CTE + f"""
, limits(store_type, max_per_sqm) AS (VALUES {", ".join(f"('{t}', CAST({x} AS DOUBLE))" for t, x in CAPACITY_LIMITS.items())})
SELECT store, visit_date, hour, store_type, CAST(v AS BIGINT) AS visits, v / floor_area_sqm AS visits_per_sqm, max_per_sqm
FROM hourly JOIN master USING (store) JOIN limits USING (store_type)
WHERE floor_area_sqm > 0 AND isfinite(floor_area_sqm) AND v / floor_area_sqm > max_per_sqm"""


def run_store_hour_capacity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_hour_capacity_alerts(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))


def orphan_store_codes(visit_hours: DataFrame, store_master: DataFrame) -> DataFrame:
    c = visit_counts(visit_hours)
    known = store_master.select(store_key(F.col("store_code")).alias("store"))
    totals = c.groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("visit_count").alias("visits"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )
    return totals.join(known, "store", "left_anti")


ORPHAN_STORE_CODES_SQL = CLEAN_VISITS_CTE + """
SELECT store, count(*) AS rows, sum(visit_count) AS visits, min(visit_date) AS first_date,
       max(visit_date) AS last_date
FROM clean WHERE store NOT IN (SELECT upper(trim(store_code)) FROM store_master) GROUP BY store"""


def _per_day(visit_hours: DataFrame) -> DataFrame:
    """Counts summed per store and day, so that a busy store brings few rows into a join."""
    return visit_counts(visit_hours).groupBy("store", "visit_date").agg(F.sum("visit_count").alias("visit_count"))


def closed_store_visits(visit_hours: DataFrame, store_master: DataFrame) -> DataFrame:
    closed = store_dimension(store_master, ["close_date"]).where(F.col("close_date").isNotNull())
    after = _per_day(visit_hours).join(closed, "store").where(F.col("visit_date") >= F.col("close_date"))
    return after.groupBy("store", "close_date").agg(
        F.sum("visit_count").alias("visits_after"),
        F.min("visit_date").alias("first_date_after"),
        F.countDistinct("visit_date").alias("days_after"),
    )


CLOSED_STORE_VISITS_SQL = CLEAN_VISITS_CTE + MASTER_CTE + """
SELECT store, m.close_date, sum(visit_count) AS visits_after, min(visit_date) AS first_date_after,
       count(DISTINCT visit_date) AS days_after
FROM clean JOIN master m USING (store)
WHERE m.close_date IS NOT NULL AND visit_date >= m.close_date GROUP BY store, m.close_date"""


def prefecture_daily_rollup(visit_hours: DataFrame, store_master: DataFrame) -> DataFrame:
    """Totals per (prefecture, day), per prefecture and overall, as one grouping-sets aggregate."""
    dim = store_dimension(store_master, ["prefecture"])
    rows = _per_day(visit_hours).join(dim, "store", "left").withColumn(
        "prefecture", F.coalesce(F.col("prefecture"), F.lit("(unknown)"))
    )
    rolled = rows.rollup("prefecture", "visit_date").agg(
        F.sum("visit_count").alias("visits"),
        F.countDistinct("store").alias("stores"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "prefecture").otherwise("all")
    return rolled.select(level.alias("level"), "prefecture", "visit_date", "visits", "stores")


PREFECTURE_DAILY_ROLLUP_SQL = CLEAN_VISITS_CTE + MASTER_CTE + """
, r AS (SELECT coalesce(m.prefecture, '(unknown)') AS prefecture, c.visit_date, c.store, c.visit_count
        FROM clean c LEFT JOIN master m USING (store))
SELECT CASE grouping(prefecture, visit_date) WHEN 0 THEN 'day' WHEN 1 THEN 'prefecture' ELSE 'all' END AS level,
       prefecture, visit_date, sum(visit_count) AS visits, count(DISTINCT store) AS stores
FROM r GROUP BY ROLLUP (prefecture, visit_date)"""


def store_type_weekday_cube(visit_hours: DataFrame, store_master: DataFrame) -> DataFrame:
    """Average daily visits per store by store type and weekday, with every subtotal (cube)."""
    dim = store_dimension(store_master, ["store_type"])
    days = (
        daily_visits(visit_counts(visit_hours))
        .join(dim, "store", "left")
        .select(
            F.coalesce(F.col("store_type"), F.lit("(none)")).alias("store_type"),
            weekday_name(F.col("visit_date")).alias("weekday"),
            "visits",
        )
    )
    cubed = days.cube("store_type", "weekday").agg(
        F.count(F.lit(1)).alias("store_days"),
        F.sum("visits").alias("_sum"),
        F.grouping("store_type").alias("_gt"),
        F.grouping("weekday").alias("_gw"),
    )
    return cubed.select(
        F.when(F.col("_gt") == 1, "ALL").otherwise(F.col("store_type")).alias("store_type"),
        F.when(F.col("_gw") == 1, "ALL").otherwise(F.col("weekday")).alias("weekday"),
        "store_days",
        (F.col("_sum") / F.col("store_days")).alias("avg_daily_visits"),
    )


STORE_TYPE_WEEKDAY_CUBE_SQL = CLEAN_VISITS_CTE + MASTER_CTE + """
, daily AS (SELECT store, visit_date, sum(visit_count) AS visits FROM clean GROUP BY 1, 2),
d AS (SELECT coalesce(m.store_type, '(none)') AS store_type, dayname(visit_date) AS weekday, visits
      FROM daily LEFT JOIN master m USING (store))
SELECT CASE WHEN grouping(store_type) = 1 THEN 'ALL' ELSE store_type END AS store_type,
       CASE WHEN grouping(weekday) = 1 THEN 'ALL' ELSE weekday END AS weekday,
       count(*) AS store_days, sum(visits) / count(*) AS avg_daily_visits
FROM d GROUP BY CUBE (store_type, weekday)"""


ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("prefecture", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("visits", T.LongType()),
        T.StructField("stores", T.LongType()),
        T.StructField("level", T.StringType()),
    ]
)


def run_top_stores_by_prefecture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stores_by_prefecture(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))


def run_visits_per_floor_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_per_floor_area(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))


def run_orphan_store_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_store_codes(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))


def run_closed_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_store_visits(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))


def run_prefecture_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rollup, write it partitioned by level, and return the written dataset."""
    result = prefecture_daily_rollup(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))
    out = fresh_dir(spark, "prefecture_daily_rollup")
    write_partitioned(result, out, ["level"], mode="overwrite")
    back = read_partitioned(spark, out, ROLLUP_SCHEMA)
    return back.select("level", "prefecture", "visit_date", "visits", "stores")


def run_store_type_weekday_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_type_weekday_cube(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))
