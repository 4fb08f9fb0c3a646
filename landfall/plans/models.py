"""Traffic-pattern models: anomaly flags, store clusters, a week-ahead forecast and a store-format
classifier. Features are built with DataFrame aggregates; fitting uses Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.visits import weekday_name
from landfall.plans.visits import CLEAN_VISITS_CTE, visit_counts, hourly_visits
from landfall.session import checkpointed, load_table


def visit_anomaly_flags(visit_hours: DataFrame) -> DataFrame:
    """Store-hours far from the median of the same weekday and hour on the store's other dates:
    ``high`` when above 3 * baseline + 10, ``low`` when below baseline / 3 - 10.

    A (store, weekday, hour) group holds one value per date of that weekday in the window (three
    for a 21-day window), so collecting each group's values is bounded.
    """
    h = hourly_visits(visit_counts(visit_hours)).withColumn("weekday", weekday_name(F.col("visit_date")))
    peers = Window.partitionBy("store", "weekday", "hour")
    with_peers = h.withColumn("_all", F.collect_list(F.struct("visit_date", "visits")).over(peers))
    others = F.array_sort(
        F.transform(F.filter("_all", lambda x: x["visit_date"] != F.col("visit_date")), lambda x: x["visits"])
    )
    n = F.size("_o")
    lower = F.get(F.col("_o"), ((n - 1) / 2).cast("int"))
    upper = F.get(F.col("_o"), (n / 2).cast("int"))
    based = with_peers.withColumn("_o", others).where(F.size("_o") > 0).withColumn(
        "baseline", (lower + upper) / 2.0
    )
    kind = (
        F.when(F.col("visits") > 3 * F.col("baseline") + 10, "high")
        .when(F.col("visits") < F.col("baseline") / 3 - 10, "low")
    )
    return based.select("store", "visit_date", "hour", "visits", "baseline", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


VISIT_ANOMALY_FLAGS_SQL = CLEAN_VISITS_CTE + """
, b AS (SELECT x.store, x.visit_date, x.hour, x.v AS visits, quantile_cont(y.v, 0.5) AS baseline
        FROM hourly x JOIN hourly y ON x.store = y.store AND x.hour = y.hour
         AND dayname(x.visit_date) = dayname(y.visit_date) AND x.visit_date <> y.visit_date
        GROUP BY x.store, x.visit_date, x.hour, x.v)
SELECT store, visit_date, hour, visits, baseline,
       CASE WHEN visits > 3 * baseline + 10 THEN 'high' ELSE 'low' END AS kind
FROM b WHERE visits > 3 * baseline + 10 OR visits < baseline / 3 - 10"""


def run_visit_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_anomaly_flags(load_table(spark, tables_dir, "visit_hours"))


PROFILE_SLOTS = 7 * 24
STORE_TYPES = ["supermarket", "convenience", "drugstore", "department", "outlet"]


def weekly_profiles(visit_hours: DataFrame) -> DataFrame:
    """Per store: ``profile`` (168 shares of its visits by weekday and hour, summing to 1),
    ``daily_visits`` (mean visits per day with data) and ``total``.

    Visits are first summed per (store, slot), so each store's list has at most 168 entries.
    """
    from pyspark.ml.functions import array_to_vector

    h = hourly_visits(visit_counts(visit_hours))
    slot = ((F.dayofweek("visit_date") + 5) % 7) * 24 + F.col("hour")
    per_slot = h.groupBy("store", slot.alias("slot")).agg(F.sum("visits").alias("v"))
    days = h.groupBy("store").agg(F.countDistinct("visit_date").alias("days"))
    cells = per_slot.groupBy("store").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("cells"), F.sum("v").alias("total")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(PROFILE_SLOTS - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("cells"), i), F.lit(0)).cast("double")
        / F.greatest(F.col("total"), F.lit(1)).cast("double"),
    )
    out = cells.join(days, "store").select(
        "store", dense.alias("shares"), "total", (F.col("total") / F.col("days")).alias("daily_visits")
    )
    return out.withColumn("profile", array_to_vector("shares"))


def store_profile_clusters(visit_hours: DataFrame, *, k: int = 5, seed: int = 7) -> DataFrame:
    """Group stores by the shape of their week (k-means on the normalised weekday-by-hour
    profile, so volume does not matter). Returns ``store, cluster, weekend_share, peak_slot``."""
    from pyspark.ml.clustering import KMeans

    profiles = checkpointed(weekly_profiles(visit_hours))
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(profiles)
    clustered = model.transform(profiles)
    weekend = F.aggregate(F.slice("shares", 5 * 24 + 1, 2 * 24), F.lit(0.0), lambda a, x: a + x)
    peak = F.array_position("shares", F.array_max("shares")) - 1
    return clustered.select(
        "store", F.col("cluster").cast("int").alias("cluster"), weekend.alias("weekend_share"),
        peak.cast("int").alias("peak_slot"),
    )


def run_store_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_profile_clusters(load_table(spark, tables_dir, "visit_hours"))


TRAIN_START = "2019-05-06"
TRAIN_END = "2019-05-19"
FORECAST_START = "2019-05-20"
FORECAST_END = "2019-05-26"


def visit_forecast_week3(visit_hours: DataFrame) -> DataFrame:
    """Forecast each store-hour of the third week from the first two.

    For a store, weekday and hour the forecast is the median of three estimates: the same
    weekday-hour one and two weeks earlier, and the store's mean for that hour of day over the
    two training weeks scaled by the weekday's share of its week. The median keeps one week's
    event spike or silent gate from carrying over. Only store-hours with counted rows in the
    third week are forecast.
    """
    h = hourly_visits(visit_counts(visit_hours)).withColumn("weekday", F.dayofweek("visit_date"))
    train = h.where(F.col("visit_date").between(F.lit(TRAIN_START).cast("date"), F.lit(TRAIN_END).cast("date")))
    target = h.where(F.col("visit_date").between(F.lit(FORECAST_START).cast("date"), F.lit(FORECAST_END).cast("date")))
    train_days = train.groupBy("store").agg(F.countDistinct("visit_date").alias("days"))
    hour_mean = (
        train.groupBy("store", "hour").agg(F.sum("visits").alias("hv")).join(train_days, "store")
        .select("store", "hour", (F.col("hv") / F.col("days")).alias("hour_mean"))
    )
    day_totals = train.groupBy("store", "visit_date", "weekday").agg(F.sum("visits").alias("dv"))
    weekday_factor = (
        day_totals.groupBy("store", "weekday").agg(F.avg("dv").alias("wd"))
        .join(day_totals.groupBy("store").agg(F.avg("dv").alias("all_days")), "store")
        .select("store", "weekday", F.when(F.col("all_days") > 0, F.col("wd") / F.col("all_days")).otherwise(1.0).alias("factor"))
    )
    lag = lambda days, name: train.select(
        "store", F.date_add("visit_date", days).alias("visit_date"), "hour", F.col("visits").cast("double").alias(name)
    )
    joined = (
        target.select("store", "visit_date", "hour", "weekday")
        .join(lag(7, "w2"), ["store", "visit_date", "hour"], "left")
        .join(lag(14, "w1"), ["store", "visit_date", "hour"], "left")
        .join(hour_mean, ["store", "hour"], "left")
        .join(weekday_factor, ["store", "weekday"], "left")
    )
    shape = F.col("hour_mean") * F.coalesce(F.col("factor"), F.lit(1.0))
    estimates = F.filter(F.array(F.col("w1"), F.col("w2"), shape), lambda x: x.isNotNull())
    ordered = F.array_sort(estimates)
    n = F.size(ordered)
    median = (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2.0
    return joined.select(
        "store", "visit_date", "hour", F.greatest(F.coalesce(median, F.lit(0.0)), F.lit(0.0)).alias("forecast")
    )


def forecast_error(forecast: DataFrame, visit_hours: DataFrame) -> DataFrame:
    """Weighted absolute error of a week-3 forecast and of repeating the value seven days
    earlier (0 when absent), as one row ``model_wae, naive_wae``."""
    h = hourly_visits(visit_counts(visit_hours))
    actual = h.select("store", "visit_date", "hour", F.col("visits").alias("actual"))
    naive = h.select("store", F.date_add("visit_date", 7).alias("visit_date"), "hour", F.col("visits").alias("naive"))
    rows = forecast.join(actual, ["store", "visit_date", "hour"]).join(naive, ["store", "visit_date", "hour"], "left")
    total = F.sum("actual")
    return rows.agg(
        (F.sum(F.abs(F.col("forecast") - F.col("actual"))) / total).alias("model_wae"),
        (F.sum(F.abs(F.coalesce(F.col("naive"), F.lit(0)) - F.col("actual"))) / total).alias("naive_wae"),
    )


def run_visit_forecast_week3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_forecast_week3(load_table(spark, tables_dir, "visit_hours"))


def store_type_from_profile(visit_hours: DataFrame, store_master: DataFrame, *, seed: int = 7) -> DataFrame:
    """Predict each store's format from its traffic: a random forest over the weekday-by-hour
    shares plus the store's daily volume (log scale), trained on stores with a known format except
    the hold-out stores (code ending in 0 or 5). Returns ``store, predicted, held_out``."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    from landfall.plans.stores import store_dimension

    profiles = weekly_profiles(visit_hours).withColumn("volume", F.log1p("daily_visits"))
    labels = store_dimension(store_master, ["store_type"])
    data = profiles.join(labels, "store", "left").withColumn(
        "held_out", F.col("store_type").isNotNull() & F.substring("store", -1, 1).isin("0", "5")
    )
    data = checkpointed(VectorAssembler(inputCols=["profile", "volume"], outputCol="features").transform(data))
    train = data.where(F.col("store_type").isNotNull() & ~F.col("held_out"))
    indexer = StringIndexer(inputCol="store_type", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    model = RandomForestClassifier(numTrees=200, maxDepth=6, seed=seed, featureSubsetStrategy="sqrt").fit(
        indexer.transform(train)
    )
    scored = model.transform(data)
    names = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.select("store", F.get(names, F.col("prediction").cast("int")).alias("predicted"), "held_out")


def run_store_type_from_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_type_from_profile(load_table(spark, tables_dir, "visit_hours"), load_table(spark, tables_dir, "store_master"))
