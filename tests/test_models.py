"""Model reports checked by their acceptance rules on held-out data."""

from pyspark.sql import functions as F

from landfall.plans import models
from landfall.plans.stores import store_dimension
from landfall.session import load_table


def test_forecast_beats_repeating_last_week(spark, data_root):
    vh = load_table(spark, f"{data_root}/sf0.1", "visit_hours")
    forecast = models.visit_forecast_week3(vh)
    assert forecast.where("forecast < 0").count() == 0
    err = models.forecast_error(forecast, vh).first()
    assert err.model_wae <= 0.95 * err.naive_wae


def test_store_format_beats_majority_on_hold_out(spark, data_root):
    tables = f"{data_root}/sf0.1"
    predicted = models.run_store_type_from_profile(spark, tables)
    truth = store_dimension(load_table(spark, tables, "store_master")).select("store", "store_type")
    held = predicted.where("held_out").join(truth, "store").where(F.col("store_type").isNotNull())
    n = held.count()
    accuracy = held.where(F.col("predicted") == F.col("store_type")).count() / n
    majority = held.groupBy("store_type").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.10
    assert set(r.predicted for r in predicted.select("predicted").distinct().collect()) <= set(models.STORE_TYPES)


def test_clusters_cover_every_store(spark, data_root):
    tables = f"{data_root}/sf0.01"
    clusters = models.run_store_profile_clusters(spark, tables)
    stores = models.weekly_profiles(load_table(spark, tables, "visit_hours")).count()
    assert clusters.count() == stores
    assert clusters.where("weekend_share < 0 OR weekend_share > 1").count() == 0
