"""Jobs that run again into the same target."""

import pytest
from landfall.plans.visits import publish_hourly_store_visits
from landfall.sinks.items import upsert_items
from landfall.sources.items import scan_items
from landfall.sources.landing import read_landed_csv


def test_hourly_table_is_replaced(spark, data_root, scratch):
    visits = spark.read.parquet(f"{data_root}/sf0.001/visit_hours.parquet")
    args = ("rerun_hours", "hours", f"{scratch}/table")
    first = publish_hourly_store_visits(visits, *args).count()
    assert publish_hourly_store_visits(visits, *args).count() == first > 0


def test_malformed_items_fail_whatever_is_selected(spark):
    for text in ('{"Id": {"S": "1"}} tail', '{"Id": {"S"', "5"):
        items = scan_items(spark.createDataFrame([(text,)], "item string"), ["Id", "a"])
        with pytest.raises(Exception, match="malformed item"):
            items.select("a").collect()


def test_null_key_fails(spark, scratch):
    puts = spark.createDataFrame([("t", None, 1, "x")], "table_name string, Id string, put_id long, item string")
    with pytest.raises(Exception, match="null Id"):
        upsert_items(puts, f"{scratch}/snapshot")


def test_quote_marks_inside_unquoted_fields(spark):
    body = 'id,name\n1,5" disk\n2,3" disk\n"3","a, ""b""\nc"\n'
    objects = spark.createDataFrame([(1, "user/a.csv", body)], "object_id long, object_key string, body string")
    got = read_landed_csv(objects, ["id", "name"], align_by_name=True).select("id", "name").collect()
    assert sorted(map(tuple, got)) == [("1", '5" disk'), ("2", '3" disk'), ("3", 'a, "b"\nc')]
