"""Jobs over landed CSV files and the member registry, checked against plain Python. All rows are
made up for the tests."""

import datetime as dt
import uuid

import pytest
from landfall.plans.erasure import erase_members
from landfall.plans.members import registry_puts
from landfall.plans.visit_files import ingest_visit_files
from landfall.sources.items import scan_items

OBJECTS = "object_id long, bucket string, object_key string, uploaded_at timestamp_ntz, size_bytes long, body string"


def objects(spark, *files):
    rows = [(i, "b", key, dt.datetime(2019, 5, day), len(body.encode()), body) for i, (key, day, body) in enumerate(files, 1)]
    return spark.createDataFrame(rows, OBJECTS)


def puts(spark, *items, table="member-profile"):
    rows = [(i, table, dt.datetime(2019, 5, 6), item) for i, item in enumerate(items, 1)]
    return spark.createDataFrame(rows, "put_id long, table_name string, put_at timestamp_ntz, item string")


def test_erasure_keeps_all_other_text(spark, scratch):
    exports = objects(
        spark,
        ("user/a.csv", 6, '﻿id,name\r\n7,"x\n""y"""\r\n8,b\r\n7,c'),
        ("user/b.csv", 6, "name,id\nseven,7\n"),
        ("user/c.csv", 6, "id,name\n9,7\nx,7,y\n\n9,d"),
        ("user/d.csv", 6, ""),
    )
    log = puts(spark, '{"Id":{"S":"7"}}', '{"Id":{"S":"8"}}', '{"Id":{"S":"7"', '{"Id":{"N":"7"}}')
    ids = spark.createDataFrame([("7",), ("5",)], "id string")
    report = erase_members(exports, log, ids, f"{scratch}/first")
    assert {tuple(r) for r in report.collect()} == {("user_exports", "7", 4, 3), ("kv_puts", "7", 1, 1)}
    cleaned = spark.read.parquet(f"{scratch}/first/exports")
    assert {r.object_key: r.body for r in cleaned.collect()} == {
        "user/a.csv": "﻿id,name\r\n8,b\r\n",
        "user/b.csv": "name,id\n",
        "user/c.csv": "id,name\n9,7\n\n9,d",
        "user/d.csv": "",
    }
    assert all(r.size_bytes == len(r.body.encode()) for r in cleaned.collect())
    left = spark.read.parquet(f"{scratch}/first/puts")
    assert sorted(r.put_id for r in left.collect()) == [2, 3, 4]
    assert [r.put_id for r in spark.read.parquet(f"{scratch}/first/unreadable_puts").collect()] == [3]
    assert erase_members(cleaned, left, ids, f"{scratch}/second").isEmpty()


def test_visit_files_load_once_across_restarts(spark, scratch):
    head = "visit_date,week_name,visit_hour,visit_count,store_code\n"
    one = ("v/1.csv", 6, head + "2019-05-06,Monday,7,5,s1\n2019-05-06,Monday,8,6,S1 \n2019-05-06,Monday,25,6,S1\n")
    fix = ("v/2.csv", 8, 'store_code,visit_count,visit_hour,visit_date\r\n"S1","9","07","2019/05/06"\r\n')
    late = ("v/3.csv", 7, head + "2019-05-06,,7,1,S1\n2019-05-06,,8,6,S1\n2019-05-06,,9,2,S1\n")
    database, day = f"visits_{uuid.uuid4().hex[:8]}", dt.date(2019, 5, 6)

    def load(*files, **more):
        return {tuple(r) for r in ingest_visit_files(spark, objects(spark, *files), scratch, database=database, **more).collect()}

    assert load(one) == {("S1", day, 7, None, 5, 1), ("S1", day, 8, None, 6, 1)}
    with pytest.raises(InterruptedError):
        load(one, fix, stop_before_commit=True)
    assert {r.visit_count for r in spark.table(f"{database}.hourly_visits").collect()} == {5, 6}
    assert load(one, fix) == {("S1", day, 7, 5, 9, 2)}
    assert load(one, fix, late) == {("S1", day, 9, None, 2, 3)}
    assert load(one, fix, late) == set()
    assert {(r.visit_hour, r.visit_count) for r in spark.table(f"{database}.hourly_visits").collect()} == {("07", 9), ("08", 6), ("09", 2)}


def test_registry_puts_keep_other_attributes(spark):
    roster = spark.createDataFrame(
        [("1", "　Ann ", "active"), ("2", "Bob", "active"), ("3", "Cy", "active"), ("4", "Di", "withdrawn")],
        "id string, name string, status string",
    )
    log = ['{"Id":{"S":"1"},"points":{"N":"12"},"tags":{"SS":["a","b"]},"Column1":{"S":"An"}}', '{"Id":{"S":"2"},"Column1":{"S":" Bob"}}']
    due = registry_puts(roster, puts(spark, *log))
    rows = {r.Id: r for r in due.collect()}
    assert {i: (r.change, r.old_name, r.Column1, r.points) for i, r in rows.items()} == {
        "1": ("update", "An", "Ann", "12"), "3": ("create", None, "Cy", None)
    }
    back = {r.Id: (r.Column1, r.points, r.tags) for r in scan_items(due, ["Id", "Column1", "points", "tags"]).collect()}
    assert back == {"1": ("Ann", "12", '["a","b"]'), "3": ("Cy", None, None)}
    assert registry_puts(roster, puts(spark, *log, *[r.item for r in rows.values()])).isEmpty()
