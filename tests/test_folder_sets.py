"""Datasets that change folder by folder. All rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest

from landfall.sinks.folders import FolderSet
from landfall.sinks.items import read_snapshot, upsert_items
from landfall.streaming.visit_files import (
    merge_visit_file_rows,
    start_visit_file_rows,
    unfit_visit_records,
    visit_file_records,
)

PUTS = "table_name string, Id string, put_id long, item string"


def test_upserts_match_a_plain_dictionary(spark, scratch):
    draw, want, number = random.Random(1), {}, 0
    for size in (40, 1, 3, 0, 25):
        batch = []
        for _ in range(size):
            number += draw.choice([-7, 1, 2, 9])
            batch.append((draw.choice("tu"), str(draw.randrange(20)), number, f"item {draw.random()}"))
        batch = list({(t, i, n): (t, i, n, item) for t, i, n, item in batch}.values())
        for t, i, n, item in batch:
            if (t, i) not in want or n > want[t, i][0]:
                want[t, i] = n, item
        snapshot = upsert_items(spark.createDataFrame(batch + batch[:2], PUTS), f"{scratch}/items", buckets=5)
        got = {(r.table_name, r.Id): r.put_id for r in snapshot.collect()}
        assert got == {k: n for k, (n, _) in want.items()}
        assert snapshot.count() == len(want)


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    rows = [("t", str(i), 1, "old") for i in range(200)]
    before = upsert_items(spark.createDataFrame(rows, PUTS), scratch, buckets=8)
    folders = FolderSet(spark, scratch).labels()
    upsert_items(spark.createDataFrame([("t", "7", 2, "new")], PUTS), scratch, buckets=8)
    changed = [k for k, v in FolderSet(spark, scratch).labels().items() if folders[k] != v]
    assert len(changed) == 1 and len(folders) == 8
    # Who reads the old snapshot keeps it.
    assert {r.item for r in before.collect()} == {"old"}
    with pytest.raises(ValueError, match="buckets"):
        upsert_items(spark.createDataFrame(rows, PUTS), scratch, buckets=9)


def test_a_stop_leaves_the_old_snapshot(spark, scratch, monkeypatch):
    schema = upsert_items(spark.createDataFrame([("t", "1", 1, "old")], PUTS), scratch).schema
    with monkeypatch.context() as stopped:
        stopped.setattr(FolderSet, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_items(spark.createDataFrame([("t", "1", 2, "new")], PUTS), scratch)
    assert [r.item for r in read_snapshot(spark, scratch, schema).collect()] == ["old"]
    assert [r.item for r in upsert_items(spark.createDataFrame([("t", "1", 2, "new")], PUTS), scratch).collect()] == ["new"]


FILES = "object_id long, bucket string, object_key string, uploaded_at timestamp_ntz, size_bytes long, body string"
HEAD = "visit_date,week_name,visit_hour,visit_count,store_code\n"
LANDED = [
    ("v/a.csv", 6, HEAD + "2019-05-06,Monday,7,5,S1\n2019-05-06,Monday,7,5,S1\n1,2\n"),
    ("v/b.csv", 6, '﻿store_code,visit_count,visit_date\r\n" s2 ","","2019/05/06"\r\n'),
    ("v/a.csv", 8, HEAD + '2019-05-06,,7,"6\n",S1\n'),
    ("v/c.csv", 7, HEAD + "x,x,x,x,x\n"),
    ("v/c.csv", 9, ""),
    ("v/d.csv", 7, HEAD),
    ("v/d.csv", 6, HEAD + "old,,,,\n"),
    ("v/e.csv", 7, HEAD + "first,,,,\nagain,,,,,\n"),
    ("v/e.csv", 7, HEAD + "second,,,,\ntoo,many,fields,in,this,one\n"),
]
WANT = {
    ("v/a.csv", 3, "2019-05-06", None, "7", "6\n", "S1"),
    ("v/b.csv", 2, "2019/05/06", None, None, None, " s2 "),
    ("v/e.csv", 9, "second", None, None, None, None),
}


@pytest.mark.parametrize("seed", [0, 1])
def test_merges_and_restarts_change_nothing(spark, scratch, seed, monkeypatch):
    rows = [(i, "b", key, dt.datetime(2019, 5, day), len(body), body) for i, (key, day, body) in enumerate(LANDED, 1)]
    draw = random.Random(seed)
    draw.shuffle(rows)
    schema = spark.createDataFrame([], FILES).schema
    args = spark, f"{scratch}/landed", schema, f"{scratch}/checkpoint", f"{scratch}/rows"
    for k in range(0, len(rows), 3):
        spark.createDataFrame(rows[k : k + 3], FILES).coalesce(2).write.mode("append").parquet(f"{scratch}/landed")
        if k == 3:  # a batch is part of the dataset, but the stream stops before it notes that
            real = FolderSet.replace
            with monkeypatch.context() as stopped:
                stopped.setattr(FolderSet, "replace", lambda *a: (real(*a), 1 / 0))
                with pytest.raises(Exception, match="ZeroDivisionError"):
                    start_visit_file_rows(*args, files_per_batch=1)
        start_visit_file_rows(*args, files_per_batch=1)
        if draw.random() < 0.7:
            before = visit_file_records(spark, f"{scratch}/rows")
            n = before.count()
            merge_visit_file_rows(spark, f"{scratch}/rows")
            assert before.count() == visit_file_records(spark, f"{scratch}/rows").count() == n
            folders = [f for found in FolderSet(spark, f"{scratch}/rows").labels().values() for f in found]
            assert len(folders) == 1 and sum(f.endswith(".parquet") for f in os.listdir(folders[0])) == 1
    got = visit_file_records(spark, f"{scratch}/rows").collect()
    assert len(got) == len(WANT) and {tuple(r) for r in got} == WANT
    assert [tuple(r) for r in unfit_visit_records(spark, f"{scratch}/rows").collect()] == [("v/e.csv", 9, 2, "too,many,fields,in,this,one")]
