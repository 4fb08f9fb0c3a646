"""Streaming jobs over small drops built here: a copy, a resend that lands late, and a restart."""

import datetime as dt
import os

from landfall.streaming.profiles import profile_snapshot_table, quarantined_puts, start_profile_snapshot
from landfall.streaming.visits import hourly_visits_table, late_visits_table, start_hourly_visits

VISIT_COLUMNS = "visit_date string, week_name string, visit_hour string, visit_count long, store_code string, " \
    "gate_id long, source_file string, received_at timestamp_ntz"


def _drop(spark, rows, schema, source, n):
    path = f"{source}/drop{n}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".tmp")
    name = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(source, exist_ok=True)
    os.rename(f"{path}.tmp/{name}", f"{source}/drop{n}.parquet")
    os.utime(f"{source}/drop{n}.parquet", (1_500_000_000 + n, 1_500_000_000 + n))


def test_hourly_visits_revise_and_restart(spark, scratch):
    t = lambda s: dt.datetime.fromisoformat(s)
    first = [
        ("2019-05-06", "Monday", "10", 5, "S0000001", 1, "f1.csv", t("2019-05-07 01:00:00")),
        ("2019-05-06", "Monday", "10", 5, "S0000001", 1, "f1.csv", t("2019-05-07 01:00:00")),
        ("2019/05/06", None, "10", 7, "s0000001 ", 2, "f1.csv", t("2019-05-07 01:00:00")),
        ("2019-05-06", "Monday", "11", -1, "S0000001", 1, "f1.csv", t("2019-05-07 01:00:00")),
    ]
    resend = [("2019-05-06", "Monday", "10", 9, "S0000001", 1, "f1_r1.csv", t("2019-05-10 01:00:00"))]
    source, ck, out, late = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out", f"{scratch}/late"
    _drop(spark, first, VISIT_COLUMNS, source, 1)
    start_hourly_visits(spark, source, spark.createDataFrame([], VISIT_COLUMNS).schema, ck, out, late_output=late)
    assert [tuple(r) for r in hourly_visits_table(spark, out).collect()] == [("S0000001", dt.date(2019, 5, 6), 10, 12, 2)]
    _drop(spark, resend, VISIT_COLUMNS, source, 2)
    start_hourly_visits(spark, source, spark.createDataFrame([], VISIT_COLUMNS).schema, ck, out, late_output=late)
    assert [tuple(r) for r in hourly_visits_table(spark, out).collect()] == [("S0000001", dt.date(2019, 5, 6), 10, 16, 2)]
    assert [tuple(r) for r in late_visits_table(spark, out).collect()] == [("S0000001", dt.date(2019, 5, 6), 10, 7, 9)]
    assert spark.read.parquet(late).count() == 1


def test_future_dated_row_drops_nothing(spark, scratch):
    at = dt.datetime(2019, 5, 7, 1)
    row = lambda day, n: (day, "Monday", "10", n, "S0000001", 1, "f.csv", at)
    source, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    schema = spark.createDataFrame([], VISIT_COLUMNS).schema
    for n, day in enumerate(["2029-05-06", "2019-05-06", "2019-05-05"]):
        _drop(spark, [row(day, n + 1)], VISIT_COLUMNS, source, n)
        start_hourly_visits(spark, source, schema, ck, out)
    assert sorted(r.visits for r in hourly_visits_table(spark, out).collect()) == [1, 2, 3]
    assert late_visits_table(spark, out).count() == 0  # no allowance has passed yet
    assert late_visits_table(spark, out, ended=True).count() == 3


PUT_COLUMNS = "put_id long, table_name string, put_at timestamp_ntz, item string"


def test_profile_snapshot_restarts_without_repeats(spark, scratch):
    t = dt.datetime(2019, 5, 6, 1, 0, 0)
    # Puts made up for the test; put 3 is cut off.
    one = [(1, "p", t, '{"Id": {"S": "1"}, "a": {"S": "x"}}'), (2, "p", t, '{"Id": {"S": "2"}}'), (3, "p", t, '{"Id": {"S"')]
    two = [(2, "p", t, '{"Id": {"S": "2"}}'), (4, "p", t, '{"Id": {"S": "1"}}'), (3, "p", t, '{"Id": {"S"')]
    source, ck, out, bad = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out", f"{scratch}/bad"
    schema = spark.createDataFrame([], PUT_COLUMNS).schema
    _drop(spark, one, PUT_COLUMNS, source, 1)
    start_profile_snapshot(spark, source, schema, ck, out, bad)
    _drop(spark, two, PUT_COLUMNS, source, 2)
    start_profile_snapshot(spark, source, schema, ck, out, bad)
    assert sorted((r.Id, r.put_id) for r in profile_snapshot_table(spark, out).collect()) == [("1", 4), ("2", 2)]
    assert [r.put_id for r in quarantined_puts(spark, bad).collect()] == [3]
