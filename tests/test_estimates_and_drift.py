"""Estimates against exact results and their stated error, and reports on made-up store exports."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb

from landfall.plans import landing, profiles, visits
from landfall.session import load_table
from landfall.streaming.landing import landed_user_rows, start_landing_users
from test_landed_jobs import OBJECTS, objects
from test_streaming import _drop


def test_distinct_members_are_estimated_within_five_deviations(spark, data_root):
    puts = f"CREATE VIEW kv_puts AS SELECT * FROM '{data_root}/sf0.01/kv_puts.parquet'"
    con = duckdb.connect()
    con.execute(puts)
    exact = con.execute(
        profiles.PUTS_CTE + "SELECT table_name, CAST(put_at AS DATE), count(*), count(DISTINCT Id) FROM valid GROUP BY 1, 2"
    ).fetchall()
    rows = profiles.run_approx_distinct_members_per_day(spark, f"{data_root}/sf0.01").collect()
    got = {(r.table_name, r.day): (r.puts, r.approx_ids) for r in rows}
    assert len(got) == len(exact)
    for table, day, n, ids in exact:
        assert got[table, day][0] == n and abs(got[table, day][1] - ids) <= max(1, 0.05 * ids)


def test_visit_quantiles_split_the_hours(spark, data_root):
    hours = defaultdict(list)
    for r in visits.run_hourly_store_visits(spark, f"{data_root}/sf0.01").collect():
        hours[r.store_code].append(r.visit_count)
    rows = visits.run_approx_visit_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert {r.store for r in rows} == set(hours)
    for r in rows:
        n = len(hours[r.store])
        assert r.hours == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(v < value for v in hours[r.store]) <= q * n + 1 and sum(v <= value for v in hours[r.store]) >= q * n - 1


def test_sample_repeats_and_keeps_its_share(spark, data_root):
    table = load_table(spark, f"{data_root}/sf0.01", "visit_hours").cache()
    draw = lambda: Counter(tuple(r) for r in visits.run_stratified_visit_sample(spark, f"{data_root}/sf0.01").collect())
    sample, everything = draw(), Counter(tuple(r) for r in table.select(*visits.RAW_COLUMNS).collect())
    n = everything.total()
    assert sample == draw() and sample <= everything
    assert abs(sample.total() - 0.01 * n) < 5 * (0.01 * n) ** 0.5


def test_counts_are_cleaned_without_a_sort(spark, data_root):
    report = visits.run_daily_store_visits(spark, f"{data_root}/sf0.01")
    assert "SortAggregate" not in report._jdf.queryExecution().toString()


def test_store_drift_and_preview(spark):
    files = objects(
        spark,
        ("store-master/a.txt", 6, "store_code,store_name,prefecture,address,open_date\ns1,One,Tokyo,a,\nS2,Old,Osaka,b,\nS4,Four,Nara,c,\n"),
        ("store-master/b.txt", 7, "store_code,store_name,prefecture,address,open_date,store_type\nS2,A name longer than twenty,Kyoto,b,,outlet\n"),
    )
    master = spark.createDataFrame(
        [("S1 ", "One　", "Tokyo"), ("S2", "Two", "Kyoto"), ("S3", "Three", "Nara")], "store_code string, store_name string, prefecture string"
    )
    assert {tuple(r) for r in landing.store_master_drift(files, master).collect()} == {
        ("S2", "name_differs"), ("S3", "missing_in_files"), ("S4", "missing_in_table")
    }
    shown = landing.inspect_store_master_files(files, n=2).collect()
    assert [(r.store_code, r.store_type) for r in shown] == [("S2", "outlet"), ("S2", None)]
    assert len(shown[0].store_name) == 20


def test_landed_users_are_added_once(spark, scratch):
    schema = spark.createDataFrame([], OBJECTS).schema
    rows = [(i, "b", f"user/{i}.csv", dt.datetime(2019, 5, 6), 0, body) for i, body in ((1, "id,name\n1,A\n"), (2, "name,id\nB,2\n"))]
    for n, row in enumerate(rows):
        _drop(spark, [row], OBJECTS, f"{scratch}/in", n)
        start_landing_users(spark, f"{scratch}/in", schema, f"{scratch}/checkpoint", f"{scratch}/out")
    assert sorted((r.id, r.name) for r in landed_user_rows(spark, f"{scratch}/out").collect()) == [("1", "A"), ("2", "B")]
