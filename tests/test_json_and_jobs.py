"""JSON rows, the generic incremental file job and the CSV inspection job."""

import json
import os

from landfall.functions.json_rows import from_json_rows, to_json_rows
from landfall.sources.csv_files import inspect_csv
from landfall.streaming.files import run_incremental


def test_json_rows_round_trip(spark):
    df = spark.createDataFrame([("1", "a\"b\n日本", None), ("2", "", "x")], "id string, name string, email string")
    values = [json.loads(r.value) for r in to_json_rows(df).collect()]
    assert values[0] == {"id": "1", "name": 'a"b\n日本'} and values[1] == {"id": "2", "name": "", "email": "x"}
    assert "email" in json.loads(to_json_rows(df, keep_nulls=True).first().value)
    back = from_json_rows(to_json_rows(df), "value", "id string, name string, email string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_incremental_files_once(spark, scratch):
    os.makedirs(f"{scratch}/in")
    schema = spark.createDataFrame([], "k string, v long").schema

    def drop(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{scratch}/stage/{name}")
        part = [f for f in os.listdir(f"{scratch}/stage/{name}") if f.endswith(".json")][0]
        os.link(f"{scratch}/stage/{name}/{part}", f"{scratch}/in/{name}.json")

    run = lambda: run_incremental(
        spark, "load-events", "datasource0", f"{scratch}/in", schema, lambda d: d.where("v >= 0"),
        f"{scratch}/out", f"{scratch}/state", source_format="json",
    )
    drop("a", [("x", 1)])
    run()
    run()
    drop("b", [("y", 2), ("z", -1)])
    run()
    assert sorted((r.k, r.v) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("x", 1), ("y", 2)]


def test_inspect_csv(spark, scratch):
    os.makedirs(f"{scratch}/store-master")
    with open(f"{scratch}/store-master/a.txt", "w") as f:
        f.write("store_code,store_name\nS2," + "x" * 30 + "\nS1,b\n")
    rows = inspect_csv(spark, f"{scratch}/store-master", 1, order_by=["store_code"]).collect()
    assert [(r.store_code, r.store_name) for r in rows] == [("S1", "b")]
    rows = inspect_csv(spark, f"{scratch}/store-master", order_by=["store_code"]).collect()
    assert rows[1].store_name == "x" * 17 + "..."
