"""Type-tagged key-value items: parsing, state, scans."""

import pytest
from pyspark.errors import PySparkException

from landfall.sources.items import invalid_puts, item_state, read_items, scan_items

# Items made up for the test, including a cut-off item and an Id with another tag.
PUTS = [
    (1, "p", "2019-05-06 00:00:00", '{"Id": {"S": "1"}, "Column1": {"S": "A"}, "points": {"N": "12"}}'),
    (2, "p", "2019-05-06 01:00:00", '{"Id": {"S": "1"}, "Column1": {"S": "\\u30e1"}}'),
    (2, "p", "2019-05-06 01:00:00", '{"Id": {"S": "1"}, "Column1": {"S": "\\u30e1"}}'),
    (3, "p", "2019-05-06 02:00:00", '{"Id": {"S": "2"}, "active": {"BOOL": true}, "Column1": {"S": ""}}'),
    (4, "p", "2019-05-06 03:00:00", '{"Id": {"S": "3"}, "Colu'),
    (5, "p", "2019-05-06 04:00:00", '{"Id": {"N": "4"}}'),
]


def _puts(spark):
    return spark.createDataFrame(PUTS, "put_id long, table_name string, put_at string, item string").selectExpr(
        "put_id", "table_name", "CAST(put_at AS TIMESTAMP_NTZ) AS put_at", "item"
    )


def test_state_keeps_latest_whole_item(spark):
    state = {r.Id: r.put_id for r in item_state(_puts(spark)).collect()}
    assert state == {"1": 2, "2": 3}
    assert sorted(r.put_id for r in invalid_puts(_puts(spark)).collect()) == [4, 5]


def test_scan_gives_tag_text(spark):
    rows = {r.Id: r for r in scan_items(item_state(_puts(spark)), ["Id", "Column1", "points", "active"]).collect()}
    assert rows["1"].Column1 == "メ" and rows["1"].points is None
    assert rows["2"].active == "true" and rows["2"].Column1 == ""


def test_scan_rejects_malformed_and_other_tags(spark, scratch):
    with open(f"{scratch}/items.json", "w") as f:
        f.write('{"Id": {"S": "test"}, "Column1": {"S": "test1"}}\n{"Id": {"S": "x"}, "Column2": {"N": "5"}}\n')
    assert sorted(r.Id for r in read_items(spark, f"{scratch}/items.json").collect()) == ["test", "x"]
    with pytest.raises(PySparkException):
        read_items(spark, f"{scratch}/items.json", only_string_tags=True).collect()
    with open(f"{scratch}/bad.json", "w") as f:
        f.write('{"Id": {"S": "test"}\n')
    with pytest.raises(PySparkException):
        read_items(spark, f"{scratch}/bad.json").collect()
