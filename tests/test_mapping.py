"""Column mappings: renames, strict-form conversions, missing columns, strict mode."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from landfall.operators.mapping import apply_mapping, mappings_from_rules, select_fields


def test_text_to_long(spark):
    values = ["12", " 12 ", "007", "12.7", "abc", "", str(2**63), None, "-3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r.n for r in apply_mapping(df, [("v", "string", "n", "long")]).collect()]
    assert out == [12, 12, 7, None, None, None, None, None, -3]


def test_strict_raises_on_failed_conversion(spark):
    df = spark.createDataFrame([("12",), ("abc",)], "v string")
    with pytest.raises(PySparkException):
        apply_mapping(df, [("v", "string", "n", "long")], strict=True).collect()


def test_dates_booleans_doubles(spark):
    df = spark.createDataFrame(
        [("2019-05-06", "true", "1116.6"), ("2019/05/06", "yes", "n/a"), ("2019-02-30", "false", " 3 ")],
        "d string, b string, x string",
    )
    rows = apply_mapping(
        df, [("d", "string", "day", "date"), ("b", "string", "flag", "boolean"), ("x", "string", "area", "double")]
    ).collect()
    assert [r.day for r in rows] == [dt.date(2019, 5, 6), None, None]
    assert [r.flag for r in rows] == [True, None, False]
    assert [r.area for r in rows] == [1116.6, None, 3.0]


def test_missing_source_is_null_and_order_follows_rules(spark):
    df = spark.createDataFrame([("a", 1)], "s string, n long")
    out = apply_mapping(df, [("n", "long", "num", "string"), ("lost", "string", "lost", "string"), ("s", "string", "t", "string")])
    assert out.columns == ["num", "lost", "t"]
    assert out.collect()[0] == ("1", None, "a")


def test_duplicate_targets_raise(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    with pytest.raises(ValueError, match="duplicate"):
        apply_mapping(df, [("x", "string", "z", "string"), ("y", "string", "z", "string")])


def test_timestamps_keep_their_kind(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2019-05-07 01:04:44' AS t")
    out = apply_mapping(df, [("t", "timestamp", "received", "timestamp")])
    assert out.schema["received"].dataType.typeName() == "timestamp_ntz"


def test_dotted_names_are_literal(spark):
    df = spark.createDataFrame([("v",)], "`a.b` string")
    assert apply_mapping(df, [("a.b", "string", "c", "string")]).collect()[0].c == "v"


def test_rules_from_table(spark, data_root):
    rules = spark.read.parquet(f"{data_root}/sf0.01/mapping_rules.parquet")
    typed = mappings_from_rules(rules, "export-visit-hours-typed")
    assert [r[2] for r in typed] == ["visit_day", "hour", "visitors", "store", "gate", "received"]


def test_select_fields(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_fields(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        select_fields(df, ["zz"])
