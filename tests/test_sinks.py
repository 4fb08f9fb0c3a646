"""Writers: CSV round trips, partitioned datasets, growing catalog tables, keyed snapshots."""

import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import types as T
from landfall.sources.csv_files import read_csv, read_csv_paths

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\n\r日本　語\\x')), max_size=12)


def test_header_only_csv_counts_zero(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/empty.csv", "w") as f:
        f.write("id,name\r\n")
    df = read_csv(spark, scratch, "in/empty.csv")
    assert df.columns == ["id", "name"] and df.count() == 0


def test_read_csv_paths_descends_and_aligns(spark, scratch):
    os.makedirs(f"{scratch}/user/2019/12/06")
    with open(f"{scratch}/user/2019/12/06/users.csv", "w", newline="") as f:
        f.write("id,name,address\r\n1,xxx,xxx@example.co.jp\r\n2,yyy,yyy@example.co.jp\r\n")
    with open(f"{scratch}/user/2019/12/06/more.csv", "w") as f:
        f.write("name,id\nzzz,3\n")
    with pytest.raises(ValueError):
        read_csv_paths(spark, f"{scratch}/user")
    rows = read_csv_paths(spark, f"{scratch}/user", merge_headers=True).collect()
    assert sorted((r.id, r.name, r.address) for r in rows) == [
        ("1", "xxx", "xxx@example.co.jp"), ("2", "yyy", "yyy@example.co.jp"), ("3", "zzz", None)
    ]


SCHEMA = T.StructType([T.StructField("v", T.LongType()), T.StructField("p", T.StringType())])
