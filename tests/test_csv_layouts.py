"""Many CSV files of differing layouts read as one table. All file contents are made up for the tests."""

import csv
import io

import pytest

from landfall.plans.partners import STORE_FIELDS, PartnerFiles, load_partner_stores
from landfall.sources.csv_files import csv_index, read_csv_paths


def put(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("sep", [",", "\t", ";", "|"])
def test_layouts_align_by_name(spark, tmp_path, sep):
    def file(name, text):
        put(tmp_path, name, text.replace(",", sep))

    file("1.csv", 'a,b\n1,"x\n""y"" , z"\n2,\n')
    file("deep er/2.csv", '﻿b,a,"c d"\r\n" p\r\n\n",3,""\r\n　q,4\r\n')
    file("deep er/3{x}.csv", '"b",a,a\nr,5,6,7\n')
    file("4.csv", '"two\nlines",a\nv,8\n')
    file("5.csv", "a,b\n")
    file("6.csv", "")
    with pytest.raises(ValueError, match="differing"):
        read_csv_paths(spark, str(tmp_path), sep=sep)
    result = read_csv_paths(spark, str(tmp_path), sep=sep, merge_headers=True)
    assert set(result.columns) == {"object_key", "a", "b", "c d", "two\nlines"}
    assert rows_of(result.fillna("-"), "a", "b", "`c d`", "`two\nlines`") == [
        ("1", f'x\n"y" {sep} z', "-", "-"), ("2", "-", "-", "-"), ("3", " p\r\n\n", "", "-"), ("4", "　q", "-", "-"),
        ("5", "r", "-", "-"), ("8", "-", "-", "v"),
    ]
    assert rows_of(read_csv_paths(spark, str(tmp_path), sep=sep, merge_headers=True, columns=["b"]).na.drop(), "b") == [
        (" p\r\n\n",), ("r",), (f'x\n"y" {sep} z',), ("　q",)
    ]


def test_files_without_header(spark, tmp_path):
    put(tmp_path, "1.txt", "﻿1;x\n2\n")
    put(tmp_path, "2.txt", '3;"a;\r\nb";9\n')
    with pytest.raises(ValueError, match="need columns"):
        read_csv_paths(spark, str(tmp_path), sep=";", header=False)
    result = read_csv_paths(spark, str(tmp_path), sep=";", header=False, columns=["n", "t"])
    assert rows_of(result.fillna("-"), "n", "t") == [("1", "x"), ("2", "-"), ("3", "a;\r\nb")]


def test_large_files_are_split_unless_fields_hold_line_ends(spark, tmp_path):
    put(tmp_path, "plain/1.csv", "id,t\n" + "".join(f"{i},{'x' * 50}\n" for i in range(20_000)))
    put(tmp_path, "broken/1.csv", "id,t\n" + "".join(f'{i},"{"x" * 50}\n"\n' for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert {r.line_end for r in csv_index(spark, [f"{tmp_path}/plain"]).collect()} == {None}
        plain, broken = (read_csv_paths(spark, f"{tmp_path}/{k}") for k in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 5 and broken.rdd.getNumPartitions() == 1
        for df in (plain, broken):
            assert df.agg({"id": "count"}).first()[0] == df.select("id").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_files_give_no_rows(spark, tmp_path):
    put(tmp_path, "1.csv", "")
    assert read_csv_paths(spark, str(tmp_path), columns=["a"]).collect() == []


def test_partners_with_layouts_of_their_own(spark, tmp_path):
    stores = [
        [f"S{i}", text, kind, "東京都", "", 'a "b", c\nd;|\te', "2019-05-06" if i % 2 else ""]
        for i, (text, kind) in enumerate([(" padded　", "x"), ("a;b", "y"), ("|", "z"), ("\\", "z"), ("tab\t", "w")])
    ]

    def written(rows, sep, order, header):
        out = io.StringIO()
        writer = csv.writer(out, delimiter=sep, lineterminator="\n")
        writer.writerows([[STORE_FIELDS[k] for k in order]] * header + [[row[k] for k in order] for row in rows])
        return out.getvalue()

    order = list(range(7))
    put(tmp_path, "a/1.csv", written(stores[:1], ",", order, True))
    put(tmp_path, "a/2.csv", written(stores[1:2], ",", [3, 1, 0, 2, 6, 5, 4], True))
    put(tmp_path, "b/1.csv", written(stores[2:], "|", order[::-1], False))
    partners = [PartnerFiles(f"{tmp_path}/a"), PartnerFiles(f"{tmp_path}/b", "|", False, STORE_FIELDS[::-1])]
    got = [["" if v is None else str(v) for v in r] for r in load_partner_stores(spark, partners).orderBy("store_code").collect()]
    assert got == stores
