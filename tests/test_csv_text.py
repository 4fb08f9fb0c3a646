"""CSV splitting of landed objects, checked against a character-by-character parser in plain Python."""

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.functions.csv_text import csv_fields
from landfall.sources.landing import object_headers, read_landed_csv, split_records


def plain_csv_records(text):
    """Records of CSV text as lists of values: None for an empty unquoted field."""
    if text.startswith("﻿"):
        text = text[1:]
    records, fields, cur = [], [], []
    quoted = in_quotes = False
    started = False
    i = 0
    while i < len(text):
        c = text[i]
        started = True
        if in_quotes:
            if c == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                cur.append(c)
        elif c == '"' and not cur and not quoted:
            in_quotes = quoted = True
        elif c == ",":
            fields.append("".join(cur) if (cur or quoted) else None)
            cur, quoted = [], False
        elif c == "\n" or (c == "\r" and i + 1 < len(text) and text[i + 1] == "\n"):
            if c == "\r":
                i += 1
            fields.append("".join(cur) if (cur or quoted) else None)
            records.append(fields)
            fields, cur, quoted, started = [], [], False, False
        else:
            cur.append(c)
        i += 1
    if started:
        fields.append("".join(cur) if (cur or quoted) else None)
        records.append(fields)
    return records


# Bodies made up for the test: quoting, line ends, a byte-order mark, short and long records.
MADE_UP = [
    (1, "user/a.csv", "id,name,address\r\n1,\"Sato, Ken\",\"Tokyo\nroom 3\"\r\n2,,\"\"\r\n"),
    (2, "user/b.csv", "﻿name,id,address\n\"He said \"\"hi\"\"\",3,x\n4\n"),
    (3, "user/c.csv", "id,name,address\n5,  padded  ,日本　語\n6,a,b,extra"),
    (4, "user/d.csv", "id,name,address\n"),
    (5, "user/e.csv", ""),
    (6, "user/f.csv", "id,name,address\r\n7,\"\",\r\n7,\"\",\r\n"),
]


def _objects(spark, rows):
    return spark.createDataFrame(rows, "object_id long, object_key string, body string")


def _spark_records(objects):
    recs = split_records(objects).select("object_id", "record_no", "header", "fields").collect()
    return {(r.object_id, r.record_no): (list(r.header), list(r.fields)) for r in recs}


def _plain(rows):
    out = {}
    for oid, _, body in rows:
        recs = plain_csv_records(body)
        for n, rec in enumerate(recs[1:], start=1):
            out[(oid, n)] = (recs[0], rec)
    return out


def test_made_up_bodies(spark):
    assert _spark_records(_objects(spark, MADE_UP)) == _plain(MADE_UP)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_landed_objects_match_plain(spark, data_root, tables):
    path = f"{data_root}/{tables}/landing_objects.parquet"
    rows = duckdb.sql(f"SELECT object_id, object_key, body FROM '{path}'").fetchall()
    assert _spark_records(spark.read.parquet(path)) == _plain(rows)


def test_headers_and_record_counts(spark):
    got = {r.object_id: (list(r.header), r.records) for r in object_headers(_objects(spark, MADE_UP)).collect()}
    assert got[2] == (["name", "id", "address"], 2)
    assert got[4] == (["id", "name", "address"], 0)
    assert 5 not in got


def test_differing_headers_raise_unless_aligned(spark):
    objects = _objects(spark, MADE_UP[:2])
    with pytest.raises(ValueError, match="differing CSV headers"):
        read_landed_csv(objects)
    rows = read_landed_csv(objects, ["id", "name", "address"], align_by_name=True).collect()
    got = sorted((r.object_id, r.id or "", r.name or "", r.address) for r in rows)
    assert got == [
        (1, "1", "Sato, Ken", "Tokyo\nroom 3"),
        (1, "2", "", ""),
        (2, "", "4", None),
        (2, "3", 'He said "hi"', "x"),
    ]


def test_short_record_is_null_filled(spark):
    rows = read_landed_csv(_objects(spark, [MADE_UP[2]]), align_by_name=True).orderBy("id").collect()
    assert rows[0].name == "  padded  " and rows[0].address == "日本　語"
    assert (rows[1].id, rows[1].name, rows[1].address) == ("6", "a", "b")


def test_repeated_lines_give_repeated_rows(spark):
    rows = read_landed_csv(_objects(spark, [MADE_UP[5]])).collect()
    assert len(rows) == 2 and rows[0].name == "" and rows[0].address is None


def test_empty_first_fields(spark):
    rows = spark.createDataFrame([(",b",), (",,",), ('"",b,"c,"',), ("",), ("a",)], "record string")
    assert [r[0] for r in rows.select(csv_fields(F.col("record"))).collect()] == [
        [None, "b"], [None, None, None], ["", "b", "c,"], [None], ["a"]
    ]
