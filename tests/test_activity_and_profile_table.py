"""Members by span of days and typed profile tables, against plain Python. All rows are made up for the tests."""

import datetime as dt
import random
import uuid

from landfall.plans.activity import daily_summaries, members_by_span, take_in_days
from landfall.plans.profile_table import publish_items, table_values

PUTS = "put_id long, table_name string, put_at timestamp_ntz, item string"


def test_spans_of_days(spark, scratch):
    draw, puts = random.Random(4), []
    for day in [1, 2, 3, 5, 6, 8, 13]:
        for _ in range(draw.randrange(1, 400)):
            item = f'{{"Id": {{"S": "{draw.randrange(600)}"}}}}' if draw.random() < 0.95 else '{"Id": {"N": "1"}}'
            puts.append((len(puts), draw.choice("aab"), dt.datetime(2019, 5, day, draw.randrange(24)), item))
    first = [p for p in puts if p[2].day < 6]
    take_in_days(spark.createDataFrame(first + first[:50], PUTS), scratch)
    # Later days come on their own; one of the old days comes again.
    take_in_days(spark.createDataFrame([p for p in puts if p[2].day > 5 or p[2].day == 2], PUTS), scratch)
    got = {(r.table_name, r.first_day.day, r.last_day.day): (r.puts, r.members) for r in members_by_span(daily_summaries(spark, scratch)).collect()}
    valid = [p for p in puts if '"S"' in p[3]]
    want = {}
    for table in "ab":
        days = sorted({p[2].day for p in valid if p[1] == table})
        for a in days:
            for b in (d for d in days if d >= a):
                own = [p for p in valid if p[1] == table and a <= p[2].day <= b]
                want[table, a, b] = len(own), len({p[3] for p in own})
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - n) <= 0.03 * n + 1 for k, (_, n) in want.items())


def test_no_days(spark, scratch):
    take_in_days(spark.createDataFrame([], PUTS), scratch)
    assert members_by_span(daily_summaries(spark, scratch)).count() == 0


def test_types_follow_from_the_items(spark, scratch):
    items = [
        ("1", '{"Id":{"S":"1"},"n":{"N":"12"},"d":{"N":"1"},"b":{"BOOL":true},"l":{"SS":["x","y z"]},"m":{"S":""},"N":{"S":"case"}}'),
        ("2", '{"Id":{"S":"2"},"n":{"N":"-3"},"d":{"N":"2.50"},"b":{"NULL":true},"l":{"S":"one"},"m":{"N":"07"},"q":{"B":"eA=="}}'),
        ("3", '{"Id":{"S":"3"},"big":{"N":"9223372036854775808"},"m":{"BOOL":false}}'),
    ]
    database = f"profile_{uuid.uuid4().hex[:8]}"
    columns = publish_items(spark.createDataFrame(items, "Id string, item string"), database, "items", scratch)
    table = spark.table(f"{database}.items")
    assert {a: t for a, (_, t) in columns.items()} == {
        "N": "string", "b": "boolean", "big": "double", "d": "double", "l": "array<string>", "m": "string", "n": "bigint"
    }
    assert len({c.lower() for c in table.columns}) == len(table.columns) == 8
    assert {(r[0], r[1], r[3], r[4]) for r in table_values(table, columns).collect()} == {
        ("1", "n", 12.0, None), ("1", "d", 1.0, None), ("1", "b", None, "true"), ("1", "l", None, "x"), ("1", "l", None, "y z"),
        ("1", "m", None, ""), ("1", "N", None, "case"), ("2", "n", -3.0, None), ("2", "d", 2.5, None), ("2", "l", None, "one"),
        ("2", "m", None, "07"), ("3", "big", 9223372036854775808.0, None), ("3", "m", None, "false"),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/left_out").collect()] == [("2", "q", "B")]
    # Another state may have other attributes.
    publish_items(spark.createDataFrame([("4", '{"Id":{"S":"4"},"n":{"S":"x"}}')], "Id string, item string"), database, "items", f"{scratch}/2")
    assert [tuple(r) for r in spark.table(f"{database}.items").collect()] == [("4", "x")]
