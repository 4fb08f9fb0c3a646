"""Operators checked against brute-force Python on small rows built here, hot keys included."""

import random

from pyspark.sql import functions as F

from landfall.operators.basic import count_rows, distinct_rows, preview, reconcile, take
from landfall.operators.graph import components_from_groups
from landfall.operators.keyed import latest_per_key, previous_in_sequence, top_k_per_group


def test_previous_in_sequence_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    seq = 0
    for _ in range(3000):
        seq += rng.randint(1, 5)
        # One key takes about a third of the rows.
        key = "hot" if rng.random() < 0.33 else f"k{rng.randint(0, 60)}"
        rows.append((rng.choice(["t1", "t2"]), key, seq))
    df = spark.createDataFrame(rows, "table_name string, Id string, put_id long")
    got = {
        r.put_id: r.prev
        for r in previous_in_sequence(df, ["table_name", "Id"], "put_id", prev_col="prev", chunk_width=64).collect()
    }
    last, expected = {}, {}
    for t, k, s in sorted(rows, key=lambda r: r[2]):
        expected[s] = last.get((t, k))
        last[(t, k)] = s
    assert got == expected


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab") if rng.random() < 0.9 else "c", f"s{i:04d}", rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s string, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("s").asc()], 10, spread=8).collect()
    got = sorted((r.g, r.rank, r.s) for r in got)
    expected = []
    for g in "abc":
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)


def test_latest_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", 2, "z")], "k string, n long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("n")], ["n", "v"]).collect())
    assert got == [("a", 3, "y"), ("b", 2, "z")]


def test_components_match_union_find(spark):
    rng = random.Random(11)
    links = set()
    for i in range(400):
        for _ in range(rng.randint(0, 2)):
            links.add((f"m{i:03d}", f"g{rng.randint(0, 250)}"))
    # One large group links many members at once.
    links |= {(f"m{i:03d}", "big") for i in range(0, 400, 7)}
    df = spark.createDataFrame(sorted(links), "item string, group string")
    got = {r.item: r.component for r in components_from_groups(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for item, group in links:
        by_group.setdefault(group, []).append(item)
    for members in by_group.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for item, _ in links:
        comp.setdefault(find(item), []).append(item)
    expected = {item: min(items) for items in comp.values() for item in items}
    assert got == expected


def test_reconcile_is_a_multiset_difference(spark):
    expected = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    actual = spark.createDataFrame([(1, "a"), (1, "a"), (3, "c")], "id int, v string")
    got = sorted((r.id, r.v, r.side) for r in reconcile(actual, expected).collect())
    assert got == [(1, "a", "unexpected"), (2, None, "missing"), (3, "c", "unexpected")]
    assert reconcile(expected, expected).count() == 0
    assert sorted((r.id, r.side) for r in reconcile(actual, expected, as_sets=True).collect()) == [(2, "missing"), (3, "unexpected")]


def test_count_distinct_take_preview(spark):
    df = spark.createDataFrame([(1, "x" * 25), (1, "x" * 25), (2, None)], "id int, t string")
    assert count_rows(df).collect()[0].n == 3
    assert count_rows(df.where("id > 5")).collect()[0].n == 0
    assert distinct_rows(df, ["id"]).count() == 2
    assert [r.id for r in take(df, 2, order_by=[F.col("id").desc()]).collect()] == [2, 1]
    rows = preview(df, 2, order_by=["id"]).collect()
    assert rows[0].t == "x" * 17 + "..." and rows[0].id == "1"


def test_rank_in_sequence_matches_brute_force(spark):
    from landfall.operators.keyed import rank_in_sequence

    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}", rng.randint(0, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, id long")
    got = {r.id: r.rank for r in rank_in_sequence(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 37)).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])), start=1):
            expected[r[2]] = n
    assert got == expected
