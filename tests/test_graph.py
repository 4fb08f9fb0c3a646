import random

from landfall.operators.graph import components_from_groups, connected_components


def plain(edges):
    group = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_match_plain_propagation(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(7, 7), (3, 4), (4, 3)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame([*edges, (9, None), (5, 5)], "x long, y long")
    assert {r.node: r.component for r in connected_components(df).collect()} == plain(edges)


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    df = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in connected_components(df).collect()} == {0}


def test_groups_link_their_members(spark):
    rows = [("c", "1"), ("b", "1"), ("b", "2"), ("a", "2"), ("z", "3"), (None, "3"), ("q", None)]
    got = components_from_groups(spark.createDataFrame(rows, "item string, group string"))
    assert {tuple(r) for r in got.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("z", "z")}
