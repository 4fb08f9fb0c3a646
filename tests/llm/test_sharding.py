"""Shards hold every record once, in an order that no property of the records decides."""

from collections import Counter

import pytest

from landfall.llm.sharding import shuffle_into_shards


def laid_out(result):
    return sorted(result.select("shard", "slot", "doc_id", "text").collect(), key=lambda r: (r.shard, r.slot))


@pytest.mark.parametrize("n", [0, 1, 5, 1000])
def test_shards_are_whole_and_even(spark, scratch, n):
    # A third of the rows are copies of one row.
    rows = [(None if i % 9 == 1 else i if i % 3 else 7, "same" if i % 3 == 0 else None if i % 5 == 0 else f"text {i}", i) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(4)
    result = shuffle_into_shards(df, f"{scratch}/shards", shards=7, bucket_bytes=500)
    assert result.columns == ["doc_id", "text", "shard", "slot"]
    got = laid_out(result)
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert [r.slot for r in got] == [i for shard in range(7) for i in range(sizes[shard])]
    assert not n or max(sizes[s] for s in range(7)) - min(sizes[s] for s in range(7)) <= 1


def test_order_is_random_and_repeatable(spark, scratch):
    df = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', 20) AS text")
    first, again, other = (
        [r.doc_id for r in laid_out(shuffle_into_shards(df, f"{scratch}/{k}", shards=4, seed=seed, bucket_bytes=9000))]
        for k, seed in enumerate((1, 1, 2))
    )
    assert first == again != other
    # In a random order, neighbours are a third of the range apart on average, and shards get all parts of it.
    assert 1200 < sum(abs(a - b) for a, b in zip(first, first[1:])) / 3999 < 1467
    assert all(200 < sum(i < 1000 for i in first[k : k + 1000]) < 300 for k in range(0, 4000, 1000))


def test_copies_spread_over_buckets(spark, scratch):
    df = spark.createDataFrame([(1, "copy")] * 2000, "doc_id long, text string")
    assert laid_out(shuffle_into_shards(df, f"{scratch}/shards", shards=3, bucket_bytes=1000))[-1].slot == 666
