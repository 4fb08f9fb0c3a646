"""Both pseudonymised copies, on made-up members."""

import datetime as dt

from landfall.plans.pseudonyms import pseudonymise_members

AT = dt.datetime(2019, 5, 6)
ITEMS = [
    '{"Id":{"S":"7"},"Column1":{"S":"Ann Example"},"points":{"N":"3"},"active":{"BOOL":true}}',
    '{"Id":{"S":"9"},"address":{"S":"1 Made-up Street"}}',
    '{"Id":{"N":"7"}}',
    '{"Id":{"S":"7"',
]


def test_copies_join_and_hold_nothing_personal(spark, scratch):
    puts = spark.createDataFrame([(i, "t", AT, x) for i, x in enumerate(ITEMS)], "put_id long, table_name string, put_at timestamp_ntz, item string")
    roster = spark.createDataFrame(
        [("7", "Ann Example", "1 Made-up Street", "active", AT)], "id string, name string, address string, status string, updated_at timestamp_ntz"
    )
    tokens = []
    for secret in ("one", "two"):
        copy = pseudonymise_members(puts, roster, f"{scratch}/{secret}", secret=secret)
        registry = spark.read.parquet(f"{scratch}/{secret}/registry")
        assert registry.columns == ["token", "status", "updated_at"]
        assert [r.put_id for r in copy.join(registry, "token").collect()] == [0]
        assert {tuple(r) for r in copy.drop("token", "put_at").collect()} == {
            (0, "t", None, None, "3", "true", "active"), (1, "t", None, None, None, None, None),
        }
        unreadable = spark.read.parquet(f"{scratch}/{secret}/unreadable_puts")
        assert unreadable.columns == ["put_id"] and sorted(r.put_id for r in unreadable.collect()) == [2, 3]
        tokens.append({r.token for r in copy.collect()})
    assert tokens[0].isdisjoint(tokens[1])
