"""Landed-CSV reports checked against plain Python over the same objects."""

from collections import Counter, defaultdict

import duckdb
import pytest

from landfall.plans import landing
from test_csv_text import plain_csv_records

TABLES = ["sf0.01", "sf0.1", "odd"]


def _current(data_root, tables):
    rows = duckdb.sql(
        f"SELECT object_id, bucket, object_key, uploaded_at, body FROM '{data_root}/{tables}/landing_objects.parquet'"
    ).fetchall()
    best = {}
    for oid, bucket, key, at, body in rows:
        k = (bucket, key)
        if k not in best or (at, oid) > best[k][:2]:
            best[k] = (at, oid, key, body)
    return [(oid, key, body) for _, oid, key, body in best.values()]


def _records(objects, columns):
    out = []
    for oid, key, body in objects:
        recs = plain_csv_records(body)
        if not recs:
            continue
        header = recs[0]
        for rec in recs[1:]:
            out.append((oid, key, tuple(rec[header.index(c)] if c in header and header.index(c) < len(rec) else None for c in columns)))
    return out


def _users(data_root, tables):
    objs = [o for o in _current(data_root, tables) if o[1].startswith("user/") and o[1].endswith(".csv")]
    return _records(objs, ["id", "name", "address", "phone"])


@pytest.mark.parametrize("tables", TABLES)
def test_merged_user_exports(spark, data_root, tables):
    got = Counter(tuple(r) for r in landing.run_read_user_exports_merged(spark, f"{data_root}/{tables}").collect())
    assert got == Counter((key, *vals) for _, key, vals in _users(data_root, tables))


@pytest.mark.parametrize("tables", TABLES)
def test_load_users_flags_registry_rows(spark, data_root, tables):
    roster = {tuple(r) for r in duckdb.sql(f"SELECT id, name, address FROM '{data_root}/{tables}/member_roster.parquet'").fetchall()}
    expected = Counter((key, v[0], v[1], v[2], (v[0], v[1], v[2]) in roster) for _, key, v in _users(data_root, tables))
    got = Counter(tuple(r) for r in landing.run_load_users_csv(spark, f"{data_root}/{tables}").collect())
    assert got == expected


@pytest.mark.parametrize("tables", TABLES)
def test_header_check_and_bad_records(spark, data_root, tables):
    objs = [o for o in _current(data_root, tables) if o[2]]
    expected_heads = Counter()
    expected_bad = set()
    for oid, key, body in objs:
        if not (key.endswith(".csv") or key.endswith(".txt")):
            continue
        recs = plain_csv_records(body)
        for n, rec in enumerate(recs[1:], start=1):
            if len(rec) != len(recs[0]):
                expected_bad.add((oid, key, n, len(rec), len(recs[0])))
        if key.startswith("user/") or key.startswith("store-master/"):
            prefix = "user/" if key.startswith("user/") else "store-master/"
            expected_heads[(prefix, ",".join(recs[0]))] += 0
            expected_heads[(prefix, ",".join(recs[0]), "files")] += 1
            expected_heads[(prefix, ",".join(recs[0]), "records")] += len(recs) - 1
    got = landing.run_csv_header_check(spark, f"{data_root}/{tables}").collect()
    assert {(r.prefix, r.header): (r.files, r.records) for r in got} == {
        (p, h): (expected_heads[(p, h, "files")], expected_heads[(p, h, "records")]) for (p, h, *rest) in expected_heads if not rest
    }
    bad = {tuple(r) for r in landing.run_csv_bad_records(spark, f"{data_root}/{tables}").collect()}
    assert bad == expected_bad


@pytest.mark.parametrize("tables", TABLES)
def test_user_export_conflicts(spark, data_root, tables):
    variants, files = defaultdict(set), defaultdict(set)
    for _, key, (i, name, address, _) in _users(data_root, tables):
        if i is not None:
            variants[i].add((name, address))
            files[i].add(key)
    expected = {(i, len(v), len(files[i])) for i, v in variants.items() if len(v) > 1}
    got = {tuple(r) for r in landing.run_user_export_conflicts(spark, f"{data_root}/{tables}").collect()}
    assert got == expected


@pytest.mark.parametrize("tables", TABLES)
def test_reconcile_user_exports(spark, data_root, tables):
    actual = {v[:3] for _, _, v in _users(data_root, tables)}
    roster = {tuple(r) for r in duckdb.sql(f"SELECT id, name, address FROM '{data_root}/{tables}/member_roster.parquet'").fetchall()}
    expected = {(*r, "missing") for r in roster - actual} | {(*r, "unexpected") for r in actual - roster}
    got = {tuple(r) for r in landing.run_reconcile_user_exports(spark, f"{data_root}/{tables}").collect()}
    assert got == expected
