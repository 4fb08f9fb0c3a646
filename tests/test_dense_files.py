"""Visit jobs over files whose compressed size tells little about their rows: nothing large is sent whole to
every machine, and no task aggregates more than its share."""

import datetime as dt

from landfall.operators import keyed
from landfall.plans import visits
from landfall.streaming.visits import _winners, late_visits_table

COLUMNS = "visit_date string, week_name string, visit_hour string, visit_count long, store_code string, " \
    "gate_id long, source_file string, received_at timestamp_ntz"


def _rows(spark, hours, day="2019-05-06", gate=1):
    at = dt.datetime(2019, 5, 7, 1)
    return spark.createDataFrame([(day, None, str(h), 5, "S0000001", gate, "f.csv", at) for h in hours], COLUMNS)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_outages_need_no_broadcast(spark):
    rows = _rows(spark, [0, 1, 5, 23]).union(_rows(spark, [3], "2019-05-26"))
    outages = visits.gate_outages(rows)
    assert "Broadcast" not in _plan(outages)
    found = sorted((r.start, r.hours) for r in outages.collect())
    assert found == [
        (dt.datetime(2019, 5, 6, 2), 3), (dt.datetime(2019, 5, 6, 6), 17),
        (dt.datetime(2019, 5, 7, 0), 19 * 24 + 3), (dt.datetime(2019, 5, 26, 4), 20),
    ]


def test_missing_hours_need_no_broadcast(spark):
    # The second gate counted on a day outside the window alone, so it misses all hours.
    missing = visits.missing_gate_hours(_rows(spark, [0, 7]).union(_rows(spark, [7], "2019-05-27", gate=2)))
    assert "Broadcast" not in _plan(missing)
    found = {(r.gate_id, r.visit_date, r.hour) for r in missing.collect()}
    grid = {(g, dt.date(2019, 5, 6) + dt.timedelta(d), h) for g in (1, 2) for d in range(21) for h in range(24)}
    assert found == grid - {(1, dt.date(2019, 5, 6), 0), (1, dt.date(2019, 5, 6), 7)}


def test_cleaning_with_stored_winners_needs_no_broadcast(spark, scratch):
    rows = _rows(spark, [1, 1, 2])
    visits._winners(visits.parse_visits(rows)).write.parquet(f"{scratch}/winners")
    left_out = visits.visit_quarantine(rows, spark.read.parquet(f"{scratch}/winners"))
    assert "Broadcast" not in _plan(left_out)
    assert [(r.visit_hour, r.reason) for r in left_out.collect()] == [("1", "duplicate")]


def test_quarantine_needs_no_broadcast(spark, scratch):
    _rows(spark, [1, 1, 2, 99]).write.parquet(f"{scratch}/rows")
    left_out = visits.visit_quarantine(spark.read.parquet(f"{scratch}/rows"))
    assert "Broadcast" not in _plan(left_out)
    assert sorted(r.reason for r in left_out.collect()) == ["bad_hour", "duplicate"]


def test_daily_counts_hold_each_gate_hour_once(spark):
    daily = visits.daily_store_visits(_rows(spark, [0, 7, 23]).union(_rows(spark, [7], gate=2)))
    assert "Expand" not in _plan(daily)
    assert [tuple(r) for r in daily.collect()] == [("S0000001", dt.date(2019, 5, 6), 20, 3, 2)]


def test_rows_of_a_file_are_dealt_out_before_they_are_compared(spark):
    report = visits.duplicate_delivery_report(_rows(spark, [1, 1, 2]))
    assert "hashpartitioning(source_file" in _plan(report) and "REPARTITION_BY_NUM" in _plan(report)
    assert [(r.rows, r.distinct_rows, r.copies) for r in report.collect()] == [(3, 2, 1)]


def test_streamed_rows_are_dealt_out_before_they_are_sorted(spark):
    winners = _winners(_rows(spark, [1, 1, 2]))
    assert "REPARTITION_BY_NUM" in _plan(winners)
    assert winners.count() == 2


def test_late_totals_deal_out_the_log_before_it_is_sorted(spark, scratch):
    _winners(_rows(spark, [1, 1, 2])).write.parquet(f"{scratch}/log/epoch=0")
    totals = late_visits_table(spark, f"{scratch}/log", ended=True)
    assert "REPARTITION_BY_NUM" in _plan(totals)
    assert sorted((r.hour, r.on_time_visits, r.late_visits) for r in totals.collect()) == [(1, 5, 0), (2, 5, 0)]


def test_more_rows_make_more_tasks(spark, scratch, monkeypatch):
    rows = _rows(spark, [h % 24 for h in range(48)])
    _winners(rows).write.parquet(f"{scratch}/log/epoch=0")
    monkeypatch.setattr(keyed, "TASK_ROWS", 2)
    assert ", 24), REPARTITION_BY_NUM" in _plan(_winners(rows))
    assert ", 24), REPARTITION_BY_NUM" in _plan(visits.clean_visits(rows))
    totals = late_visits_table(spark, f"{scratch}/log", ended=True)
    assert ", 12), REPARTITION_BY_NUM" in _plan(totals)
    assert sorted((r.hour, r.on_time_visits) for r in totals.collect()) == [(h, 5) for h in range(24)]
