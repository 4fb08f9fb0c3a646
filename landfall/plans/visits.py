"""Hourly gate counts: cleaning, the quarantine of rows left out, and the visit reports.

Cleaning rules. A row's date is ``visit_date`` read as ``yyyy-MM-dd`` or ``yyyy/MM/dd``; its hour
is ``visit_hour`` as an integer 0-23; its store is ``store_code`` trimmed and upper-cased; the
weekday comes from the date, never from ``week_name``. Rows with an unreadable date or hour, or a
null or negative count, are ignored. Per (store, gate, date, hour) only the row with the latest
``received_at`` counts, ties going to the larger count and then the smaller ``source_file``, so
copies count once and a resend replaces the earlier count. Rows still tied are ordered by their
remaining columns (nulls first), so the choice is repeatable.

The winner per gate-hour is chosen with a ``min`` over a packed struct, an aggregate that keeps one row of
any number of copies. Rows are dealt out by gate and day first, so that each task sorts a small share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import store_key
from landfall.functions.visits import (
    WINDOW_HOURS,
    WINDOW_START,
    epoch_micros,
    visit_day,
    visit_hour,
    weekday_name,
)
from landfall.operators.keyed import dealt_by
from landfall.session import fresh_dir, load_table

RAW_COLUMNS = [
    "visit_date",
    "week_name",
    "visit_hour",
    "visit_count",
    "store_code",
    "gate_id",
    "source_file",
    "received_at",
]
GATE_HOUR = ["store", "gate_id", "day", "hour"]
#: Copies of a row that one step writes out.
_COPIES = 10_000

# DuckDB statement of the cleaning rules, shared by the statements below.
CLEAN_VISITS_CTE = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(visit_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
           THEN CAST(try_strptime(visit_date, '%Y/%m/%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(visit_hour), '[0-9]{1,9}')
          AND TRY_CAST(trim(visit_hour) AS INTEGER) BETWEEN 0 AND 23
           THEN TRY_CAST(trim(visit_hour) AS INTEGER) END AS h,
    upper(trim(store_code)) AS s
  FROM visit_hours
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s, gate_id, d, h
                               ORDER BY received_at DESC, visit_count DESC, source_file ASC,
                                        visit_date NULLS FIRST, week_name NULLS FIRST,
                                        visit_hour NULLS FIRST, store_code NULLS FIRST) AS rn
  FROM parsed WHERE d IS NOT NULL AND h IS NOT NULL AND visit_count >= 0
), clean AS (
  SELECT s AS store, gate_id, d AS visit_date, h AS hour, dayname(d) AS weekday, visit_count,
         received_at, source_file
  FROM ranked WHERE rn = 1
), hourly AS (
  SELECT store, visit_date, hour, sum(visit_count) AS v, count(*) AS gates
  FROM clean GROUP BY store, visit_date, hour
)
"""


def parse_visits(visit_hours: DataFrame) -> DataFrame:
    """Raw rows plus ``store``, ``day`` and ``hour`` parsed by the cleaning rules."""
    return visit_hours.select(
        *RAW_COLUMNS,
        store_key(F.col("store_code")).alias("store"),
        visit_day(F.col("visit_date")).alias("day"),
        visit_hour(F.col("visit_hour")).alias("hour"),
    )


def _usable(p: DataFrame) -> Column:
    return p["day"].isNotNull() & p["hour"].isNotNull() & (F.coalesce(p["visit_count"], F.lit(-1)) >= 0)


def _winner_order() -> list[Column]:
    # min() over these picks: latest received_at, then larger count, then smaller source_file.
    return [
        (-epoch_micros(F.col("received_at"))).alias("o_received"),
        (-F.col("visit_count")).alias("o_count"),
        F.col("source_file").alias("o_file"),
    ]


def _winners(parsed: DataFrame, carry=RAW_COLUMNS) -> DataFrame:
    """One row per gate-hour: the counted row, packed with the ``carry`` columns. Carrying every
    raw column makes the choice among fully tied rows repeatable too (the quarantine needs that);
    the cleaned table only needs the fields that define the choice."""
    usable = dealt_by(parsed.where(_usable(parsed)), "gate_id", "day", rows=parsed.count())
    packed = F.struct(*_winner_order(), *[F.col(c) for c in carry])
    return usable.groupBy(*GATE_HOUR).agg(F.min(packed).alias("w"))


def _clean_from_winners(w: DataFrame) -> DataFrame:
    return w.select(
        "store",
        "gate_id",
        F.col("day").alias("visit_date"),
        "hour",
        weekday_name(F.col("day")).alias("weekday"),
        F.col("w.visit_count").alias("visit_count"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.source_file").alias("source_file"),
    )


def clean_visits(visit_hours: DataFrame) -> DataFrame:
    """One row per (store, gate_id, visit_date, hour) with a counted row:
    ``store, gate_id, visit_date, hour, weekday, visit_count, received_at, source_file``."""
    return _clean_from_winners(_winners(parse_visits(visit_hours), carry=["visit_count", "received_at", "source_file"]))


def _above_counts() -> Column:
    """A number above every count; times an arrival time it still fits in 38 digits."""
    return F.lit("10000000000000000000").cast("decimal(20,0)")


def _packed_count() -> Column:
    """Arrival time and count as one number, the later arrival and then the larger count on top. Its
    maximum is a hash aggregate; one over a struct that holds text would sort all raw rows."""
    since_year_one = epoch_micros(F.col("received_at")) + 62_135_596_800_000_000
    return since_year_one.cast("decimal(18,0)") * _above_counts() + F.col("visit_count").cast("decimal(19,0)")


def _unpacked_count(packed: Column) -> Column:
    return (packed % _above_counts()).cast("bigint")


def visit_counts(visit_hours: DataFrame) -> DataFrame:
    """The cleaned gate-hours with their count alone: ``store, gate_id, visit_date, hour, visit_count``."""
    parsed = parse_visits(visit_hours)
    best = parsed.where(_usable(parsed)).groupBy(*GATE_HOUR).agg(F.max(_packed_count()).alias("best"))
    return best.select(
        "store", "gate_id", F.col("day").alias("visit_date"), "hour", _unpacked_count(F.col("best")).alias("visit_count")
    )


CLEAN_VISIT_HOURS_SQL = CLEAN_VISITS_CTE + "SELECT * FROM clean"


def visit_quarantine(visit_hours: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Every input row the cleaning leaves out, with all its columns and the first reason that
    applies: ``bad_date``, ``bad_hour``, ``bad_count``, ``duplicate`` (a copy of the counted row)
    or ``superseded`` (another row of its gate-hour counts). Rows out plus rows counted equal the
    input.

    Identical rows are grouped and counted first, then matched to their gate-hour's winner; the
    multiplicity is restored at the end, so a huge group of copies is one row in the join.
    """
    parsed = parse_visits(visit_hours)
    bad = parsed.where(~_usable(parsed)).select(
        *RAW_COLUMNS,
        F.when(F.col("day").isNull(), "bad_date")
        .when(F.col("hour").isNull(), "bad_hour")
        .otherwise("bad_count")
        .alias("reason"),
    )
    usable = dealt_by(parsed.where(_usable(parsed)), "gate_id", "day", rows=parsed.count())
    groups = usable.groupBy(*GATE_HOUR, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    if winners is None:
        winners = _winners(parsed)
    winners = winners.select(*[F.col(k).alias(f"k_{k}") for k in GATE_HOUR], "w")
    # Null-safe on the key, so rows with a missing gate still meet their winner.
    on = [groups[k].eqNullSafe(winners[f"k_{k}"]) for k in GATE_HOUR]
    # Merged, as compressed winners look small enough to be sent whole to every machine.
    matched = groups.join(winners.hint("merge"), on)
    is_winner = F.lit(True)
    for c in RAW_COLUMNS:
        is_winner = is_winner & F.col(c).eqNullSafe(F.col(f"w.{c}"))
    left_out = matched.select(
        *RAW_COLUMNS,
        F.when(is_winner, F.col("n") - 1).otherwise(F.col("n")).alias("n"),
        F.when(is_winner, F.lit("duplicate")).otherwise(F.lit("superseded")).alias("reason"),
    ).where(F.col("n") > 0)
    # Copies come back in blocks, so that no row holds an array of all of them.
    blocks = left_out.withColumn("rest", F.explode(F.sequence(F.col("n"), F.lit(1), F.lit(-_COPIES))))
    copies = F.explode(F.sequence(F.lit(1), F.least("rest", F.lit(_COPIES)))).alias("copy")
    repeated = blocks.select(*RAW_COLUMNS, "reason", copies).drop("copy")
    return bad.unionByName(repeated)


VISIT_QUARANTINE_SQL = CLEAN_VISITS_CTE + """
, bad AS (
  SELECT visit_date, week_name, visit_hour, visit_count, store_code, gate_id, source_file, received_at,
         CASE WHEN d IS NULL THEN 'bad_date' WHEN h IS NULL THEN 'bad_hour' ELSE 'bad_count' END AS reason
  FROM parsed WHERE d IS NULL OR h IS NULL OR visit_count IS NULL OR visit_count < 0
), later AS (
  SELECT r.visit_date, r.week_name, r.visit_hour, r.visit_count, r.store_code, r.gate_id, r.source_file,
         r.received_at,
         CASE WHEN w.visit_date IS NOT DISTINCT FROM r.visit_date AND w.week_name IS NOT DISTINCT FROM r.week_name
               AND w.visit_hour IS NOT DISTINCT FROM r.visit_hour AND w.visit_count IS NOT DISTINCT FROM r.visit_count
               AND w.store_code IS NOT DISTINCT FROM r.store_code AND w.source_file IS NOT DISTINCT FROM r.source_file
               AND w.received_at IS NOT DISTINCT FROM r.received_at THEN 'duplicate' ELSE 'superseded' END AS reason
  FROM ranked r JOIN ranked w
    ON w.rn = 1 AND w.s = r.s AND w.gate_id IS NOT DISTINCT FROM r.gate_id AND w.d = r.d AND w.h = r.h
  WHERE r.rn > 1
)
SELECT * FROM bad UNION ALL SELECT * FROM later"""


def hourly_visits(clean: DataFrame) -> DataFrame:
    """Store visits per (store, visit_date, hour): sum over gates, and the number of gates."""
    return clean.groupBy("store", "visit_date", "hour").agg(
        F.sum("visit_count").alias("visits"), F.count(F.lit(1)).alias("gates")
    )


def daily_visits(clean: DataFrame) -> DataFrame:
    return clean.groupBy("store", "visit_date").agg(F.sum("visit_count").alias("visits"))


def hourly_store_visits(visit_hours: DataFrame) -> DataFrame:
    """The hourly visits-per-store table in its five-column text layout."""
    h = hourly_visits(visit_counts(visit_hours))
    return h.select(
        F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"),
        weekday_name(F.col("visit_date")).alias("week_name"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("visit_hour"),
        F.col("visits").alias("visit_count"),
        F.col("store").alias("store_code"),
    )


HOURLY_STORE_VISITS_SQL = CLEAN_VISITS_CTE + """
SELECT strftime(visit_date, '%Y-%m-%d') AS visit_date, dayname(visit_date) AS week_name,
       lpad(CAST(hour AS VARCHAR), 2, '0') AS visit_hour, v AS visit_count, store AS store_code
FROM hourly"""


def _gate_days(counts: DataFrame) -> DataFrame:
    """One row per (store, gate_id, visit_date): ``visits``, and ``heard`` with a bit for each counted hour."""
    return counts.groupBy("store", "gate_id", "visit_date").agg(
        F.sum("visit_count").alias("visits"), F.bit_or(F.expr("shiftleft(1, hour)")).alias("heard")
    )


def daily_store_visits(visit_hours: DataFrame) -> DataFrame:
    """Visits, distinct hours and distinct gates per store and day. Days of gates come first, as distinct
    counts side by side would hold every gate-hour three times."""
    return _gate_days(visit_counts(visit_hours)).groupBy("store", "visit_date").agg(
        F.sum("visits").alias("visits"),
        F.bit_count(F.bit_or("heard")).cast("bigint").alias("hours"),
        F.count("gate_id").alias("gates"),
    )


DAILY_STORE_VISITS_SQL = CLEAN_VISITS_CTE + """
SELECT store, visit_date, sum(visit_count) AS visits, count(DISTINCT hour) AS hours,
       count(DISTINCT gate_id) AS gates
FROM clean GROUP BY store, visit_date"""


def weekday_hour_profile(visit_hours: DataFrame) -> DataFrame:
    h = hourly_visits(visit_counts(visit_hours))
    g = h.groupBy("store", weekday_name(F.col("visit_date")).alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("days"), F.sum("visits").alias("total")
    )
    return g.select("store", "weekday", "hour", "days", (F.col("total") / F.col("days")).alias("avg_visits"))


WEEKDAY_HOUR_PROFILE_SQL = CLEAN_VISITS_CTE + """
SELECT store, dayname(visit_date) AS weekday, hour, count(*) AS days,
       sum(v) / count(*) AS avg_visits
FROM hourly GROUP BY store, dayname(visit_date), hour"""


def peak_hour_per_store(visit_hours: DataFrame) -> DataFrame:
    c = visit_counts(visit_hours)
    per_hour = c.groupBy("store", "hour").agg(F.sum("visit_count").alias("t"))
    best = per_hour.groupBy("store").agg(
        F.max(F.struct(F.col("t"), (-F.col("hour")).alias("neg_hour"))).alias("b"),
        F.sum("t").alias("total_visits"),
    )
    return best.select(
        "store",
        (-F.col("b.neg_hour")).alias("peak_hour"),
        F.col("b.t").alias("peak_visits"),
        "total_visits",
        F.when(F.col("total_visits") != 0, F.col("b.t") / F.col("total_visits")).alias("peak_share"),
    )


PEAK_HOUR_PER_STORE_SQL = CLEAN_VISITS_CTE + """
, per_hour AS (SELECT store, hour, sum(visit_count) AS t FROM clean GROUP BY store, hour)
SELECT store, arg_max(hour, t * 100 - hour) AS peak_hour, max(t) AS peak_visits, sum(t) AS total_visits,
       CASE WHEN sum(t) <> 0 THEN max(t) / sum(t) END AS peak_share
FROM per_hour GROUP BY store"""


def week_over_week_change(visit_hours: DataFrame) -> DataFrame:
    c = visit_counts(visit_hours)
    week = (F.floor(F.datediff("visit_date", F.lit(WINDOW_START).cast("date")) / 7) + 1).cast("int")
    weekly = (
        c.withColumn("week", week)
        .where(F.col("week").between(1, 3))
        .groupBy("store", "week")
        .agg(F.sum("visit_count").alias("visits"))
    )
    prev = weekly.select("store", (F.col("week") + 1).alias("week"), F.col("visits").alias("prev_visits"))
    joined = weekly.join(prev, ["store", "week"], "left")
    return joined.select(
        "store",
        "week",
        "visits",
        "prev_visits",
        F.when(F.col("prev_visits") != 0, 100.0 * (F.col("visits") - F.col("prev_visits")) / F.col("prev_visits")).alias(
            "change_pct"
        ),
    )


WEEK_OVER_WEEK_CHANGE_SQL = CLEAN_VISITS_CTE + """
, weekly AS (
  SELECT store, CAST(floor(datediff('day', DATE '2019-05-06', visit_date) / 7) + 1 AS INTEGER) AS week,
         sum(visit_count) AS visits
  FROM clean WHERE visit_date BETWEEN DATE '2019-05-06' AND DATE '2019-05-26' GROUP BY 1, 2)
SELECT a.store, a.week, a.visits, b.visits AS prev_visits,
       CASE WHEN b.visits <> 0 THEN 100.0 * (a.visits - b.visits) / b.visits END AS change_pct
FROM weekly a LEFT JOIN weekly b ON a.store = b.store AND b.week = a.week - 1"""


def rolling_7day_visits(visit_hours: DataFrame) -> DataFrame:
    d = daily_visits(visit_counts(visit_hours)).withColumn("_n", F.unix_date("visit_date"))
    w = Window.partitionBy("store").orderBy("_n").rangeBetween(-6, 0)
    return d.select(
        "store",
        "visit_date",
        "visits",
        F.sum("visits").over(w).alias("visits_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


ROLLING_7DAY_VISITS_SQL = CLEAN_VISITS_CTE + """
, daily AS (SELECT store, visit_date, sum(visit_count) AS visits FROM clean GROUP BY 1, 2)
SELECT a.store, a.visit_date, a.visits, sum(b.visits) AS visits_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM daily a JOIN daily b ON a.store = b.store AND b.visit_date BETWEEN a.visit_date - 6 AND a.visit_date
GROUP BY a.store, a.visit_date, a.visits"""


def hourly_share_chainwide(visit_hours: DataFrame) -> DataFrame:
    c = visit_counts(visit_hours)
    per_hour = c.groupBy("visit_date", "hour").agg(F.sum("visit_count").alias("visits"))
    day = Window.partitionBy("visit_date")
    with_day = per_hour.withColumn("day_visits", F.sum("visits").over(day))
    return with_day.select(
        "visit_date",
        "hour",
        "visits",
        "day_visits",
        F.when(F.col("day_visits") != 0, F.col("visits") / F.col("day_visits")).alias("share"),
    )


HOURLY_SHARE_CHAINWIDE_SQL = CLEAN_VISITS_CTE + """
, ph AS (SELECT visit_date, hour, sum(visit_count) AS visits FROM clean GROUP BY 1, 2)
SELECT visit_date, hour, visits, sum(visits) OVER (PARTITION BY visit_date) AS day_visits,
       CASE WHEN sum(visits) OVER (PARTITION BY visit_date) <> 0
            THEN visits / sum(visits) OVER (PARTITION BY visit_date) END AS share
FROM ph"""


def _gate_stores(clean: DataFrame) -> DataFrame:
    """A gate belongs to one store: the (smallest) store of its counted rows."""
    return clean.groupBy("gate_id").agg(F.min("store").alias("store"))


def missing_gate_hours(visit_hours: DataFrame) -> DataFrame:
    """Expected gate-hours (every hour of the window, for every gate that counted at least once)
    without a counted row. Each gate's counted hours are taken from its own list of expected ones: a join
    would send all of them to every machine, as the size of compressed files tells little about their rows."""
    start = F.lit(WINDOW_START).cast("date")
    first = F.datediff("visit_date", start) * 24
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("heard", h) == 1)
    in_window = first.between(0, WINDOW_HOURS - 1)
    days = _gate_days(visit_counts(visit_hours)).select(
        "store", "gate_id", F.when(in_window, F.transform(hours, lambda h: first + h)).alias("slots")
    )
    gates = days.groupBy("gate_id").agg(F.min("store").alias("store"), F.flatten(F.collect_list("slots")).alias("slots"))
    expected = F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1))
    missing = gates.select("store", "gate_id", F.explode(F.array_except(expected, "slots")).alias("slot"))
    return missing.select(
        "store",
        "gate_id",
        F.date_add(start, F.floor(F.col("slot") / 24).cast("int")).alias("visit_date"),
        (F.col("slot") % 24).alias("hour"),
    )


MISSING_GATE_HOURS_SQL = CLEAN_VISITS_CTE + """
, gates AS (SELECT gate_id, min(store) AS store FROM clean GROUP BY gate_id),
grid AS (SELECT g.store, g.gate_id, CAST(DATE '2019-05-06' + CAST(s // 24 AS INTEGER) AS DATE) AS visit_date,
                CAST(s % 24 AS INTEGER) AS hour
         FROM gates g, range(0, 504) t(s))
SELECT * FROM grid
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.gate_id = grid.gate_id AND c.visit_date = grid.visit_date
                  AND c.hour = grid.hour)"""


def store_daily_coverage(visit_hours: DataFrame) -> DataFrame:
    """How complete each store's counts are per day of the window: the gate-hours that delivered a
    usable count against the 24 expected from every gate the store has (a gate belongs to the
    store of its counted rows). Days without any count show coverage 0, so daily totals that rest
    on partial data can be flagged. The day grid is generated per store, not by a cross join."""
    c = visit_counts(visit_hours)
    gates = _gate_stores(c).groupBy("store").agg(F.count(F.lit(1)).alias("gates"))
    start = F.lit(WINDOW_START).cast("date")
    days = F.sequence(start, F.date_add(start, WINDOW_HOURS // 24 - 1))
    grid = gates.select("store", "gates", F.explode(days).alias("visit_date"))
    counted = c.groupBy("store", "visit_date").agg(F.count(F.lit(1)).alias("counted_hours"))
    joined = grid.join(counted, ["store", "visit_date"], "left")
    expected = F.col("gates") * 24
    hours = F.coalesce(F.col("counted_hours"), F.lit(0))
    return joined.select(
        "store", "visit_date", "gates", hours.alias("counted_hours"), expected.alias("expected_hours"),
        (hours / expected).alias("coverage"),
    )


STORE_DAILY_COVERAGE_SQL = CLEAN_VISITS_CTE + """
, gates AS (SELECT store, count(*) AS gates FROM (SELECT gate_id, min(store) AS store FROM clean GROUP BY gate_id) GROUP BY store),
grid AS (SELECT store, gates, CAST(DATE '2019-05-06' + CAST(d AS INTEGER) AS DATE) AS visit_date FROM gates, range(0, 21) t(d)),
counted AS (SELECT store, visit_date, count(*) AS counted_hours FROM clean GROUP BY store, visit_date)
SELECT g.store, g.visit_date, g.gates, coalesce(c.counted_hours, 0) AS counted_hours, g.gates * 24 AS expected_hours,
       coalesce(c.counted_hours, 0) / (g.gates * 24) AS coverage
FROM grid g LEFT JOIN counted c USING (store, visit_date)"""


def gate_outages(visit_hours: DataFrame, *, min_hours: int = 3) -> DataFrame:
    """Runs of ``min_hours`` or more consecutive missing hours of one gate (gaps and islands:
    consecutive slots share ``slot - row_number``). A gate has at most one window's worth of
    slots, so the per-gate window is bounded."""
    missing = missing_gate_hours(visit_hours).withColumn(
        "slot", F.datediff("visit_date", F.lit(WINDOW_START).cast("date")) * 24 + F.col("hour")
    )
    w = Window.partitionBy("gate_id").orderBy("slot")
    islands = missing.withColumn("island", F.col("slot") - F.row_number().over(w))
    runs = islands.groupBy("store", "gate_id", "island").agg(
        F.min("slot").alias("first"), F.count(F.lit(1)).cast("int").alias("hours")
    )
    start = F.lit(WINDOW_START).cast("timestamp_ntz")
    return runs.where(F.col("hours") >= min_hours).select(
        "store",
        "gate_id",
        F.timestamp_add("HOUR", F.col("first"), start).alias("start"),
        "hours",
    )


GATE_OUTAGES_SQL = MISSING_GATE_HOURS_SQL.replace("SELECT * FROM grid\nWHERE", ", missing AS (SELECT *, datediff('day', DATE '2019-05-06', visit_date) * 24 + hour AS slot FROM grid\nWHERE") + """)
, islands AS (SELECT *, slot - row_number() OVER (PARTITION BY gate_id ORDER BY slot) AS island FROM missing)
SELECT store, gate_id, TIMESTAMP '2019-05-06 00:00:00' + to_hours(CAST(min(slot) AS BIGINT)) AS start,
       CAST(count(*) AS INTEGER) AS hours
FROM islands GROUP BY store, gate_id, island HAVING count(*) >= 3"""


def late_file_report(visit_hours: DataFrame, *, min_delay_hours: float = 24.0) -> DataFrame:
    """Files that arrived more than a day after the end of the earliest day they count."""
    p = parse_visits(visit_hours)
    per_file = p.groupBy("source_file").agg(
        F.min("day").alias("visit_date"),
        F.max("received_at").alias("received_at"),
        F.min("store").alias("store"),
        F.count(F.lit(1)).alias("rows"),
    )
    day_end = F.date_add("visit_date", 1).cast("timestamp_ntz")
    delay = (epoch_micros(F.col("received_at")) - epoch_micros(day_end)) / F.lit(3.6e9)
    return (
        per_file.where(F.col("visit_date").isNotNull())
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > min_delay_hours)
        .select("source_file", "store", "visit_date", "received_at", "delay_hours", "rows")
    )


LATE_FILE_REPORT_SQL = CLEAN_VISITS_CTE + """
, f AS (SELECT source_file, min(d) AS visit_date, max(received_at) AS received_at, min(s) AS store,
               count(*) AS rows FROM parsed GROUP BY source_file)
SELECT source_file, store, visit_date, received_at,
       epoch_us(received_at - CAST(visit_date + 1 AS TIMESTAMP)) / 3600000000.0 AS delay_hours, rows
FROM f WHERE visit_date IS NOT NULL
  AND epoch_us(received_at - CAST(visit_date + 1 AS TIMESTAMP)) / 3600000000.0 > 24"""


def duplicate_delivery_report(visit_hours: DataFrame) -> DataFrame:
    """Files delivered more than once: exact copies inside the table, or corrected resends
    (``*_r1.csv``) with a flag telling whether the original is present."""
    dealt = dealt_by(visit_hours, "source_file", "gate_id", rows=visit_hours.count())
    distinct = dealt.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = distinct.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    is_resend = F.col("source_file").endswith("_r1.csv")
    original = F.regexp_replace("source_file", r"_r1\.csv$", ".csv")
    names = per_file.select(F.col("source_file").alias("original"), F.lit(True).alias("present"))
    flagged = per_file.withColumn("is_resend", is_resend).withColumn("original", F.when(is_resend, original))
    out = flagged.where((F.col("rows") > F.col("distinct_rows")) | F.col("is_resend")).join(names, "original", "left")
    return out.select(
        "source_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("copies"),
        "is_resend",
        F.when(F.col("is_resend"), F.coalesce(F.col("present"), F.lit(False))).alias("original_present"),
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH g AS (SELECT source_file, count(*) AS n FROM visit_hours
           GROUP BY visit_date, week_name, visit_hour, visit_count, store_code, gate_id, source_file, received_at),
f AS (SELECT source_file, sum(n) AS rows, count(*) AS distinct_rows FROM g GROUP BY source_file)
SELECT source_file, CAST(rows AS BIGINT) AS rows, distinct_rows, CAST(rows - distinct_rows AS BIGINT) AS copies,
       source_file LIKE '%\\_r1.csv' ESCAPE '\\' AS is_resend,
       CASE WHEN source_file LIKE '%\\_r1.csv' ESCAPE '\\' THEN EXISTS (
         SELECT 1 FROM f o WHERE o.source_file = regexp_replace(f.source_file, '_r1\\.csv$', '.csv')) END
         AS original_present
FROM f WHERE rows > distinct_rows OR source_file LIKE '%\\_r1.csv' ESCAPE '\\'"""


def gate_health(visit_hours: DataFrame) -> DataFrame:
    p = parse_visits(visit_hours)
    return p.groupBy("gate_id").agg(
        F.min("store").alias("store"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("day", F.trim("visit_hour").try_cast("int")).alias("slots"),
        F.count(F.when(F.col("visit_count").isNull(), 1)).alias("null_counts"),
        F.count(F.when(F.col("visit_count") < 0, 1)).alias("error_counts"),
        F.count(F.when(F.col("visit_count") == 0, 1)).alias("zero_rows"),
        F.max("visit_count").alias("max_count"),
    )


GATE_HEALTH_SQL = CLEAN_VISITS_CTE + """
SELECT gate_id, min(s) AS store, count(*) AS rows, count(DISTINCT (d, TRY_CAST(trim(visit_hour) AS INTEGER)))
         FILTER (WHERE d IS NOT NULL AND TRY_CAST(trim(visit_hour) AS INTEGER) IS NOT NULL) AS slots,
       count(*) FILTER (WHERE visit_count IS NULL) AS null_counts,
       count(*) FILTER (WHERE visit_count < 0) AS error_counts,
       count(*) FILTER (WHERE visit_count = 0) AS zero_rows, max(visit_count) AS max_count
FROM parsed GROUP BY gate_id"""


def visit_totals_as_known(visit_hours: DataFrame) -> DataFrame:
    """How each day's chain-wide total grew as files arrived: ``visit_date, known_on, visits,
    gate_hours, share`` (of the total at the last arrival), to decide when a day is final.

    There is a row for each day on which a usable row for ``visit_date`` arrived. A gate-hour's best
    row of each arrival day is compared with its best of the arrival day before, and the changes add
    up over time, so nothing is counted anew for each day.
    """
    parsed = parse_visits(visit_hours)
    per_day = (
        parsed.where(_usable(parsed))
        .groupBy(*GATE_HOUR, F.to_date("received_at").alias("known_on"))
        .agg(F.max(_packed_count()).alias("best"))
        .select(*GATE_HOUR, "known_on", _unpacked_count(F.col("best")).alias("n"))
    )
    # One row for each day on which the gate-hour was sent: a handful.
    earlier = F.lag("n").over(Window.partitionBy(*GATE_HOUR).orderBy("known_on"))
    changes = per_day.withColumn("before", earlier).groupBy(F.col("day").alias("visit_date"), "known_on").agg(
        F.sum(F.col("n") - F.coalesce("before", F.lit(0))).alias("more"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("first"),
    )
    so_far = Window.partitionBy("visit_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select(
        "visit_date", "known_on", "more", F.sum("more").over(so_far).alias("visits"), F.sum("first").over(so_far).alias("gate_hours")
    )
    final = F.sum("more").over(Window.partitionBy("visit_date"))
    return known.withColumn("final", final).select(
        "visit_date", "known_on", "visits", "gate_hours", F.when(F.col("final") != 0, F.col("visits") / F.col("final")).alias("share")
    )


VISIT_TOTALS_AS_KNOWN_SQL = CLEAN_VISITS_CTE + """
, usable AS (SELECT * FROM parsed WHERE d IS NOT NULL AND h IS NOT NULL AND visit_count >= 0),
days AS (SELECT DISTINCT d, CAST(received_at AS DATE) AS known_on FROM usable),
best AS (SELECT y.d, y.known_on, u.visit_count FROM days y JOIN usable u ON u.d = y.d AND CAST(u.received_at AS DATE) <= y.known_on
         QUALIFY row_number() OVER (PARTITION BY y.known_on, u.s, u.gate_id, u.d, u.h
                                    ORDER BY u.received_at DESC, u.visit_count DESC) = 1),
t AS (SELECT d, known_on, CAST(sum(visit_count) AS BIGINT) AS visits, count(*) AS gate_hours FROM best GROUP BY d, known_on)
SELECT d AS visit_date, known_on, visits, gate_hours,
       visits / nullif(last_value(visits) OVER (PARTITION BY d ORDER BY known_on
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share
FROM t"""


def run_visit_totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_totals_as_known(load_table(spark, tables_dir, "visit_hours"))


def approx_visit_quantiles(visit_hours: DataFrame, *, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each store's hourly visits, from mergeable quantile sketches
    (``percentile_approx``; rank error at most 1/accuracy of the store's hours)."""
    h = hourly_visits(visit_counts(visit_hours))
    return h.groupBy("store").agg(
        F.count(F.lit(1)).alias("hours"),
        F.percentile_approx("visits", 0.5, accuracy).alias("p50"),
        F.percentile_approx("visits", 0.9, accuracy).alias("p90"),
    )


def stratified_visit_sample(visit_hours: DataFrame, *, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of the row and its
    position in its file, so copies are drawn independently and reruns keep the same rows.
    Every store (trimmed, upper-cased code) is sampled at the same rate."""
    cols = [F.col(c) for c in RAW_COLUMNS]
    position = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    draw = F.pmod(F.xxhash64(F.lit(seed), *cols, *position), F.lit(1 << 40)) / float(1 << 40)
    return visit_hours.where(draw < fraction).select(*RAW_COLUMNS)


def clean_and_quarantine(
    visit_hours: DataFrame, clean_path: str, quarantine_path: str, winners_path: str
) -> DataFrame:
    """Write the cleaned gate counts and, beside them, every row the cleaning left out with its
    reason; returns the cleaned table as written. The counted row of each gate-hour is chosen
    once and written to ``winners_path``; both outputs are derived from that table."""
    spark = visit_hours.sparkSession
    _winners(parse_visits(visit_hours)).write.parquet(winners_path)
    winners = spark.read.parquet(winners_path)
    _clean_from_winners(winners).write.parquet(clean_path)
    visit_quarantine(visit_hours, winners).write.parquet(quarantine_path)
    return visit_hours.sparkSession.read.parquet(clean_path)


def run_clean_visit_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "clean_visit_hours")
    return clean_and_quarantine(
        load_table(spark, tables_dir, "visit_hours"), f"{work}/clean", f"{work}/quarantine", f"{work}/winners"
    )


def run_visit_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_quarantine(load_table(spark, tables_dir, "visit_hours"))


def publish_hourly_store_visits(visit_hours: DataFrame, database: str, table: str, path: str) -> DataFrame:
    """Rebuild the hourly visits-per-store table and write it as a catalog table; returns the
    table read through the catalog."""
    from landfall.sinks.catalog import replace_table
    from landfall.sources.catalog import read_table

    replace_table(hourly_store_visits(visit_hours), database, table, path=path)
    return read_table(visit_hours.sparkSession, database, table)


def run_hourly_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    import uuid

    from landfall.sources.catalog import ensure_database

    work = fresh_dir(spark, "hourly_store_visits")
    database = ensure_database(spark, f"pos_{uuid.uuid4().hex[:8]}", f"{work}/warehouse")
    return publish_hourly_store_visits(load_table(spark, tables_dir, "visit_hours"), database, "visit_hours_by_store", f"{work}/table")


def run_daily_store_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_store_visits(load_table(spark, tables_dir, "visit_hours"))


def run_weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hour_profile(load_table(spark, tables_dir, "visit_hours"))


def run_peak_hour_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_hour_per_store(load_table(spark, tables_dir, "visit_hours"))


def run_week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_over_week_change(load_table(spark, tables_dir, "visit_hours"))


def run_rolling_7day_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_visits(load_table(spark, tables_dir, "visit_hours"))


def run_hourly_share_chainwide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_share_chainwide(load_table(spark, tables_dir, "visit_hours"))


def run_missing_gate_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_gate_hours(load_table(spark, tables_dir, "visit_hours"))


def run_store_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_daily_coverage(load_table(spark, tables_dir, "visit_hours"))


def run_gate_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_outages(load_table(spark, tables_dir, "visit_hours"))


def run_late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_file_report(load_table(spark, tables_dir, "visit_hours"))


def run_duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_delivery_report(load_table(spark, tables_dir, "visit_hours"))


def run_gate_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_health(load_table(spark, tables_dir, "visit_hours"))


def run_approx_visit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_visit_quantiles(load_table(spark, tables_dir, "visit_hours"))


def run_stratified_visit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_visit_sample(load_table(spark, tables_dir, "visit_hours"))
