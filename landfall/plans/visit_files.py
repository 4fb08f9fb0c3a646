"""Incremental load of landed visit-count CSV files into the hourly visit table.

Files of several objects may count the same store-hour. The latest upload with a valid record wins,
ties going to the larger ``object_id``; within an object the largest count. Hours that a newer file
leaves out keep their count.

Each run merges only the objects that no successful run has committed into the state that the last
committed run left, and writes a new state. A run that stops before it commits leaves a state that
nobody reads, so the next run applies the same objects once. The table follows after the commit. A run that stops
in between leaves the old table, and the next run brings it up to date, also if no file is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import store_key
from landfall.functions.visits import visit_day, visit_hour, weekday_name
from landfall.plans.runs import all_runs
from landfall.runs import JobRun, committed_objects, read_run_log
from landfall.session import fresh_dir, load_table
from landfall.sinks.catalog import replace_table
from landfall.sources.landing import read_landed_csv

VISIT_FILES_JOB = "ingest-visit-files"
FILE_COLUMNS = ["visit_date", "week_name", "visit_hour", "visit_count", "store_code"]
HOUR = ["store", "visit_date", "hour"]


def _records(objects: DataFrame) -> DataFrame:
    """Data records with the parsed ``store, day, hour, n``; ``valid`` tells whether all are usable."""
    rows = read_landed_csv(objects, FILE_COLUMNS, align_by_name=True, keep=("object_id", "object_key", "uploaded_at"))
    count = F.trim("visit_count")
    parsed = rows.withColumns({
        "store": store_key(F.col("store_code")),
        "day": visit_day(F.col("visit_date")),
        "hour": visit_hour(F.col("visit_hour")),
        "n": F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("bigint")),
    })
    usable = F.col("day").isNotNull() & F.col("hour").isNotNull() & F.col("n").isNotNull()
    return parsed.withColumn("valid", usable & (F.coalesce("store", F.lit("")) != ""))


def _best(rows: DataFrame) -> DataFrame:
    """The winning count of each store-hour: ``store, visit_date, hour, best``."""
    return rows.groupBy(*HOUR).agg(F.max("best").alias("best"))


def hourly_counts(records: DataFrame) -> DataFrame:
    best = F.struct("uploaded_at", "object_id", "n").alias("best")
    return _best(records.where("valid").select("store", F.col("day").alias("visit_date"), "hour", best))


def five_columns(state: DataFrame) -> DataFrame:
    """The hourly visit table in its text layout."""
    return state.select(
        F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"),
        weekday_name(F.col("visit_date")).alias("week_name"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("visit_hour"),
        F.col("best.n").alias("visit_count"),
        F.col("store").alias("store_code"),
    )


def ingest_visit_files(
    spark: SparkSession, objects: DataFrame, target: str, *, history: DataFrame | None = None,
    database: str, table: str = "hourly_visits", stop_before_commit: bool = False,
) -> DataFrame:
    """One run of the load. Returns the store-hours that are new or whose count changed:
    ``store, visit_date, hour, old_count, new_count, object_id``.

    ``target`` holds the states, changes, quarantined records and the run log. ``history`` lists runs
    recorded elsewhere; the first run here rebuilds the state from the objects that they committed.
    ``stop_before_commit`` ends the run as an interruption would, so that restarts can be exercised.
    """
    run_log = f"{target}/runs"
    done = committed_objects(all_runs(spark, history, run_log), VISIT_FILES_JOB, run_log)
    own = read_run_log(spark, run_log).where((F.col("job_name") == VISIT_FILES_JOB) & (F.col("status") == "SUCCEEDED"))
    last = own.agg(F.max("run_id")).first()[0]
    if last is None:
        before = hourly_counts(_records(objects.join(done, "object_id", "left_semi")))
    else:
        before = spark.read.parquet(f"{target}/state-{last}").select(*HOUR, "best")
    todo = objects.join(done, "object_id", "left_anti")
    with JobRun(spark, VISIT_FILES_JOB, run_log) as run:
        folder = f"{target}/changes-{run.run_id}"
        records = _records(todo)
        records.where("NOT valid").select("object_id", "object_key", *FILE_COLUMNS).write.parquet(
            f"{target}/quarantine-{run.run_id}"
        )
        merged = before.withColumnRenamed("best", "old").join(
            hourly_counts(records).withColumnRenamed("best", "new"), HOUR, "full_outer"
        )
        state = f"{target}/state-{run.run_id}"
        merged.select(*HOUR, F.greatest("old", "new").alias("best"), "old").write.parquet(state)
        written = spark.read.parquet(state)
        changed = written.where("old IS NULL OR old.n <> best.n")
        changed.select(
            *HOUR, F.col("old.n").alias("old_count"), F.col("best.n").alias("new_count"), F.col("best.object_id").alias("object_id")
        ).write.parquet(folder)
        run.processed_from(todo)
        if stop_before_commit:
            raise InterruptedError("run stopped before commit")
    replace_table(five_columns(written), database, table, path=f"{target}/table")
    return spark.read.parquet(folder)


def run_ingest_visit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_visit_files(
        spark,
        load_table(spark, tables_dir, "landing_visit_files"),
        fresh_dir(spark, "ingest-visit-files"),
        history=load_table(spark, tables_dir, "visit_file_runs"),
        database=f"pos_{uuid.uuid4().hex[:8]}",
    )
