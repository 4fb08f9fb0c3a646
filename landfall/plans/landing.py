"""Reports over CSV exports landed in the bucket (``landing_objects``).

User exports sit under ``user/`` (``*.csv``), store exports under ``store-master/``. Unless a report
says otherwise only the current version of a key counts: its latest upload. Files are parsed by
the CSV expressions in ``landfall.functions.csv_text`` and columns are matched by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import store_key, trim_spaces
from landfall.operators.basic import preview, reconcile
from landfall.runs import JobRun
from landfall.session import fresh_dir, load_table
from landfall.sources.landing import (
    STORE_MASTER_PREFIX,
    USER_PREFIX,
    current_versions,
    object_headers,
    read_landed_csv,
    split_records,
    under_prefix,
)

USER_COLUMNS = ["id", "name", "address", "phone"]
STORE_FILE_COLUMNS = ["store_code", "store_name", "prefecture", "address", "open_date", "store_type", "floor_area_sqm"]


def current_user_exports(objects: DataFrame) -> DataFrame:
    return current_versions(under_prefix(objects, USER_PREFIX, (".csv",)))


def current_store_exports(objects: DataFrame) -> DataFrame:
    return current_versions(under_prefix(objects, STORE_MASTER_PREFIX))


def user_export_rows(objects: DataFrame) -> DataFrame:
    """Every data record of the current user exports: ``object_key, id, name, address, phone``."""
    return read_landed_csv(current_user_exports(objects), USER_COLUMNS, align_by_name=True, keep=("object_key",))


def read_user_exports_merged(objects: DataFrame, *, align_by_name: bool = True) -> DataFrame:
    """All current user exports as one table. Without ``align_by_name``, differing headers raise
    ``ValueError`` instead of being lined up by position."""
    exports = current_user_exports(objects)
    if not align_by_name:
        return read_landed_csv(exports, keep=("object_key",))
    return read_landed_csv(exports, USER_COLUMNS, align_by_name=True, keep=("object_key",))


def load_users_csv(objects: DataFrame, member_roster: DataFrame) -> DataFrame:
    """User export rows as strings, each flagged ``in_registry`` when the registry has a row with
    exactly equal id, name and address."""
    rows = user_export_rows(objects).select("object_key", "id", "name", "address")
    roster = member_roster.select("id", F.col("name").alias("r_name"), F.col("address").alias("r_address"))
    joined = rows.join(roster, "id", "left")
    hit = F.coalesce((F.col("name") == F.col("r_name")) & (F.col("address") == F.col("r_address")), F.lit(False))
    return joined.select("object_key", "id", "name", "address", hit.alias("in_registry"))


def rows_per_object(objects: DataFrame) -> DataFrame:
    """Loaded data records per object, as a load check."""
    return object_headers(objects, keep=("object_id", "object_key")).select("object_id", "object_key", "records")


def csv_bad_records(objects: DataFrame) -> DataFrame:
    """Records whose field count differs from their file's header, with the raw record text.

    Looks at the current version of every non-empty ``.csv`` or ``.txt`` object.
    """
    files = current_versions(objects).where(
        (F.col("object_key").endswith(".csv") | F.col("object_key").endswith(".txt")) & (F.length("body") > 0)
    )
    recs = split_records(files, keep=("object_id", "object_key"))
    return recs.select(
        "object_id",
        "object_key",
        "record_no",
        F.size("fields").alias("fields"),
        F.size("header").alias("expected"),
        "record",
    ).where(F.col("fields") != F.col("expected"))


def csv_header_check(objects: DataFrame) -> DataFrame:
    """Distinct headers per landing prefix with the files and records that carry each."""
    files = current_versions(objects).where(
        (F.col("object_key").startswith(USER_PREFIX) | F.col("object_key").startswith(STORE_MASTER_PREFIX))
        & (F.col("object_key").endswith(".csv") | F.col("object_key").endswith(".txt"))
        & (F.length("body") > 0)
    )
    heads = object_headers(files, keep=("object_key",))
    prefix = F.when(F.col("object_key").startswith(USER_PREFIX), F.lit(USER_PREFIX)).otherwise(F.lit(STORE_MASTER_PREFIX))
    return heads.groupBy(prefix.alias("prefix"), F.array_join("header", ",", "").alias("header")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").cast("bigint").alias("records")
    )


def reconcile_user_exports(objects: DataFrame, member_roster: DataFrame) -> DataFrame:
    """Symmetric difference between the distinct (id, name, address) rows of the current user
    exports and the registry, tagged ``missing`` or ``unexpected``; nulls compare equal."""
    actual = user_export_rows(objects).select("id", "name", "address")
    expected = member_roster.select("id", "name", "address")
    return reconcile(actual, expected, as_sets=True)


def user_export_conflicts(objects: DataFrame) -> DataFrame:
    """Ids that appear with more than one distinct (name, address) pair in current user exports."""
    rows = user_export_rows(objects).where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.countDistinct(F.struct("name", "address")).alias("variants"), F.countDistinct("object_key").alias("files")
    )
    return per_id.where(F.col("variants") > 1)


def store_export_rows(objects: DataFrame) -> DataFrame:
    return read_landed_csv(current_store_exports(objects), STORE_FILE_COLUMNS, align_by_name=True, keep=("object_key",))


def store_master_drift(objects: DataFrame, store_master: DataFrame) -> DataFrame:
    """Differences between current store exports and the store master: codes present on one side
    only, and codes whose name or prefecture no file row agrees with."""
    files = store_export_rows(objects).where(F.col("store_code").isNotNull()).select(
        store_key(F.col("store_code")).alias("store_code"),
        trim_spaces(F.col("store_name")).alias("f_name"),
        trim_spaces(F.col("prefecture")).alias("f_pref"),
    )
    table = store_master.select(
        store_key(F.col("store_code")).alias("store_code"),
        trim_spaces(F.col("store_name")).alias("t_name"),
        trim_spaces(F.col("prefecture")).alias("t_pref"),
    )
    file_codes = files.select("store_code").distinct()
    table_codes = table.select("store_code").distinct()
    only_files = file_codes.join(table_codes, "store_code", "left_anti").withColumn("finding", F.lit("missing_in_table"))
    only_table = table_codes.join(file_codes, "store_code", "left_anti").withColumn("finding", F.lit("missing_in_files"))
    agree = files.join(table, "store_code").groupBy("store_code").agg(
        F.max((F.col("f_name") == F.col("t_name")).cast("int")).alias("name_ok"),
        F.max((F.col("f_pref") == F.col("t_pref")).cast("int")).alias("pref_ok"),
    )
    name_diff = agree.where(F.coalesce(F.col("name_ok"), F.lit(0)) == 0).select(
        "store_code", F.lit("name_differs").alias("finding")
    )
    pref_diff = agree.where(F.coalesce(F.col("pref_ok"), F.lit(0)) == 0).select(
        "store_code", F.lit("prefecture_differs").alias("finding")
    )
    return only_files.unionByName(only_table).unionByName(name_diff).unionByName(pref_diff)


def inspect_store_master_files(objects: DataFrame, *, n: int = 20) -> DataFrame:
    """A preview of all current store exports read as one table (columns aligned by name): the
    ``n`` rows with the smallest store code, cells clipped to 20 characters. Nothing is written."""
    rows = store_export_rows(objects).select(*STORE_FILE_COLUMNS)
    order = [F.col(c).asc_nulls_last() for c in ("store_code", "store_name", "address")]
    return preview(rows, n, width=20, order_by=order)


def run_inspect_store_master_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preview as the named job ``inspect-store-master``; its run is recorded in a run log."""
    objects = load_table(spark, tables_dir, "landing_objects")
    with JobRun(spark, "inspect-store-master", fresh_dir(spark, "runs")):
        result = inspect_store_master_files(objects)
        rows = result.collect()
    return spark.createDataFrame(rows, result.schema)


def run_load_users_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the user exports, writing the rows, the per-object row counts and the records whose
    field count is off; returns the loaded rows."""
    objects = load_table(spark, tables_dir, "landing_objects")
    out = fresh_dir(spark, "load_users_csv")
    load_users_csv(objects, load_table(spark, tables_dir, "member_roster")).write.parquet(f"{out}/rows")
    users = current_user_exports(objects)
    rows_per_object(users).write.parquet(f"{out}/rows_per_object")
    csv_bad_records(users).write.parquet(f"{out}/bad_records")
    return spark.read.parquet(f"{out}/rows")


def run_read_user_exports_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_user_exports_merged(load_table(spark, tables_dir, "landing_objects"))


def run_csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_header_check(load_table(spark, tables_dir, "landing_objects"))


def run_csv_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined records (with their raw text) and return them without the text."""
    out = fresh_dir(spark, "csv_bad_records")
    csv_bad_records(load_table(spark, tables_dir, "landing_objects")).write.parquet(out)
    return spark.read.parquet(out).drop("record")


def run_reconcile_user_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_user_exports(load_table(spark, tables_dir, "landing_objects"), load_table(spark, tables_dir, "member_roster"))


def run_user_export_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_export_conflicts(load_table(spark, tables_dir, "landing_objects"))


def run_store_master_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_master_drift(load_table(spark, tables_dir, "landing_objects"), load_table(spark, tables_dir, "store_master"))
