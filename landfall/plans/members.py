"""Member registry: accounts of one person, and member profiles kept in line with the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.items import attribute_text, whole_number
from landfall.functions.text import trim_spaces
from landfall.functions.visits import epoch_micros
from landfall.operators.graph import components_from_groups
from landfall.plans.profiles import PUTS_CTE, _duck_attr, profile_state
from landfall.session import fresh_dir, load_table


def identity_links(member_roster: DataFrame) -> DataFrame:
    """Memberships ``item, group`` linking members that are probably one person: the same e-mail
    (case and surrounding spaces ignored; null never links) or the same name and address (edge
    spaces, including U+3000, trimmed). Groups with a single member are dropped."""
    email = trim_spaces(F.lower(F.col("email")))
    by_email = member_roster.where(F.col("email").isNotNull()).select(
        F.col("id").alias("item"), F.concat(F.lit("e\u0001"), email).alias("group")
    )
    by_contact = member_roster.select(
        F.col("id").alias("item"),
        F.concat_ws("\u0001", F.lit("n"), trim_spaces(F.col("name")), trim_spaces(F.col("address"))).alias("group"),
    )
    links = by_email.unionByName(by_contact).distinct()
    sizes = links.groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    return links.join(sizes.where(F.col("_n") > 1).select("group"), "group", "left_semi")


def person_ids(member_roster: DataFrame) -> DataFrame:
    """``id, person_id`` of every account: the smallest id among the accounts of the same person.
    A blank e-mail links nobody."""
    email = F.when(trim_spaces(F.col("email")) != "", F.col("email"))
    linked = components_from_groups(identity_links(member_roster.withColumn("email", email)))
    accounts = member_roster.select("id").distinct()
    return accounts.join(linked.withColumnRenamed("item", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("person_id")
    )


def merge_accounts(member_roster: DataFrame, kv_puts: DataFrame, persons: DataFrame) -> DataFrame:
    """One master record for each person: name, address, e-mail and status of the account that was
    updated last, the number of accounts, and the loyalty points of all of them."""
    points = profile_state(kv_puts).select(
        F.col("Id").alias("id"), whole_number(attribute_text(F.col("parsed"), "points")).alias("points")
    )
    accounts = member_roster.join(persons, "id").join(points, "id", "left")
    newest = F.struct((-epoch_micros(F.col("updated_at"))).alias("age"), "id", "name", "address", "email", "status")
    merged = accounts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.min(newest).alias("v"), F.coalesce(F.sum("points"), F.lit(0)).alias("points")
    )
    return merged.select("person_id", "accounts", "v.name", "v.address", "v.email", "v.status", "points")


MERGE_MEMBER_ACCOUNTS_SQL = PUTS_CTE.replace("WITH p AS", "WITH RECURSIVE p AS") + f"""
, m AS (SELECT id, nullif(lower(regexp_replace(email, '^[\\s　]+|[\\s　]+$', '', 'g')), '') AS e,
               regexp_replace(name, '^[\\s　]+|[\\s　]+$', '', 'g') AS n,
               regexp_replace(address, '^[\\s　]+|[\\s　]+$', '', 'g') AS a FROM member_roster),
edges AS (SELECT x.id AS a, y.id AS b FROM m x JOIN m y ON x.e = y.e
          UNION SELECT x.id, y.id FROM m x JOIN m y ON x.n = y.n AND x.a = y.a),
reach(a, b) AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
person AS (SELECT a AS id, min(b) AS person_id FROM reach GROUP BY a),
pts AS (SELECT Id AS id, CASE WHEN regexp_full_match(trim({_duck_attr('points')}), '[+-]?[0-9]+')
                              THEN TRY_CAST(trim({_duck_attr('points')}) AS BIGINT) END AS points FROM state),
acc AS (SELECT person_id, r.*, coalesce(points, 0) AS points,
               row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, r.id) AS k
        FROM member_roster r JOIN person USING (id) LEFT JOIN pts USING (id))
SELECT person_id, count(*) AS accounts, max(name) FILTER (WHERE k = 1) AS name, max(address) FILTER (WHERE k = 1) AS address,
       max(email) FILTER (WHERE k = 1) AS email, max(status) FILTER (WHERE k = 1) AS status, CAST(sum(points) AS BIGINT) AS points
FROM acc GROUP BY person_id"""


def run_merge_member_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the map from account to person and the master table; returns the master table."""
    work, roster = fresh_dir(spark, "merge-accounts"), load_table(spark, tables_dir, "member_roster")
    person_ids(roster).write.parquet(f"{work}/person_ids")
    persons = spark.read.parquet(f"{work}/person_ids")
    merge_accounts(roster, load_table(spark, tables_dir, "kv_puts"), persons).write.parquet(f"{work}/persons")
    return spark.read.parquet(f"{work}/persons")


def _string_attribute(text: Column) -> Column:
    return F.parse_json(F.to_json(F.struct(text.alias("S"))))


def registry_puts(member_roster: DataFrame, kv_puts: DataFrame) -> DataFrame:
    """Puts that give each active member's profile the registry's name (trimmed) in ``Column1``.

    ``change`` is ``create`` for a member without a profile, else ``update``. A put replaces the whole
    item, so the new item carries every other attribute along with its tag.
    """
    target = trim_spaces(F.col("name"))
    active = member_roster.where(F.col("status") == "active").select(F.col("id").alias("Id"), target.alias("target"))
    joined = active.join(profile_state(kv_puts), "Id", "left")
    old = attribute_text(F.col("parsed"), "Column1")
    due = joined.withColumn("old_name", old).where(~F.coalesce(trim_spaces(F.col("old_name")) == F.col("target"), F.lit(False)))
    # As variants the attributes keep their tags and values whatever their type.
    others = F.map_filter(F.from_json("item", "map<string,variant>"), lambda name, _: name != "Column1")
    new = F.map_concat(
        F.coalesce(others, F.create_map(F.lit("Id"), _string_attribute(F.col("Id")))), F.create_map(F.lit("Column1"), _string_attribute(F.col("target")))
    )
    return due.select(
        "Id", F.when(F.col("item").isNull(), "create").otherwise("update").alias("change"), "old_name",
        F.col("target").alias("Column1"), *[attribute_text(F.col("parsed"), a).alias(a) for a in ("Column2", "Column3", "points")],
        F.to_json(new).alias("item"),
    )


def run_sync_registry_to_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the due puts as a table and, for the item scan, as one item a line; returns the table."""
    work = fresh_dir(spark, "registry-puts")
    due = registry_puts(load_table(spark, tables_dir, "member_roster"), load_table(spark, tables_dir, "kv_puts"))
    due.write.parquet(f"{work}/puts")
    puts = spark.read.parquet(f"{work}/puts")
    puts.select("item").write.text(f"{work}/items")
    return puts


def member_identity_groups(member_roster: DataFrame) -> DataFrame:
    """Members in groups of two or more, closed transitively: ``id, group_id`` (smallest id of
    the group) and ``group_size``."""
    labels = components_from_groups(identity_links(member_roster))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "component")
        .where(F.col("group_size") > 1)
        .select(F.col("item").alias("id"), F.col("component").alias("group_id"), "group_size")
    )


MEMBER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT id, lower(regexp_replace(email, '^[\\s　]+|[\\s　]+$', '', 'g')) AS e,
         regexp_replace(name, '^[\\s　]+|[\\s　]+$', '', 'g') AS n,
         regexp_replace(address, '^[\\s　]+|[\\s　]+$', '', 'g') AS a
  FROM member_roster),
edges AS (SELECT x.id AS a, y.id AS b FROM m x JOIN m y
          ON x.id <> y.id AND ((x.e IS NOT NULL AND x.e = y.e) OR (x.n = y.n AND x.a = y.a))),
reach(a, b) AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
grp AS (SELECT a AS id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp"""


def run_member_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_identity_groups(load_table(spark, tables_dir, "member_roster"))
