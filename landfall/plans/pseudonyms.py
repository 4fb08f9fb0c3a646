"""Copies of the member registry and the put log without personal data.

A member's id becomes a token, the same in both copies, so analysts can still join them. Tokens
depend on a secret: who doesn't have it can't find the token of a known id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.items import attribute_text, is_valid_item, item_key, parse_item
from landfall.plans.profiles import _duck_attr
from landfall.session import fresh_dir, load_table

#: Item attributes that say nothing about who the member is. All others are dropped.
HARMLESS = ["Column2", "Column3", "points", "active"]


def member_token(member_id: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{secret}:"), member_id), 256)


def pseudonymise_members(kv_puts: DataFrame, member_roster: DataFrame, target: str, *, secret: str) -> DataFrame:
    """Write both copies and return the one of the put log.

    Under the new folder ``target``: ``registry`` (token, status, updated_at), ``puts``, and
    ``unreadable_puts``, the ``put_id`` of each put whose item or key can't be read. Their text may
    hold anything, so it stays behind. The put log's copy has the member's registry status.
    """
    spark = kv_puts.sparkSession
    member_roster.select(member_token(F.col("id"), secret).alias("token"), "status", "updated_at").write.parquet(f"{target}/registry")
    parsed = kv_puts.withColumn("_item", parse_item(F.col("item")))
    readable = is_valid_item(F.col("_item"))
    parsed.where(~readable).select("put_id").write.parquet(f"{target}/unreadable_puts")
    harmless = [attribute_text(F.col("_item"), a).alias(a) for a in HARMLESS]
    token = member_token(item_key(F.col("_item")), secret).alias("token")
    puts = parsed.where(readable).select("put_id", "table_name", "put_at", token, *harmless)
    status = spark.read.parquet(f"{target}/registry").select("token", "status")
    puts.join(status, "token", "left").select(
        "put_id", "table_name", "put_at", "token", *HARMLESS, "status"
    ).write.parquet(f"{target}/puts")
    return spark.read.parquet(f"{target}/puts")


PSEUDONYMISE_MEMBERS_SQL = """
WITH o AS (SELECT *, CASE WHEN json_valid(item) THEN json_type(item) = 'OBJECT' ELSE false END AS is_obj FROM kv_puts),
v AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(item, '$.Id.S') END AS Id FROM o)
SELECT put_id, table_name, put_at, sha256('change-me:' || v.Id) AS token, """ + ", ".join(
    f"{_duck_attr(a)} AS {a}" for a in HARMLESS
) + ", r.status FROM v LEFT JOIN member_roster r ON r.id = v.Id WHERE v.Id IS NOT NULL"


def run_pseudonymise_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pseudonymise_members(
        load_table(spark, tables_dir, "kv_puts"),
        load_table(spark, tables_dir, "member_roster"),
        fresh_dir(spark, "pseudonyms"),
        secret="change-me",
    )
