"""The current member-profile items as a catalog table, with columns and types found in the items."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.items import attribute_text, parse_item
from landfall.operators.mapping import quoted
from landfall.plans.crawl import column_names
from landfall.plans.profiles import PROFILE_TABLE
from landfall.session import checkpointed, fresh_dir, load_table
from landfall.sinks.catalog import publish_rows
from landfall.sources.catalog import read_table
from landfall.sources.items import item_state

TAGS = ("S", "N", "BOOL", "SS")


def attribute_values(items: DataFrame) -> DataFrame:
    """``Id, name, tag, text`` of each attribute but the key; ``text`` is as inside the tag."""
    rows = items.select("Id", F.explode(parse_item(F.col("item"))).alias("name", "tagged")).where("name <> 'Id'")
    return rows.select("Id", "name", F.explode("tagged").alias("tag", "text"))


def attribute_types(values: DataFrame) -> DataFrame:
    """``name, data_type``: the narrowest type that holds all values of an attribute, found in one aggregate."""
    text, tag = F.col("text"), F.col("tag")
    whole = text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    used = values.where(tag.isin(*TAGS) & text.isNotNull())
    flags = used.groupBy("name").agg(
        F.bool_or(tag == "SS").alias("listed"),
        F.bool_and(tag == "BOOL").alias("flags"),
        F.bool_and((tag == "N") & whole).alias("whole"),
        F.bool_and((tag == "N") & text.try_cast("double").isNotNull()).alias("numbers"),
    )
    kind = F.when(F.col("listed"), "array<string>").when(F.col("flags"), "boolean").when(F.col("whole"), "bigint")
    return flags.select("name", kind.when(F.col("numbers"), "double").otherwise("string").alias("data_type"))


def _typed(parsed: Column, name: str, data_type: str) -> Column:
    tag = F.get(F.map_keys(F.try_element_at(parsed, F.lit(name))), 0)
    text = F.when(tag.isin(*TAGS), attribute_text(parsed, name))
    if data_type == "array<string>":
        return F.when(tag == "SS", F.from_json(text, data_type)).when(text.isNotNull(), F.array(text))
    return text.cast(data_type)


def publish_items(items: DataFrame, database: str, table: str, path: str) -> dict[str, tuple[str, str]]:
    """Publish items (``Id, item``) as a table with a typed column for each attribute.

    Values whose tag is none of ``TAGS`` are null; unless tagged NULL, they are listed in ``path/left_out``. One kind of
    value in a column makes its type; lists turn single values into lists of one, and other mixtures are text.
    Returns name and type of the column that each attribute got; only these reach the driver.
    """
    values = attribute_values(items)
    left_out = values.where(~F.col("tag").isin(*TAGS, "NULL")).select("Id", "name", "tag")
    left_out.write.parquet(f"{path}/left_out")
    types = {r["name"]: r["data_type"] for r in attribute_types(values).orderBy("name").collect()}
    names = column_names(list(types), ["Id"])
    parsed = items.select("Id", parse_item(F.col("item")).alias("parsed"))
    columns = [_typed(F.col("parsed"), a, t).alias(names[a]) for a, t in types.items()]
    publish_rows(parsed.select("Id", *columns), database, table, path=f"{path}/table")
    return {a: (names[a], t) for a, t in types.items()}


def table_values(table: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row for each value of a published table, or for each element of a list."""
    cells = []
    for attribute, (name, kind) in columns.items():
        value = F.col(quoted(name))
        number = value.cast("double") if kind in ("bigint", "double") else F.lit(None).cast("double")
        texts = value if kind == "array<string>" else F.array(F.lit(None).cast("string") if kind in ("bigint", "double") else value.cast("string"))
        cell = F.struct(F.lit(attribute).alias("column_name"), F.lit(kind).alias("data_type"), number.alias("number"), texts.alias("texts"))
        cells.append(F.when(value.isNotNull(), cell))
    none = "array<struct<column_name: string, data_type: string, number: double, texts: array<string>>>"
    found = F.array_compact(F.array(*cells)) if cells else F.array().cast(none)
    return table.select("Id", F.inline(found)).select("Id", "column_name", "data_type", "number", F.explode("texts").alias("text"))


def run_publish_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, path = f"pos_{uuid.uuid4().hex[:8]}", fresh_dir(spark, "profile-table")
    state = checkpointed(item_state(load_table(spark, tables_dir, "kv_puts"), PROFILE_TABLE).select("Id", "item"))
    columns = publish_items(state, database, "member_profile", path)
    return table_values(read_table(spark, database, "member_profile"), columns)
