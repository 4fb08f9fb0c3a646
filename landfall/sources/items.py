"""Key-value items: a table whose items are type-tagged JSON objects keyed by a string ``Id``.

Two shapes are read. A *snapshot* holds one item per key. A *put log* holds every put of a
whole item in order (``put_id``); the table state is, per key, the item of the latest valid put,
and a put replaces the whole item, so attributes it lacks are gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.items import (
    attribute_tag,
    attribute_text,
    is_valid_item,
    item_key,
    parse_item,
)
from landfall.operators.keyed import latest_per_key


def parsed_puts(puts: DataFrame) -> DataFrame:
    """Put log plus ``parsed`` (the item as a map, null when malformed), ``Id`` (text of the S-tagged
    key) and ``valid``.

    Rows with one ``put_id`` are copies. They are still here: a report selects the columns that it
    needs, with ``put_id``, and then takes distinct rows, so whole items are never exchanged.
    """
    with_item = puts.withColumn("parsed", parse_item(F.col("item")))
    return with_item.withColumn("Id", item_key(F.col("parsed"))).withColumn("valid", is_valid_item(F.col("parsed")))


def valid_puts(puts: DataFrame) -> DataFrame:
    """``parsed_puts`` without the invalid ones."""
    # A filter would parse each item once more than the columns do; an array that may be empty does both at once.
    usable = F.filter(F.array(parse_item(F.col("item"))), is_valid_item)
    rows = puts.select("*", F.explode(usable).alias("parsed"))
    return rows.select("*", item_key(F.col("parsed")).alias("Id"), F.lit(True).alias("valid"))


def invalid_puts(puts: DataFrame) -> DataFrame:
    """Distinct puts whose item is not a JSON object with an S-tagged ``Id``, to be quarantined."""
    return parsed_puts(puts).where(~F.col("valid")).drop("parsed", "valid").distinct()


def item_state(puts: DataFrame, table_name: str | None = None) -> DataFrame:
    """Current item per (table_name, Id): the valid put with the largest ``put_id`` wins.

    Columns: ``table_name, Id, put_id, put_at, item``. A hot key costs one partial row per task.
    """
    valid = valid_puts(puts)
    if table_name is not None:
        valid = valid.where(F.col("table_name") == table_name)
    return latest_per_key(valid, ["table_name", "Id"], [F.col("put_id")], ["put_id", "put_at", "item"])


def attribute_names(items: DataFrame, item_col: str = "item") -> list[str]:
    """Sorted distinct attribute names among the items (one extra pass; metadata only)."""
    names = items.select(F.explode(F.map_keys(parse_item(F.col(item_col)))).alias("a")).distinct().collect()
    return sorted(r.a for r in names)


def scan_items(
    items: DataFrame,
    attributes: Sequence[str] | None = None,
    *,
    item_col: str = "item",
    only_string_tags: bool = False,
) -> DataFrame:
    """One row per item, one string column per attribute holding the text inside its tag.

    An absent attribute is null. Without ``attributes`` the names are found in one extra pass and
    sorted, with ``Id`` first. A malformed item fails the scan, as does (with ``only_string_tags``)
    an attribute carrying a tag other than ``S``, so neither can pass as an absent attribute.
    """
    if attributes is None:
        found = attribute_names(items, item_col)
        attributes = ["Id"] + [a for a in found if a != "Id"]
    parsed = items.select(parse_item(F.col(item_col)).alias("_p"), F.col(item_col).alias("_text"))
    checked = F.when(
        ~is_valid_item(F.col("_p")),
        F.raise_error(F.concat(F.lit("malformed item: "), F.substring("_text", 1, 200))),
    )
    cols = []
    for a in attributes:
        value = attribute_text(F.col("_p"), a)
        if only_string_tags:
            tag = attribute_tag(F.col("_p"), a)
            value = F.when(
                tag.isNotNull() & (tag != "S"),
                F.raise_error(F.concat(F.lit(f"attribute {a} has tag "), tag)),
            ).otherwise(value)
        cols.append(F.coalesce(checked, value).alias(a))
    return parsed.select(*cols)


def read_items(
    spark: SparkSession, path: str, attributes: Sequence[str] | None = None, *, only_string_tags: bool = False
) -> DataFrame:
    """Scan a key-value table stored as JSON lines, one item per line."""
    lines = spark.read.text(path).select(F.col("value").alias("item"))
    return scan_items(lines, attributes, only_string_tags=only_string_tags)
