"""Access to type-tagged key-value items stored as JSON text.

An item is a JSON object whose attributes each hold one type tag, as in
``{"Id": {"S": "100000123"}, "points": {"N": "12"}, "active": {"BOOL": true}}``. The item is parsed
once into ``map<string, map<string, string>>``; a tag's value is kept as its text (a string's
characters, a number's digits, ``true``/``false``, or the JSON text of a list).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_TYPE = "map<string,string>"
KEY_ATTRIBUTE = "Id"

# Tag each known attribute must carry; memo may also be NULL.
EXPECTED_TAGS = {
    "Id": ("S",),
    "Column1": ("S",),
    "Column2": ("S",),
    "Column3": ("S",),
    "memo": ("S", "NULL"),
    "points": ("N",),
    "active": ("BOOL",),
    "tags": ("SS",),
}


def parse_item(item: Column) -> Column:
    """Parsed item, or null when the text is not one JSON object and nothing else.

    An attribute without a type tag is null in the map; the others keep their values.
    """
    # Within brackets, anything that follows the object makes the text invalid or a longer list.
    listed = F.concat(F.lit("["), item, F.lit("]"))
    whole = F.from_json(listed, f"array<map<string,{TAG_TYPE}>>")
    # That gives nothing for items with an untagged attribute; only those few are read part by part.
    attributes = F.from_json(listed, "array<map<string,string>>")
    parts = F.transform_values(F.get(attributes, 0), lambda _, tagged: F.from_json(tagged, TAG_TYPE))
    return F.coalesce(F.when(F.size(whole) == 1, F.get(whole, 0)), F.when(F.size(attributes) == 1, parts))


def attribute(parsed: Column, name: str) -> Column:
    """The tag map of one attribute (null when absent)."""
    return F.try_element_at(parsed, F.lit(name))


def attribute_text(parsed: Column, name: str) -> Column:
    """Text inside an attribute's tag, whatever the tag; null when the attribute is absent."""
    return F.get(F.map_values(attribute(parsed, name)), 0)


def attribute_tag(parsed: Column, name: str) -> Column:
    return F.get(F.map_keys(attribute(parsed, name)), 0)


def item_key(parsed: Column) -> Column:
    """Text of the item's hash key, taken only from tag S."""
    return F.try_element_at(attribute(parsed, KEY_ATTRIBUTE), F.lit("S"))


def is_valid_item(parsed: Column) -> Column:
    """An item is usable when it parsed as an object and its key carries tag S."""
    return parsed.isNotNull() & item_key(parsed).isNotNull()


def canonical_json(text: Column) -> Column:
    """JSON text normalised for comparison: keys sorted, no spacing, one escape style."""
    return F.to_json(F.try_parse_json(text))


def whole_number(text: Column) -> Column:
    """``bigint`` of an optionally signed run of digits, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
