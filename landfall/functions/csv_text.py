"""Split CSV text held in a string column into records and fields, as Spark expressions.

The dialect is the one the landing bucket carries: comma separator, double quotes with a doubled
quote inside a quoted field, quoted fields that may hold commas and line ends, and records ended by
CRLF or LF. A byte-order mark before the header is dropped. An empty unquoted field is null; a
quoted empty field is the empty string. A final line end adds no record.

Each object is one row, so splitting is a per-row expression: it needs no shuffle and parallelises
over objects. Possessive quantifiers keep the Java regex engine linear on long quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV record: fields between commas. Only a quote at the start of a field opens a quoted part,
# which may hold commas and line ends; any other quote is an ordinary character.
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
_ONE = r'(?:"(?:[^"]++|"")*+"' + _PLAIN + "|" + _PLAIN + ")"
_RECORD = _ONE + "(?:," + _ONE + ")*+"
_RECORDS = "(" + _RECORD + r")\r?\n"
_LINES = "\ufeff?" + _RECORD + r"\r?\n"
# One field within a record, captured raw (still quoted), after a comma. No match is empty, as the search
# would go on one character too late after one.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED = r'(?s)^"(.*)"$'
_BOM = "^﻿"


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, _BOM, "")


def csv_records(body: Column) -> Column:
    """``array<string>`` of raw records (header first). Empty text gives an empty array."""
    text = strip_bom(body)
    ended = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    return F.when(
        F.coalesce(F.length(text), F.lit(0)) == 0, F.array().cast("array<string>")
    ).otherwise(F.regexp_extract_all(ended, F.lit(_RECORDS), 1))


def unquote(raw: Column) -> Column:
    """Field value from its raw text: quotes removed, doubled quotes undone, empty means null."""
    inner = F.regexp_extract(raw, _QUOTED, 1)
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(raw.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def csv_fields(record: Column) -> Column:
    """``array<string>`` of field values of one raw record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Value of the column ``name`` of a record, located through its file's header.

    Null when the header lacks the name or the record is too short to reach it.
    """
    position = F.array_position(header, F.lit(name)).cast("int")
    return F.get(fields, position - 1)


def csv_lines(body: Column) -> Column:
    """``array<string>`` of records (header first) as they stand in the text, with their line ends and
    a byte-order mark. Joined together they give ``body`` again."""
    ended = body.endswith("\n")
    lines = F.regexp_extract_all(F.when(ended, body).otherwise(F.concat(body, F.lit("\n"))), F.lit(_LINES), 0)
    last = F.element_at(lines, -1)
    open_end = F.concat(F.slice(lines, 1, F.size(lines) - 1), F.array(F.substring(last, F.lit(1), F.length(last) - 1)))
    return F.when(F.coalesce(F.length(body), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.when(ended, lines).otherwise(open_end)
    )
