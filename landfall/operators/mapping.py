"""Column mappings: select, rename and cast columns from a list of rules, in one projection.

A rule is ``(source_name, source_type, target_name, target_type)``. Output columns follow rule
order and unmapped columns are dropped. The value is read as the source type, then converted to
the target type. Conversions from text are strict about form, so a value converts only when it is
plainly of the target type (``12`` or `` 12 `` to a number, ``2019-05-06`` to a date, ``true`` to a
boolean);
anything else gives null, or fails the job when ``strict`` is set. A source column missing from the
data gives null in every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Mapping = tuple[str, str, str, str]

_TYPE_ALIASES = {
    "string": "string",
    "str": "string",
    "long": "bigint",
    "bigint": "bigint",
    "int": "int",
    "integer": "int",
    "short": "smallint",
    "smallint": "smallint",
    "byte": "tinyint",
    "tinyint": "tinyint",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "bool": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp_ntz",
}
_INTEGRAL = {"bigint", "int", "smallint", "tinyint"}
_FRACTIONAL = {"double", "float"}


def quoted(name: str) -> str:
    """Backtick-quote a literal column name, so dots and spaces are not parsed."""
    return "`" + name.replace("`", "``") + "`"


def spark_type(name: str) -> str:
    key = name.strip().lower()
    return _TYPE_ALIASES.get(key, key)


def _convert(value: Column, current: T.DataType, target: str) -> Column:
    """Convert ``value`` of type ``current`` to ``target``; null where the value does not fit."""
    if isinstance(current, T.StringType):
        if target == "string":
            return value
        if target in _INTEGRAL:
            trimmed = F.trim(value)
            return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(target))
        if target in _FRACTIONAL:
            trimmed = F.trim(value)
            number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
            return F.when(trimmed.rlike(number), trimmed.try_cast(target))
        if target == "boolean":
            return F.when(value == "true", F.lit(True)).when(value == "false", F.lit(False))
        if target == "date":
            return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
        return value.try_cast(target)
    if target == "timestamp" and isinstance(current, (T.TimestampNTZType, T.TimestampType)):
        # A timestamp stays a timestamp of its own kind: zone-less values are not re-zoned.
        return value
    if target == "string":
        return value.cast("string")
    return value.try_cast(target)


def _target_type(current: T.DataType, target: str) -> T.DataType:
    if target == "timestamp" and isinstance(current, (T.TimestampNTZType, T.TimestampType)):
        return current
    return T._parse_datatype_string(target)


def apply_mapping(df: DataFrame, mappings: Iterable[Mapping], *, strict: bool = False) -> DataFrame:
    """Select, rename and cast columns by rules, as one ``select``.

    Raises ``ValueError`` on duplicate target names. With ``strict``, a value that does not convert,
    or a source column that is missing, stops the job with an error naming the column.
    """
    rules = [tuple(m) for m in mappings]
    targets = [r[2] for r in rules]
    duplicates = sorted({t for t in targets if targets.count(t) > 1})
    if duplicates:
        raise ValueError(f"duplicate target columns in mapping: {duplicates}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for source, source_type, target, target_type in rules:
        src_t, dst_t = spark_type(source_type), spark_type(target_type)
        if source not in fields:
            if strict:
                raise ValueError(f"mapped column {source!r} is not in the data")
            out.append(F.lit(None).cast(T._parse_datatype_string(dst_t)).alias(target))
            continue
        raw = F.col(quoted(source))
        current = fields[source]
        as_source = _convert(raw, current, src_t)
        mid_type = _target_type(current, src_t)
        value = _convert(as_source, mid_type, dst_t)
        if strict:
            value = F.when(
                raw.isNotNull() & value.isNull(),
                F.raise_error(F.concat(F.lit(f"cannot convert column {source} to {dst_t}: "), raw.cast("string"))),
            ).otherwise(value)
        out.append(value.alias(target))
    return df.select(*out)


def mappings_from_rules(rules: DataFrame, job_name: str) -> list[Mapping]:
    """The ordered rules of one job from a rules table.

    The rules table is configuration (a handful of rows per job), so it is read to the driver.
    Rows repeated with one position count once.
    """
    rows = (
        rules.where(F.col("job_name") == job_name)
        .select("position", "source_name", "source_type", "target_name", "target_type")
        .distinct()
        .orderBy("position")
        .collect()
    )
    positions = [r.position for r in rows]
    if len(positions) != len(set(positions)):
        raise ValueError(f"mapping rules of {job_name!r} disagree at one position")
    return [(r.source_name, r.source_type, r.target_name, r.target_type) for r in rows]


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the requested order; an unknown name raises ``ValueError``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(quoted(n)) for n in names])
