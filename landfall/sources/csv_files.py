"""CSV files under a bucket root or prefixes.

``read_csv`` reads files of one layout. ``read_csv_paths`` first makes an index of many files, which
tells each one's header, and then reads all files of one layout together, so differing headers line up
by name. Both use Spark's CSV reader, which splits large files over tasks where no field has line ends.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Lines that a header with line ends inside its names may take.
HEADER_LINES = 1000


def _reader(
    spark: SparkSession, *, header: bool, sep: str, multiline: bool, null_value: str | None = None
) -> DataFrameReader:
    """Spark's CSV reader for quotes escaped by doubling, records ended by CRLF or LF, and kept white space."""
    return (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        # Spark reads both an empty field and "" as its null text; naming a text that never occurs
        # keeps "" as the empty string while an unquoted empty field still reads as null.
        .option("nullValue", null_value if null_value is not None else "\u0000")
    )


def object_uri(root: str, key: str) -> str:
    """Join a bucket root and an object key into one URI."""
    return root.rstrip("/") + "/" + key.lstrip("/")


def read_csv(
    spark: SparkSession,
    root: str,
    key: str,
    *,
    header: bool = True,
    sep: str = ",",
    schema: StructType | str | None = None,
    multiline: bool = True,
    null_value: str | None = None,
) -> DataFrame:
    """Read one CSV object or prefix. Columns are strings unless ``schema`` is given.

    Quotes are escaped by doubling, CRLF and LF both end records and whitespace is kept. An
    empty unquoted field is null while a quoted empty field (``""``) is the empty string, which is
    how ``write_csv`` writes the two. ``null_value`` names a text that reads as null instead.

    A file whose header differs from the others' (or from ``schema``) fails the read, since its values
    would land in the wrong columns; ``read_csv_paths`` can align such files by name.
    """
    reader = _reader(spark, header=header, sep=sep, multiline=multiline, null_value=null_value)
    reader = reader.option("enforceSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(object_uri(root, key))


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file, at`` of all lines, with ``at`` in the order of the lines of a file; the text comes last in it."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(list(paths))
    block = F.col("_metadata.file_block_start").alias("block")
    at = F.struct(block, F.monotonically_increasing_id().alias("line"), "value")
    return lines.select(F.col("_metadata.file_path").alias("file"), at.alias("at"))


def csv_index(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file, first, line_end`` of each file that is not empty: its first line and, if any field may hold line
    ends, what ends a record. One pass over the text, which splits large files and keeps one row for each."""
    value = F.col("at.value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    # A quoted field is still open at the end of the line, or a carriage return stands inside of it.
    lines = _lines(spark, paths).withColumns({"open": quotes % 2 == 1, "inner": value.rlike(r"(?s)\r.")})
    files = lines.groupBy("file").agg(
        F.min(F.struct("at.block", "at.line", "at.value", "open")).alias("at"),
        F.max("at").alias("last"),
        F.collect_set(F.col("open") | F.col("inner")).alias("broken"),
    )
    ending = F.when(F.col("at.open"), F.col("last.value")).otherwise(value)
    line_end = F.when(ending.endswith("\r"), "\r\n").otherwise("\n")
    return files.select("file", value.alias("first"), F.when(F.array_contains("broken", True), line_end).alias("line_end"))


def _names(lines: list[str], sep: str) -> tuple[str, ...]:
    text = "\n".join(lines).removeprefix("\ufeff").removesuffix("\r")
    return tuple(next(csv.reader(text.splitlines(keepends=True), delimiter=sep), []))


def read_csv_paths(
    spark: SparkSession,
    paths: Sequence[str] | str,
    *,
    sep: str = ",",
    header: bool = True,
    merge_headers: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read every CSV file under the given files or folders (descending into sub-folders) as one
    table of strings, with ``object_key`` naming the file each record came from.

    Files whose headers differ raise ``ValueError`` unless ``merge_headers`` is set, in which case
    columns line up by name and a column a file lacks is null. Of a repeated name, the first column counts.
    Files without a header need ``columns``, which then names their fields from left to right.

    A record with too few fields has nulls at its end, and surplus fields are left out. Empty fields are null,
    quoted empty ones are empty strings. A file with line ends inside fields is read by one task, any
    other is split. Names of files and the distinct headers are all that the driver holds.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not header and columns is None:
        raise ValueError("files without a header need columns")
    layouts: dict[tuple[tuple[str, ...], str | None], list[str]] = {}
    known: dict[str, tuple[str, ...]] = {}
    for row in csv_index(spark, paths).toLocalIterator():
        if not header:
            names = tuple(columns)
        elif row.first.count('"') % 2 == 0:
            names = known.get(row.first) or known.setdefault(row.first, _names([row.first], sep))
        else:  # a name holds a line end, so further lines belong to the header
            top = _lines(spark, paths).where(F.col("file") == row.file).orderBy("at").limit(HEADER_LINES).collect()
            names = _names([line["at"]["value"] for line in top], sep)
        layouts.setdefault((names, row.line_end), []).append(row.file)
    headers = sorted({names for names, _ in layouts})
    if not merge_headers and len(headers) > 1:
        raise ValueError(f"files carry differing CSV headers: {[sep.join(h) for h in headers]}")
    if columns is None:
        columns = list(dict.fromkeys(name for names in headers for name in names if name))
    result = None
    for (names, line_end), files in layouts.items():
        fields = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
        reader = _reader(spark, header=header, sep=sep, multiline=line_end is not None).schema(fields)
        if line_end:
            reader = reader.option("lineSep", line_end)
        rows = reader.option("recursiveFileLookup", True).csv(paths)
        key = F.col("_metadata.file_path")
        if len(layouts) > 1:
            rows = rows.where(key.isin(files))  # prunes the files themselves
        found = [F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string") for c in columns]
        rows = rows.select(key.alias("object_key"), *[v.alias(c) for v, c in zip(found, columns, strict=True)])
        result = rows if result is None else result.union(rows)
    if result is None:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in ["object_key", *columns]]))
    return result


def inspect_csv(
    spark: SparkSession,
    paths: Sequence[str] | str,
    n: int = 20,
    *,
    order_by=None,
    width: int = 20,
) -> DataFrame:
    """Read every CSV file under ``paths`` as one table (columns aligned by header name) and
    return an ``n``-row preview with cells clipped to ``width`` characters. Writes nothing."""
    from landfall.operators.basic import preview

    return preview(read_csv_paths(spark, paths, merge_headers=True), n, width=width, order_by=order_by)
