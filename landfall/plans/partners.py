"""Store files from partners who each write CSV in a way of their own."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.csv_files import read_csv_paths

STORE_FIELDS = ("store_code", "store_name", "store_type", "prefecture", "city", "address", "open_date")


class PartnerFiles(NamedTuple):
    """Where a partner's files lie, and how they are written. ``columns`` gives the order of the fields in
    files without a header."""

    path: str
    sep: str = ","
    header: bool = True
    columns: Sequence[str] = STORE_FIELDS


def load_partner_stores(spark: SparkSession, partners: Sequence[PartnerFiles]) -> DataFrame:
    """All partners' stores as one table, with text exactly as written.

    Fields of files with a header are found by their names, in any order; one that a file lacks is null. Empty
    text is null, and so is an opening date that is not written as ``yyyy-MM-dd``.
    """
    stores = None
    for partner in partners:
        rows = read_csv_paths(
            spark, partner.path, sep=partner.sep, header=partner.header, merge_headers=True,
            columns=STORE_FIELDS if partner.header else partner.columns,
        ).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in STORE_FIELDS])
        stores = rows if stores is None else stores.unionByName(rows)
    return stores.withColumn("open_date", F.try_to_date("open_date", "yyyy-MM-dd"))
