"""Datasets made of folders, of which some can be replaced at once while others keep reading.

Data goes to new folders first. One row of a log then names the folders that are added and those that
they replace. A reader takes the folders that the log names at that moment. Their files never change, so
it sees each record once, and a job that stops before its row is written leaves the dataset as it was.
Several jobs may add and merge at a time, as long as no two of them replace the same folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.session import read_log

_CHANGES = "added map<string,string>, replaced array<string>"


class FolderSet:
    """A dataset below ``path``. Each of its folders has a label, such as a bucket or a batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def labels(self) -> dict[str, list[str]]:
        """The folders that make up the dataset now, by label."""
        changes = read_log(self.spark, f"{self.path}/changes", _CHANGES).collect()
        gone = {folder for change in changes for folder in change.replaced}
        now: dict[str, list[str]] = {}
        for change in changes:
            for folder, label in change.added.items():
                if folder not in gone:
                    now.setdefault(label, []).append(folder)
        return now

    def had(self, label: str) -> bool:
        """Whether a folder of this label was ever added."""
        changes = read_log(self.spark, f"{self.path}/changes", _CHANGES)
        return not changes.where(f"exists(map_values(added), x -> x = '{label}')").isEmpty()

    def new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def replace(self, added: dict[str, str], replaced: Iterable[str] = ()) -> None:
        """Add folders (each with its label) and take others out, in one step."""
        row = self.spark.createDataFrame([(added, list(replaced))], _CHANGES)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/changes")

    def read(self, schema: StructType | str, folders: Iterable[str] | None = None) -> DataFrame:
        """The rows of all current folders, or of the given ones."""
        if folders is None:
            folders = [f for found in self.labels().values() for f in found]
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
