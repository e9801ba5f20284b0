"""A manifest of stored relations: what was built, from which inputs, and where it lies.

A relation is written to a folder of its own first and entered into the manifest afterwards. A run that stops in between leaves
a folder that nobody reads, and the next run builds that relation again. A relation whose inputs have not changed since its
entry is read, not built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import new_run_id, read_if_stored

_SCHEMA = "relation string, inputs string, path string, row_count long, written_at timestamp"


def files_state(table: DataFrame) -> tuple[str, int]:
    """A short text that changes when a stored table's files do, and the table's row count.

    Both come from one pass that reads no columns, only what Spark knows of the files.
    """
    names = ("file_path", "file_size", "file_modification_time")
    files = table.select(*(f"_metadata.{name}" for name in names)).groupBy(*names).agg(F.count(F.lit(1)).alias("rows"))
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*names).cast("decimal(38,0)")), F.sum("rows")).first()
    return f"{found[0]}:{found[1]}", found[2] or 0


class Manifest:
    """The relations stored below ``folder``; safe to use from several threads of one run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self._lock = spark, folder.rstrip("/"), Lock()
        log = read_if_stored(spark, f"{self.folder}/_manifest")
        rows = log.orderBy("written_at").collect() if log is not None else []
        self._entries = {r["relation"]: r for r in rows}

    def record(self, relation: str, inputs: str, path: str, row_count: int) -> None:
        entry = (relation, inputs, path, row_count, dt.datetime.now(dt.timezone.utc))
        row = self.spark.createDataFrame([entry], _SCHEMA)
        with self._lock:
            row.coalesce(1).write.mode("append").parquet(f"{self.folder}/_manifest")
            self._entries[relation] = dict(zip(row.columns, entry, strict=True))

    def state(self, relation: str) -> str:
        """The place of the relation's current rows, which names its content: folders are never written twice."""
        return self._entries[relation]["path"]

    def row_count(self, relation: str) -> int:
        return self._entries[relation]["row_count"]

    def table(self, relation: str, inputs: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored relation, built and written first unless it was built from the same inputs."""
        entry = self._entries.get(relation)
        if entry is None or entry["inputs"] != inputs:
            path = f"{self.folder}/{relation}/run={new_run_id()}"
            build().write.parquet(path)
            self.record(relation, inputs, path, self.spark.read.parquet(path).count())
        return self.spark.read.parquet(self.state(relation))

    def adopt(self, relation: str, path: str, table: DataFrame | None = None) -> DataFrame:
        """Enter a relation that a job with a log of its own has stored; ``path`` names its present content."""
        table = table if table is not None else self.spark.read.parquet(path)
        entry = self._entries.get(relation)
        if entry is None or entry["path"] != path:
            self.record(relation, "", path, table.count())
        return table
