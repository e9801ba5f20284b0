"""Readers for raw source tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_SCHEMAS


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw source with its declared schema (column pruning and filters reach the scan)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(source_path(root, name))


def register_bronze(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Expose raw sources as temp views under their own names, unchanged and unstored."""
    frames = {}
    for name in names:
        df = read_source(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def extract_times(extracts: DataFrame, at: str = "extracted_at") -> list:
    """Distinct extract run times in ascending order.

    One value per delivered extract, so the list is tiny whatever the data
    volume; jobs use it to fold extracts one by one and to resume.
    """
    return [r[0] for r in extracts.select(at).distinct().orderBy(F.col(at).asc()).collect()]
