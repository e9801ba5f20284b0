"""Writers: full refresh into a fresh run folder, and the logs that name what is stored.

Writers never delete or overwrite a folder they did not create in the same
run. A full refresh writes to ``<table>/run=<id>`` and a small log table
records which run is current, so readers and restarted jobs find the latest
complete output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


LOG_SCHEMA = T.StructType([T.StructField("entry", T.StringType()), T.StructField("path", T.StringType()),
                           T.StructField("written_at", T.TimestampType())])


def append_log(spark: SparkSession, log_path: str, entry: str, path: str, more: tuple[str, ...] = ()) -> None:
    """Append one log row per entry (one small file per call)."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(e, path, now) for e in (entry, *more)], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    return read_if_stored(spark, log_path)


def table_refresh(df: DataFrame, table_root: str, run_id: str) -> str:
    """Write a full recomputation of a table to a new run folder and record it as current."""
    spark = df.sparkSession
    path = f"{table_root.rstrip('/')}/run={run_id}"
    df.write.parquet(path)
    append_log(spark, f"{table_root.rstrip('/')}/_log", run_id, path)
    return path
