"""Helpers for running jobs: scratch directories, lineage truncation, caching and concurrent writes."""

from __future__ import annotations

import functools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def utc_now() -> datetime:
    """Return the current UTC time as a timezone-naive datetime, like every timestamp in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


@functools.cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="tickerhouse-", ignore_cleanup_errors=True
    )


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder that lasts as long
    as the process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file://{_local_scratch().name}"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block, unless the caller has already cached it."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks in one do not leave the cluster idle.

    Returns their results in order. If a step fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Convert a small number of Python records, such as a run's log entry, to a DataFrame."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
