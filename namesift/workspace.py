"""Cluster utilities for shared scratch storage, caching and shipping this package to executors."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from namesift.shared_path import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Storage paths of the DataFrames that ``materialise`` has created in this process.
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/namesift-{sc.applicationId}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Like ``new_output_path``, but in a new directory that is deleted on application exit."""
    scratch_dir = SharedPath(spark, new_output_path(spark, "scratch"))
    scratch_dir.make_temporary_folder()
    return f"{scratch_dir}/{name}"


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame backed by those files.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics and allows column pruning downstream.
    """
    path = new_scratch_path(rows.sparkSession, name)
    df = write_and_reload(rows, path)
    _materialised_paths[df] = path
    return df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialise`` that will not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialised_paths.pop(df, None):
            SharedPath(df.sparkSession, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ship_package() -> None:
    """Pickle this package by value with Python tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="namesift-")).as_uri()
