"""Scratch storage on the cluster's shared file system.

Everything is written under `<spark.checkpoint.dir>/chronoshelf/<application id>`. Results are read
lazily from there, so the library never deletes that folder. Clean it up per application.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.sources.hadoop import Folder

_temp_folders_to_remove: ContextVar[list[Folder] | None] = ContextVar(
    "steps_to_remove", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's scratch folder. Needs a checkpoint directory unless run locally."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronoshelf-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/chronoshelf/{sc.applicationId}"


def store(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet to compute them once and truncate their lineage.

    Unlike a cache, the files survive executor loss and give downstream steps column pruning and
    accurate size statistics.
    """
    folder = f"{get_shared_folder(rows.sparkSession)}/steps/{uuid.uuid4().hex}"
    materialized = store(rows, folder)
    if (temp_folders := _temp_folders_to_remove.get()) is not None:
        temp_folders.append(Folder(rows.sparkSession, folder))
    return materialized


@contextmanager
def removing_steps() -> Iterator[None]:
    """Delete all data materialized within the block on exit. Also works as a decorator.

    Intended for code that writes its result rather than returning it, such as streaming batches.
    """
    temp_folders = []
    token = _temp_folders_to_remove.set(temp_folders)
    try:
        yield
    finally:
        _temp_folders_to_remove.reset(token)
        for folder in temp_folders:
            folder.remove()


class Workspace:
    """Folders and catalog tables scoped to a single job run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"chronoshelf_{uuid.uuid4().hex}"
        self._root = f"{get_shared_folder(spark)}/{self._name}"

    def folder(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this run's catalog database."""
        return f"{self._database}.{name}"

    def unique(self, prefix: str) -> str:
        """Return a name unique to this run, for a table outside Spark."""
        return f"{prefix}_{self._name.removeprefix('chronoshelf_')}"

    @cached_property
    def _database(self) -> str:
        sql_args = {"folder": self.folder("tables")}
        self._spark.sql(f"CREATE DATABASE {self._name} LOCATION :folder", args=sql_args)
        return self._name

    def store(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return store(rows, self.folder(name), partition_by)
