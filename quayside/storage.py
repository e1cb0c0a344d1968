"""Path and scratch space utilities for the cluster's shared file system.

This module handles only listings and small files directly. Row data is read and written by Spark.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cached_property
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.errors import ConcurrentWriteError, FolderInUseError, QuaysideError
from quayside.session import is_local


class StorageUsage(NamedTuple):
    """The total size and file count of a folder, including subfolders."""

    n_bytes: int
    n_files: int


class SharedPath:
    """A file or folder on any file system that Spark can access, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/") or "/"

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def usage(self) -> StorageUsage:
        summary = self._fs.getContentSummary(self._path)
        return StorageUsage(summary.getLength(), summary.getFileCount())

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_json(self) -> Any:
        return json.loads(self.read_start(2**31 - 1))

    def read_start(self, n_bytes: int) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content).encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        tmp_path = self._draft()
        stream = self._fs.create(tmp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        tmp_path.rename(self)

    def create_folder(self, write_fn: Callable[[str], None]) -> None:
        """Create a folder populated by ``write_fn``. This is atomic if the file system has atomic renames."""
        tmp_path = self._draft()
        write_fn(tmp_path.uri)
        tmp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise ConcurrentWriteError(f"another writer created {target} first")

    def beside(self, template: str) -> SharedPath:
        """Return a sibling path named by ``template``, with ``{}`` replaced by this path's name."""
        parent, _, name = self.qualified().uri.rpartition("/")
        return SharedPath(self.spark, f"{parent}/{template.format(name)}")

    def _draft(self) -> SharedPath:
        """Return a unique temporary sibling path that Spark's readers ignore."""
        return self.beside(f".{{}}.{uuid.uuid4().hex}.draft")

    def new_scratch_folder(self) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"quayside-{uuid.uuid4().hex}"
        folder.make_folder()
        folder._fs.deleteOnExit(folder._path)
        return folder


_MATERIALIZED: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
_MATERIALIZED_IN_STEP: ContextVar[list[DataFrame]] = ContextVar("made_in_step")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_absent(spark: SparkSession, *folders: str) -> None:
    """Fail fast if any output folder already exists."""
    for folder in folders:
        if SharedPath(spark, folder).exists():
            raise FolderInUseError(f"the output folder {folder} exists already")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a local session may do without the setting, since all its tasks see the same disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise QuaysideError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{tempfile.mkdtemp(prefix='quayside-')}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` for the files of one job."""
    return SharedPath(spark, ensure_checkpoint_root(spark)).new_scratch_folder().uri


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it as Parquet in shared scratch space.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _MATERIALIZED[materialized_df] = SharedPath(spark, folder)
    _MATERIALIZED_IN_STEP.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize ``step(*args)``, then release any intermediate DataFrames that the step materialized."""
    token = _MATERIALIZED_IN_STEP.set(intermediates := [])
    try:
        result_df = step(*args)
    finally:
        _MATERIALIZED_IN_STEP.reset(token)
    materialized_df = materialize(result_df)
    release_materialized(*(df for df in intermediates if df in _MATERIALIZED))
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch folders of ``dfs``. Pass the exact objects from ``materialize`` and never read them again."""
    for folder in map(_MATERIALIZED.pop, dfs):
        folder._fs.delete(folder._path, True)
        folder._fs.cancelDeleteOnExit(folder._path)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize ``df`` and compute a count or sum ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("total")))
    return materialized_df, observation.get.get("total") or 0
