"""Shared file system access and materialized intermediate results that survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_results", default=None
)


class MissingInputError(RuntimeError):
    """Raised when a table or column required by a job is missing."""


class Location:
    """A file or folder on any file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, *parts: str):
        self.path = posixpath.join(*map(str, parts))
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file at this path if none exists."""
        self._files.createNewFile(self._path)

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolder(Location):
    """A randomly named folder owned by the current run. This is the only location type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, parent, prefix + uuid.uuid4().hex)
        self._spark = spark

    def hand_over(self, name: str, target_path: str) -> None:
        """Move one of this folder's entries to a new path."""
        entry = Location(self._spark, self.path, name)
        target = Location(self._spark, target_path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(entry._path, target._path):
            raise OSError(f"Could not move {entry.path} to {target_path}.")

    def remove(self) -> None:
        self._files.delete(self._path, True)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. In local mode, create a temporary one if unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kennelworks-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a unique scratch folder under the shared folder, namespaced by Spark application ID."""
    return ManagedFolder(
        spark,
        posixpath.join(
            shared_folder(spark), "kennelworks", spark.sparkContext.applicationId
        ),
    )


def scratch_path(spark: SparkSession) -> str:
    return scratch_folder(spark).path


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete results materialized inside the block on exit, so long-running jobs do not accumulate scratch files."""
    folders: list[ManagedFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage, lets multiple consumers reuse one computation and gives the optimizer
    accurate size statistics. Unlike a cache, the result survives executor loss. Set ``lasting`` to
    exclude it from `temporary_results` cleanup.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    if not lasting and (cleanup_folders := _temporary_folders.get()) is not None:
        cleanup_folders.append(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def stored_bytes(rows: DataFrame) -> int | None:
    """Return the total size in bytes of a DataFrame's input folders, or None if it has no input files."""
    folders = {unquote(posixpath.dirname(uri)) for uri in rows.inputFiles()}
    return (
        sum(Location(rows.sparkSession, folder).size() for folder in folders)
        if folders
        else None
    )
