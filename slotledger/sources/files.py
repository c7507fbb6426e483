"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without the URI scheme or authority."""
        return self._fs.makeQualified(self._path).toUri().getPath().rstrip("/")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint of size, file count and modification time for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getLength()}:{summary.getFileCount()}:{modified_at}"

    def subfolders(self) -> list[str]:
        entries = self._fs.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically; raise ``FileExistsError`` if it already exists."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class _ScratchFolder(HadoopPath):
    """A newly created, uniquely named temporary directory. No other paths are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        parent = (
            _temp_folder.get() or f"{_get_checkpoint_dir(spark).rstrip('/')}/slotledger"
        )
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the folder that the cluster shares under ``spark.checkpoint.dir``.

    What is written there is removed when the application ends.
    """
    scratch = _ScratchFolder(spark, prefix)
    if not _temp_folder.get():
        scratch.remove_at_exit()
    return f"{scratch.path}/data"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context when it exits, not at application exit."""
    scratch = _ScratchFolder(spark, "batch")
    token = _temp_folder.set(scratch.path)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        scratch.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotledger-"))
    return sc.getCheckpointDir()
