"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

# Marks a directory as written by ``publish``, and therefore safe to archive on a later publish.
_PUBLISHED_NAME = "_published"


@dataclass(frozen=True)
class HadoopDirectory:
    """A directory at a Hadoop path, such as ``hdfs://...`` or a local path.

    There are no delete or overwrite operations: the library only adds files and renames its own.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> Self:
        """Return a unique child path whose name starts with ``prefix``."""
        return self / f"{prefix}-{uuid.uuid4().hex[:12]}"

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        entries = file_system.listStatus(path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> Self:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def move_to(self, target: Self) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        file_system, source = self._locate()
        _, destination = target._locate()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        if not file_system.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(self, append_fn: Callable[[str], None]) -> None:
        """Replace the directory's contents with the files written by ``append_fn(path)``.

        A replacement is written to a staging directory and then swapped in, so a failed write
        leaves the previous version intact. Previous versions are archived in the sibling directory
        ``.<name>.editions``. A non-empty directory that this method did not write is rejected.
        """
        entries = self.names()
        if entries and _PUBLISHED_NAME not in entries:
            raise FileExistsError(
                f"{self.path} holds files that this library did not write"
            )
        parent = self.path.rstrip("/").removesuffix(self.name)
        versions_dir = type(self)(self.spark, f"{parent}.{self.name}.editions")
        target = versions_dir.new_child("draft") if entries else self
        (target / _PUBLISHED_NAME).create()
        append_fn(target.path)
        if entries:
            self.move_to(versions_dir.new_child("earlier"))
            target.move_to(self)

    def write_note(self, name: str, text: str = "") -> None:
        """Create a small text file atomically."""
        temp_file = self.new_child(".draft")
        file_system, path = temp_file._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def notes(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones such as partially written files."""
        return [name for name in self.names() if not name.startswith(".")]

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder of
    its own, which is removed when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallymeans-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        root = f"file:{temp_dir}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return HadoopDirectory(spark, get_shared_root(spark)).new_child(prefix).path
