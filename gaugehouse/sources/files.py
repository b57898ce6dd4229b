"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """File count and total size of a folder."""

    files: int = 0
    bytes: int = 0


class Folder:
    """A folder on HDFS, an object store or a local disk. `name` arguments are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(context._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(raw_path)
        # Use the fully qualified URI so the path stays valid when another application reads it.
        self.path = self._root.toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        """Return whether `name` is an existing file."""
        return self._fs.isFile(self._child(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        folder = self._child(name)
        if not self._fs.mkdirs(folder):
            raise OSError(f"cannot create {self.path}/{name}")
        self._fs.deleteOnExit(folder)
        return f"{self.path}/{name}"

    def remove_temporary(self) -> None:
        """Delete this folder now, but only if this process created it with `make_temporary`."""
        if self._fs.cancelDeleteOnExit(self._root):
            self._fs.delete(self._root, True)

    def partition_folders(self, name: str, depth: int) -> list[str]:
        """List the `column=value/...` partition paths under `name`, `depth` levels deep."""
        entries = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
        )
        folders = sorted(entry for entry in entries if "=" in entry)
        if depth == 1:
            return folders
        return [
            f"{parent}/{child}"
            for parent in folders
            for child in self.partition_folders(f"{name}/{parent}", depth - 1)
        ]

    def usage(self, name: str) -> StorageUsage:
        """Return the file count and total size of a subfolder, or zeros if it does not exist."""
        if not self.exists(name):
            return StorageUsage()
        summary = self._fs.getContentSummary(self._child(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Only use this on folders created by this process."""
        self._fs.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        temp_path = self._child(f"_drafts/{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"cannot create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
