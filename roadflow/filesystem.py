"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they support the same storage backends as Spark. Like
streaming checkpoints, they rely on renames being atomic, as on HDFS, ABFS and POSIX file systems.
"""

import re
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def for_executors(self, folder: str) -> arrow_fs.SubTreeFileSystem:
        """Return a PyArrow file system rooted at ``folder`` that can be serialized to Python workers."""
        uri = quote(self.qualified(folder).replace("s3a://", "s3://", 1), safe=":/@")
        base_fs, base_path = arrow_fs.FileSystem.from_uri(uri)
        return arrow_fs.SubTreeFileSystem(base_path, base_fs)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def count_files(self, folder: str) -> int:
        """Count the files under a folder recursively."""
        return self._system.getContentSummary(self._path(folder)).getFileCount()

    def matches_any(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return len(self._system.globStatus(self._path(pattern)) or ()) > 0

    def matches(self, pattern: str) -> list[str]:
        """List the files and folders that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path(pattern)) or ()
        ]

    def folders(self, pattern: str) -> list[str]:
        """List the folders that match a glob pattern, as glob-escaped paths."""
        entries = self._system.globStatus(self._path(pattern)) or ()
        return [
            literal(entry.getPath().toString())
            for entry in entries
            if entry.isDirectory()
        ]

    def children(self, folder: str) -> list[str]:
        """List a folder's entry names, excluding those Spark treats as hidden; empty if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def descendants(self, folder: str, depth: int) -> list[str]:
        """List the non-hidden relative paths ``depth`` levels below a folder, each with a leading slash."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.children(folder + path)
            ]
        return paths

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` rather than overwriting the target."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Delete a folder recursively. Use only on folders that the caller created in the current run."""
        self._system.delete(self._path(path), True)
