"""Helpers for directory listings, markers and small manifests on Spark's Hadoop file system."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 8

_session_folders: set[str] = set()


def map_concurrently[K, V](func: Callable[[K], V], keys: Iterable[K]) -> dict[K, V]:
    """Call ``func`` for each key in a thread pool to hide file system latency."""
    keys = list(keys)
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return dict(zip(keys, pool.map(func, keys), strict=True))


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``root``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def modified_at(self, path: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it doesn't exist."""
        if not self.exists(path):
            return None
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def set_modified_at(self, path: str, mtime_ms: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._path(path), mtime_ms, -1)

    def names(self, directory: str) -> Iterator[str]:
        """Yield the names of a directory's entries, or nothing if it doesn't exist."""
        if self.exists(directory):
            for status in self._fs.listStatus(self._path(directory)):
                yield status.getPath().getName()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(f"{directory}/{pattern}")) or ()
        return [status.getPath().toString() for status in statuses]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of the files in a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories."""
        self._fs.create(self._path(path)).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Replace ``target`` with ``source``, atomically if the file system supports it."""
        if not self.exists(target):
            self.rename(source, target)
        elif is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.LocalFileSystem"
        ):
            self._rename_over_local(source, target)
        else:
            self._rename_over(source, target)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small text file atomically via a temporary file."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.replace(temp_path, path)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory in ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        _session_folders.add(directory)
        return directory

    def discard(self, path: str) -> None:
        """Delete a path inside a :meth:`session_folder` before exit. Other paths are rejected."""
        allowed_prefixes = tuple(
            f"{directory}/" for directory in _session_folders.copy()
        )
        if not path.startswith(allowed_prefixes) or ".." in path.split("/"):
            raise PermissionError(f"{path} was not made by this application")
        self._fs.delete(self._path(path), True)

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new directory in ``parent``, deleting it on success and keeping it on failure."""
        directory = self._new_folder(parent, prefix)
        yield directory
        self._fs.delete(self._path(directory), True)

    def _rename_over(self, source: str, target: str) -> None:
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)

    def _rename_over_local(self, source: str, target: str) -> None:
        # Truncate the old checksum file first: readers ignore an empty one but fail on a mismatch.
        raw_fs = self._fs.getRawFileSystem()
        data_paths = (self._path(source), self._path(target))
        checksum_paths = [self._fs.getChecksumFile(path) for path in data_paths]
        raw_fs.create(checksum_paths[1]).close()
        if not (raw_fs.rename(*data_paths) and raw_fs.rename(*checksum_paths)):
            raise OSError(f"could not replace {target} by {source}")

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        return directory
