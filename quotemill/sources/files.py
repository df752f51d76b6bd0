"""Utilities for small text files on any Hadoop-compatible file system."""

import time
import uuid
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """Lists, reads and adds files in a directory. Never overwrites or deletes existing files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = partial(getattr, spark._jvm)
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the paths as one string, since a Py4J call per entry is slow for thousands of files.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes when files are added, removed or replaced."""
        summary = self._files.getContentSummary(self._path)
        status = self._status(self._path)
        size_info = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
        return (
            f"{self.address()}: {size_info}, changed at {status.getModificationTime()}"
        )

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._path)

    def _status(self, path: object) -> object:
        return self._files.getFileStatus(path)

    def take_in_order(self, staging_dir: "Folder", suffix: str) -> None:
        """Move the files staged by this job into the directory, in file name order.

        Each file gets the next sequence number and a later modification time than the previous
        one, so a file stream reads them in the same order.
        """
        self._files.mkdirs(self._path)
        existing_names = [name for name in self.names() if name.endswith(suffix)]
        latest_statuses = [
            self._status(self._to_path(self._path, name))
            for name in existing_names[-1:]
        ]
        base_mtime_ms = max(
            [
                int(time.time() * 1000),
                *(status.getModificationTime() for status in latest_statuses),
            ]
        )
        staged_names = [name for name in staging_dir.names() if name.endswith(suffix)]
        for offset, name in enumerate(staged_names, 1):
            staged_path = self._to_path(staging_dir._path, name)
            self._files.setTimes(staged_path, base_mtime_ms + offset, -1)
            self._move_in(staged_path, f"{len(existing_names) + offset:010d}{suffix}")

    def read_text(self, name: str) -> str:
        """Read the named file as text."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises ``FileExistsError`` if the file already exists. Concurrent writes are reliably
        detected only on file systems where a rename never overwrites, such as HDFS.
        """
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._move_in(temp_path, name)

    def _move_in(self, source_path: object, name: str) -> None:
        target_path = self._to_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise FileExistsError(
                f"Another writer published {target_path.toString()} first"
            )
