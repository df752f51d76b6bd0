"""Binary file I/O on shared storage from within Spark tasks.

Each task attempt writes to a unique file name. Readers only use files listed in the folder's
manifest, which Spark commits after all tasks succeed. A failed or retried task therefore leaves
at most an orphan file that is never read.
"""

import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from quotemill.sources.files import Folder


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading, given its fully qualified URI."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def attempt_name() -> str:
    """Return a file name stem that is unique to this task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SharedFolder:
    """A folder on a file system accessible to both Spark and PyArrow."""

    address: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Return the folder at ``path``, as resolved by Spark."""
        return cls(Folder(spark, path).address())

    @property
    def manifest(self) -> str:
        """The URI of the Parquet table that lists the committed files."""
        return f"{self.address}/manifest"

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        filesystem, path = _resolve_filesystem(self.address)
        filesystem.create_dir(path)
        return filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in this folder for reading."""
        return open_file(f"{self.address}/{name}")
