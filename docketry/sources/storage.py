"""File and folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_TABLE_FILES = "{part-*,_*,.*.crc}"


class StorageFolder:
    """A folder on shared storage. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location: str = self._system.makeQualified(self._path(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Check whether a file or folder with this name exists."""
        return self._system.exists(self._path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted(path.removeprefix(self / "") for path in paths)

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Create this folder with ``write_fn``, or replace it by swapping in a staging folder.

        A failed write leaves the existing data intact, and a successful one keeps it in a hidden
        sibling folder as a backup. A folder is only replaced if it contains nothing but table files.
        """
        if not self.has(""):
            write_fn(self.location)
            return
        if len(self._glob("*")) > len(self._glob(_TABLE_FILES)):
            raise FileExistsError(
                f"{self.location} holds other files, so it is not replaced"
            )
        hidden_prefix = f"../.{self.location.rpartition('/')[2]}-{uuid.uuid4().hex}"
        write_fn(self._path(self / f"{hidden_prefix}.draft").toString())
        self.move("", f"{hidden_prefix}.earlier")
        self.move(f"{hidden_prefix}.draft", "")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or replace a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or replace a small file."""
        stream = self._system.create(self._path(self / name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        target = self._path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(
            self._path(self / name), target
        ):
            raise OSError(f"Cannot move {self / name} to {self / new_name}")

    def _glob(self, pattern: str) -> Sequence:
        escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        return (
            self._system.globStatus(self._path(f"{escaped_location}/{pattern}")) or []
        )
