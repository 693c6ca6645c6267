"""File operations for persisted state, using the session's Hadoop FileSystem API."""

import uuid
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import SparkSession


def format_sequence_number(number: int) -> str:
    """Zero-pad a number so that lexicographic order matches numeric order."""
    return f"{number:09}"


class Folder:
    """A folder that may not exist yet. An instance can only delete subfolders it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._root).toString()
        self._made: set[str] = set()

    def contains(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob."""
        matches = self._files.globStatus(self._root) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def last_numbered(self) -> str | None:
        """Return the last name in sort order that starts with a digit, or None."""
        matches = self._files.globStatus(self._child("[0-9]*"))
        return matches[-1].getPath().getName() if matches else None

    def next_numbered(self) -> str:
        """Return the zero-padded sequence number after ``last_numbered``."""
        return format_sequence_number(int(self.last_numbered() or 0) + 1)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name))) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The target must not exist."""
        target = self._untaken(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def make(self, name: str) -> str:
        """Create a new, empty subfolder and return its name."""
        self._files.mkdirs(self._untaken(name))
        self._made.add(name)
        return name

    def remove_made(self, keep: Collection[str] = ()) -> None:
        """Delete the subfolders created by this instance, except those in ``keep``."""
        for name in self._made.difference(keep):
            self._files.delete(self._child(name), True)
            self._made.remove(name)

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _untaken(self, name: str):
        if self.contains(name):
            raise FileExistsError(
                f"{self.path}/{name} exists; is another job writing there?"
            )
        return self._child(name)
