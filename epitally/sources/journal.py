"""Job state persisted between runs as a folder of numbered single-line JSON files.

The journal is append-only and each write is atomic, so a failed job leaves the previous entry in
effect. Spark can read the folder as a regular JSON table. Concurrent writers are not supported.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from epitally.sources.folders import Folder, format_sequence_number


class Journal:
    """An append-only log of small records, where the latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._count: int | None = None

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict. Dates are returned as ISO strings."""
        count = self._entries()
        return json.loads(self._folder.read_text(_name(count))) if count else {}

    def append(self, entry: Mapping[str, Any]) -> None:
        """Append an entry to the journal."""
        self._folder.create_text(
            _name(self._entries() + 1), json.dumps(entry, default=str) + "\n"
        )

    def _entries(self) -> int:
        """Count entries: list the folder once, then probe by name for new ones from any writer."""
        count = self._count
        if count is None:
            count = int((self._folder.last_numbered() or "0").removesuffix(".json"))
        while self._folder.contains(_name(count + 1)):
            count += 1
        self._count = count
        return count


def _name(sequence_number: int) -> str:
    return f"{format_sequence_number(sequence_number)}.json"
