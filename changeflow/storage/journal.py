"""An append-only log of small, sequentially numbered JSON files. The latest entry holds the current state."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from changeflow.storage.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits the same version first. No part of the failed write is visible."""


class Journal:
    """A log of immutable entries, each committed atomically by a rename.

    Designed for a single writer. Conflicting writes are rejected on file systems where a rename cannot overwrite, such
    as HDFS. Conflict detection is not guaranteed on object stores.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._known = 0

    @property
    def last_number(self) -> int:
        """The latest version, or 0 if the journal is empty. Uses exponential search to avoid a directory listing."""
        version, step = self._known, 1
        while step:
            if self._folder.exists(_entry_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def last(self) -> dict | None:
        version = self.last_number
        return self.read(version) if version else None

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(_entry_name(version)))

    def add(self, entry: dict, version: int | None = None) -> None:
        """Commit `entry` as `version`, which defaults to the next one. Fails if that version already exists."""
        version = version or self.last_number + 1
        temp_name = f".{uuid4().hex}"
        self._folder.write_text(temp_name, json.dumps(entry))
        try:
            self._folder.rename(temp_name, _entry_name(version))
        except FileExistsError as exc:
            self._folder.remove_own(temp_name)
            raise ConcurrentWriteError(
                f"entry {version} of {self._folder.location} already exists"
            ) from exc


def _entry_name(version: int) -> str:
    return f"{version:010d}.json"
