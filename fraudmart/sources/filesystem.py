"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the entry names in sorted order."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing and renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target_path: str) -> None:
        """Move an entry within the same file system. ``target_path`` must not already exist."""
        destination = self._new_path(target_path)
        if self._fs.exists(destination) or not self._fs.rename(
            self._entry(name), destination
        ):
            raise FileExistsError(
                f"cannot move {name} to {target_path}: is another job writing there?"
            )

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class VersionedManifest:
    """A small JSON manifest that stores each update as a new numbered revision."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._revision: int | None = None
        self._text = "{}"

    def read(self) -> dict[str, Any]:
        """Read the latest revision, or return an empty dict if there is none."""
        latest_revision = self._revision
        if latest_revision is None:
            latest_revision = max(
                (
                    int(name[:-5])
                    for name in self._folder.names()
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._folder.holds(self._name(latest_revision + 1)):
            latest_revision += 1
        if latest_revision and latest_revision != self._revision:
            self._text = self._folder.read_text(self._name(latest_revision))
        self._revision = latest_revision
        return json.loads(self._text)

    def update(self, **entries: Any) -> None:
        """Merge ``entries`` into the manifest and write a new revision, preserving all other keys."""
        text = json.dumps(self.read() | entries, ensure_ascii=False, indent=1)
        self._folder.create_text(self._name(self._revision + 1), text)
        self._revision, self._text = self._revision + 1, text

    @staticmethod
    def _name(revision: int) -> str:
        return f"{revision:010d}.json"
