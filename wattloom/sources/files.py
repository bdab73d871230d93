"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import json
import re
from collections import deque
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._store.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    @property
    def uri(self) -> str:
        """The percent-encoded form of the path, as it appears in Spark's file metadata."""
        return self._new_path(self.path).toUri().toString()

    @property
    def store_root(self) -> str:
        """The root of the file system or bucket."""
        return self._new_path(self._path, "/").toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._store.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._store.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether the given relative path exists and is a file."""
        return self._store.isFile(self._child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._store.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file fully into memory."""
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> OwnedPath:
        """Create a text file atomically. Fails if the path already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._store.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        return OwnedPath(self, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, creating parent folders as needed. Fails if the target already exists."""
        target = self._child(new_name)
        self._store.mkdirs(target.getParent())
        if self._store.exists(target) or not self._store.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{new_name}; is another run writing here?"
            )

    def draft(self, label: str) -> OwnedPath:
        """Return a unique subfolder path that the current run can write to and later delete."""
        return OwnedPath(self, f"{label}-{uuid4().hex}")


class OwnedPath:
    """A file or folder created by the current run. The library never deletes any other path."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self.name = name
        self.path = f"{parent.path}/{name}"

    def discard(self) -> None:
        """Delete the path recursively."""
        self._parent._store.delete(self._parent._child(self.name), True)


class RetentionQueue:
    """Deletes superseded paths written by the current run, which a stream would otherwise accumulate indefinitely.

    The most recent paths are retained because readers may still be using them.
    """

    KEPT = 24

    def __init__(self):
        self._entries: deque[OwnedPath] = deque()

    def add(self, entry: OwnedPath) -> None:
        """Add an entry and delete the oldest one if the retention limit is exceeded."""
        self._entries.append(entry)
        if len(self._entries) > self.KEPT:
            self._entries.popleft().discard()


class ProgressStore:
    """A small JSON key-value store that persists job progress across restarts.

    Each update writes a new numbered file, so an interrupted update leaves either the old state or the new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._written = RetentionQueue()

    def _latest(self) -> tuple[int, dict]:
        name = self._folder.last_name("[0-9]*.json")
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(self._folder.read_text(name))

    def load(self) -> dict:
        """Return the current state, which is empty before the first update."""
        return self._latest()[1]

    def update(self, **updates) -> None:
        """Atomically merge the given values into the current state."""
        version, state = self._latest()
        if state | updates != state:
            text = json.dumps(state | updates, sort_keys=True)
            self._written.add(
                self._folder.write_new_text(f"{version + 1:012d}.json", text)
            )
