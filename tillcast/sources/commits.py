"""A commit log for atomic writes.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails mid-write can lose
data. Here each write goes to its own directory, and becomes visible when a small numbered commit file that references
it is renamed into ``_commits``. Files are never modified in place.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the same path during a write."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``folders`` maps each partition value to its directory, relative to the table path."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """The commit log for a table path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString()
        self._own_folders: set[str] = set()

    def write_folder(self, base: Commit) -> str:
        """Return a unique directory name for the next write after ``base``."""
        folder = f"write={base.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        self._own_folders.add(folder)
        return folder

    def discard(self, paths: Iterable[str]) -> None:
        """Delete the given paths, skipping any outside the write directories created by this instance."""
        paths = set(paths)
        for folder in self._own_folders & {path.split("/")[0] for path in paths}:
            partition_paths = {f"{folder}/{name}" for name in self.subfolders(folder)}
            if partition_paths <= paths:
                self._own_folders.remove(folder)
            for stale_path in (
                [folder] if partition_paths <= paths else partition_paths & paths
            ):
                self._fs.delete(self._path(stale_path), True)

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        sorted_commit_files = self._fs.globStatus(self._path("_commits/*.json"))
        if not sorted_commit_files:
            return Commit()
        stream = self._fs.open(sorted_commit_files[-1].getPath())
        try:
            return Commit(
                **json.loads(
                    self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                )
            )
        finally:
            stream.close()

    def publish(self, commit: Commit) -> None:
        """Publish a commit atomically, raising ``ConcurrentWriteError`` if its number already exists."""
        temp_path = self._path(f"_commits/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(commit)).encode())
        finally:
            stream.close()
        commit_path = self._path(f"_commits/{commit.number:012d}.json")
        if self._fs.exists(commit_path) or not self._fs.rename(temp_path, commit_path):
            raise ConcurrentWriteError(
                f"{self.path} changed during this write; run the job again."
            )

    def subfolders(self, folder: str) -> list[str]:
        """List the subdirectory names of ``folder``, which is relative to the table path."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
            if entry.isDirectory()
        ]

    def superseded_folders(self) -> list[str]:
        """List the write directories that the latest commit no longer references, for a retention job to remove."""
        latest = self.latest()
        active = {folder.split("/")[0] for folder in latest.folders.values()}
        next_prefix = f"write={latest.number + 1:012d}"
        names = self.subfolders(".") if latest.number else []
        return [
            f"{self.path}/{name}"
            for name in sorted(names)
            if "write=" < name < next_prefix and name not in active
        ]

    def _path(self, relative_path: str) -> Any:
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{relative_path}")
