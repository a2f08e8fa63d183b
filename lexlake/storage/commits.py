"""Commit log. Each marker file, ``<root>/_commits/<number>.<label>.json``, records which data is visible to readers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lexlake.sources.folders import Folder


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer published a commit while this one was preparing its own."""


@dataclass(frozen=True)
class Commit:
    number: int
    label: str
    content: dict


def validate_label(label: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"a commit label may only hold ASCII letters, digits, '_' and '-': {label!r}"
        )


class CommitLog:
    """Reads and writes the commit markers under a root. Labels identify batches so that replays can be detected.

    There is no locking, so a root must have only one writer at a time. A concurrent writer is detected unless both
    publish simultaneously.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_commits")

    def labels(self) -> list[str]:
        return [name.split(".")[1] for name in self._folder.names()]

    def latest(self) -> Commit | None:
        return self.get(n_commits - 1) if (n_commits := self._folder.count()) else None

    def get(self, number: int) -> Commit:
        if (commit := self._matching(f"{number:012d}.*")) is None:
            raise LookupError(f"{self._folder.path} has no commit {number}")
        return commit

    def find(self, label: str) -> Commit | None:
        validate_label(label)
        return self._matching(f"*.{label}.json")

    def publish(self, parent: Commit | None, label: str, content: dict) -> Commit:
        """Publish the next commit after ``parent``, which must still be the latest commit."""
        validate_label(label)
        number = 0 if parent is None else parent.number + 1
        if self._folder.count(f"{number:012d}.*"):
            raise ConcurrentCommitError(
                f"commit {number} of {self._folder.path} already exists"
            )
        self._folder.create_json(f"{number:012d}.{label}.json", content)
        return Commit(number, label, content)

    def _matching(self, pattern: str) -> Commit | None:
        if not (names := self._folder.names(pattern)):
            return None
        number, label, _ = names[0].split(".")
        return Commit(int(number), label, self._folder.read_json(names[0]))
