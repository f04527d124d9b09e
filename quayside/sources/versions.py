"""Atomic folder updates, so that an interrupted job never exposes a partial write.

Spark cannot overwrite a folder atomically or while reading from it. Each write therefore goes to a
new numbered folder, which is published with an empty marker file once complete. Versions are never
deleted, so a running query keeps the version it started with. Only one writer may run at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from quayside.sources.files import ManagedFolder, StoragePath

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d{9})-(\w+)")


class Version(NamedTuple):
    number: int
    kind: str
    path: StoragePath

    def published_at(self) -> float:
        """Return the publish time in epoch seconds."""
        return (self.path / _PUBLISHED_MARKER).modified_at() / 1000


class VersionedFolder:
    """A folder that is updated by publishing new versions."""

    def __init__(self, path: StoragePath):
        self.path = path
        self._published: set[str] = set()

    def versions(self) -> list[Version]:
        """Return all versions, newest first, including unpublished ones from interrupted jobs."""
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, reversed(self.path.names()))
        )
        return [
            Version(int(match[1]), match[2], self.path / match[0]) for match in matches
        ]

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for version in self.versions():
            if (
                str(version.path) in self._published
                or (version.path / _PUBLISHED_MARKER).exists()
            ):
                self._published.add(str(version.path))
                yield version

    def next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    @contextmanager
    def new_version(
        self, kind: str, version_no: int | None = None
    ) -> Iterator[ManagedFolder]:
        """Yield an empty version folder, and publish it if the block exits without an error."""
        version_no = self.next_number() if version_no is None else version_no
        folder = ManagedFolder(self.path, f"v{version_no:09d}-{kind}")
        yield folder
        (folder / _PUBLISHED_MARKER).touch()
