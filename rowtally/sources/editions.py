"""Versioned snapshots with atomic commits, so an interrupted write leaves the previous result intact.

Each write goes to a new numbered directory, a *snapshot*, and is committed by creating `manifest.json` in it.
Readers ignore directories without a manifest. Nothing is overwritten or deleted: cleanup of superseded
snapshots is left to the storage retention policy.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from rowtally.sources.files import Location

MANIFEST = "manifest.json"
_FOLDER_NAME = re.compile(r"(\d{8,})-[0-9a-f]{8}")


class Snapshot(NamedTuple):
    number: int
    folder: Location
    manifest: dict[str, Any]


class SnapshotStore:
    """The snapshots stored under a root path. Only one writer may use a path at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def newest_first(self, before: int | None = None) -> Iterator[Snapshot]:
        """Yield committed snapshots, newest first, optionally limited to versions below `before`."""
        folders = [
            (int(match[1]), name)
            for name in self.root.names()
            if (match := _FOLDER_NAME.fullmatch(name))
        ]
        for version, name in sorted(folders, reverse=True):
            manifest = self.root / name / MANIFEST
            if (before is None or version < before) and manifest.exists():
                yield Snapshot(
                    version, self.root / name, json.loads(manifest.read_text())
                )

    def latest(self, before: int | None = None) -> Snapshot | None:
        return next(self.newest_first(before), None)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or raise `FileNotFoundError` if there is none."""
        if snapshot := self.latest():
            return snapshot
        raise FileNotFoundError(
            f"Nothing complete has been saved under {self.root.path}"
        )

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[Snapshot]:
        """Yield an empty snapshot, by default the next version, and commit it if the block exits without error."""
        if version is None:
            latest = self.latest()
            version = latest.number + 1 if latest else 1
        snapshot = Snapshot(
            version, self.root / f"{version:08}-{uuid.uuid4().hex[:8]}", {}
        )
        yield snapshot
        (snapshot.folder / MANIFEST).create_text(
            json.dumps(snapshot.manifest, indent=2, ensure_ascii=False)
        )
