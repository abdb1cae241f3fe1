"""A commit log of numbered manifests that track an output's active folders."""

import json
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardlens.sources.filesystem import Location


class ConcurrentWrite(RuntimeError):
    """Raised when another job committed to the output while this job was writing."""


class Version(NamedTuple):
    """A manifest mapping active ``folders``, relative to the output root, to their metadata. Version 0 is empty."""

    number: int
    folders: dict
    facts: dict


class VersionLog:
    """The manifests under ``<root>/_versions``, numbered consecutively from 1; the highest is current.

    Jobs write new folders first and commit the manifest last, so readers never see a partial
    write. By contrast, Spark's overwrite mode deletes the old files before it writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = Location(spark, root)

    def latest(self) -> Version:
        """Find the latest version by binary search, since long-running streams leave too many manifests to list."""
        upper = 1
        while self._note(upper).exists():
            upper *= 2
        number = (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda n: not self._note(n).exists(),
            )
            - 1
        )
        return (
            Version(**json.loads(self._note(number).read_text()))
            if number
            else Version(0, {}, {})
        )

    def add(self, folders: dict, metadata: dict, after: Version) -> Version:
        """Commit the folders as a new version, failing if ``after`` is no longer the latest version."""
        version = Version(after.number + 1, folders, metadata)
        try:
            self._note(version.number).create_text(
                json.dumps(version._asdict(), indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"Version {version.number} of {self._root.uri} already exists"
            ) from exc
        return version

    def unused(self) -> list[str]:
        """Return the URIs of superseded or uncommitted folders, or an empty list if no version exists."""
        version = self.latest()
        if not version.number:
            return []
        partition_parents = {
            folder.partition("/")[0] for folder in version.folders if "/" in folder
        }
        all_folders = [
            name for name in self._root.names() if name not in partition_parents
        ]
        all_folders += [
            f"{name}/{child}"
            for name in partition_parents
            for child in (self._root / name).names()
        ]
        return sorted(
            (self._root / folder).uri
            for folder in all_folders
            if folder not in version.folders
        )

    def _note(self, number: int) -> Location:
        return self._root / f"_versions/{number:010d}.json"
