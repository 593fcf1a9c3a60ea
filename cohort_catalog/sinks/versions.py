"""Atomically replace a folder's contents on file systems without transactions."""

from __future__ import annotations

from typing import Any, NamedTuple

from cohort_catalog.storage import Location


class Version(NamedTuple):
    folder: Location
    details: dict[str, Any]


class VersionedFolder:
    """A folder that stores each version in its own subfolder and marks the current one with a commit file.

    Readers see either the old or the new version, never mixed or partial data, and a failed write leaves
    the current version unchanged. Nothing is deleted, so in-flight queries are safe; expire old versions
    with the store's retention policy. Assumes a single writer at a time.
    """

    def __init__(self, root: Location):
        self.root = root
        self._commits = root / "_commits"

    def draft(self) -> Location:
        return self.root.fresh("version")

    def commit(self, folder: Location, **details: Any) -> Version:
        """Make `folder`, a child of the root, the current version."""
        commits = self._commits.entries()
        commit_number = (
            int(commits[-1].name.removesuffix(".json")) + 1 if commits else 1
        )
        (self._commits / f"{commit_number:08}.json").write_json(
            {"folder": folder.name, "details": details}
        )
        return Version(folder, details)

    def current(self) -> Version | None:
        commits = self._commits.entries()
        if not commits:
            return None
        commit = commits[-1].location.read_json()
        return Version(self.root / commit["folder"], commit["details"])
