"""Path utilities for any Hadoop file system. Only listings and small marker files are read or written here."""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Name prefix of the folder that stores a single upload of an object.
UPLOAD_PREFIX = "upload="

_GLOB_CHARACTERS = re.compile(r"[\[\]{}*?\\]")
# Characters that could denote a hidden file, parent directory, URI scheme or upload, plus the escape character.
_UNSAFE_IN_NAME = re.compile(r"^[._]|[:=%]")
_EMPTY_NAME = "%"


class Entry(NamedTuple):
    """A file or folder in a listing."""

    location: Location
    name: str
    is_folder: bool
    n_bytes: int

    @property
    def key(self) -> str:
        """The unescaped name, as accepted by `Location.at_key`."""
        return "" if self.name == _EMPTY_NAME else unquote(self.name)


class Location:
    """A file or folder identified by a path or URI. `str()` returns the path to pass to Spark writers."""

    def __init__(self, spark: SparkSession, path: Any, file_system: Any):
        self.spark = spark
        self._path = path
        self._fs = file_system

    @classmethod
    def of(cls, spark: SparkSession, uri: object) -> Location:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(spark, file_system.makeQualified(path), file_system)

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, self._path.suffix(f"/{child}"), self._fs)

    def __str__(self) -> str:
        return self._path.toString()

    def __repr__(self) -> str:
        return f"Location({str(self)!r})"

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def pattern(self) -> str:
        """An escaped glob for Spark readers that matches only this path."""
        return _GLOB_CHARACTERS.sub(r"\\\g<0>", str(self))

    @property
    def uri(self) -> str:
        """The path as a scan reports it in `_metadata.file_path`."""
        return self._path.suffix("").toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def entry(self) -> Entry | None:
        return (
            self._entry(self._fs.getFileStatus(self._path)) if self.exists() else None
        )

    def entries(self) -> list[Entry]:
        """List non-hidden entries, sorted by name length and then name so that `part-10` follows `part-9`."""
        all_entries = map(
            self._entry, self._fs.listStatus(self._path) if self.exists() else []
        )
        visible = (
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )
        return sorted(visible, key=lambda entry: (len(entry.name), entry.name))

    def at_key(self, key: str) -> Location:
        """Resolve an untrusted name or object key under this folder, escaping it to prevent path traversal."""
        names = (
            _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)
            for name in key.split("/")
        )
        return self / "/".join(name or _EMPTY_NAME for name in names)

    def subfolders(self) -> dict[str, Location]:
        """Return the child folders, keyed by the unescaped names that `at_key` accepts."""
        return {
            entry.key: entry.location for entry in self.entries() if entry.is_folder
        }

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path to avoid collisions between runs."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def move_to(self, target: Location) -> None:
        """Rename to `target`, failing if it already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_start(self, n_bytes: int) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_start(self._fs.getFileStatus(self._path).getLen()))

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file."""
        temp_file = Location(self.spark, self._path.getParent(), self._fs).fresh(
            "_writing"
        )
        temp_file.write_text(json.dumps(value, indent=2, ensure_ascii=False))
        temp_file.move_to(self)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden staging subfolder. Anything left in it is deleted on exit."""
        folder = self.fresh("_staging")
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _entry(self, status: Any) -> Entry:
        path = status.getPath()
        location = Location(self.spark, path, self._fs)
        return Entry(location, path.getName(), status.isDirectory(), status.getLen())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which is shared by all executors and survives executor loss.

    Uses the session's `spark.checkpoint.dir`, which is optional only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cohort-catalog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str) -> Location:
    """Return a unique location under the shared folder for a single run's output."""
    return (Location.of(spark, get_shared_folder(spark)) / "cohort_catalog").fresh(
        label
    )


def resolve_output_folder(
    spark: SparkSession, label: str, output_dir: str | None = None
) -> Location:
    """Resolve and log a query's output folder: `<output_dir>/<label>`, falling back to `new_workspace`."""
    folder = (
        Location.of(spark, output_dir) / label
        if output_dir
        else new_workspace(spark, label)
    )
    log.info("writing to %s", folder)
    return folder
