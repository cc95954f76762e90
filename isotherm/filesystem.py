"""Metadata operations on any file system supported by the session's Hadoop configuration."""

import uuid
from contextlib import closing
from functools import cached_property
from os import PathLike
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for both folders and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def _normalise_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"


class Location:
    """A file or folder path that may not exist. `/` appends a child; `str` returns the full URI."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path

    @staticmethod
    def of(spark: SparkSession, path: "AnyPath") -> "Location":
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return Location(fs, fs.makeQualified(hadoop_path))

    def __truediv__(self, child: str | int) -> "Location":
        return Location(self._system, self._path.suffix(f"/{child}"))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    @cached_property
    def _address(self) -> str:
        return _normalise_uri(self._path.toUri().toString())

    def contains(self, uri: str) -> bool:
        """Check whether a full URI, as reported by Spark, is this location or a path under it."""
        return _normalise_uri(uri).startswith(self._address)

    def find(self, pattern: str = "*") -> list[str]:
        """List the relative paths under this folder that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. It has no content, so a partial write is impossible."""
        self._system.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/{unique_name('_draft')}")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(bytearray(text.encode()))
        Location(self._system, temp_path).move_to(self)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def save_number(self, number: int) -> None:
        """Record a number as the name of an empty marker file in this folder."""
        (self / number).touch()

    def saved_number(self) -> int | None:
        """Return the highest number recorded in this folder, if any."""
        return max(map(int, self.find("{-,}[0-9]*")), default=None)


AnyPath = str | PathLike | Location


class ManagedFolder(Location):
    """A folder created by this run, and the only kind the run is allowed to delete.

    A unique suffix is appended to `name`. If `exact`, `name` is used as is and must not exist yet.
    """

    def __init__(self, parent: Location, name: str, exact: bool = False):
        self.name = name if exact else unique_name(name)
        super().__init__(parent._system, (parent / self.name)._path)
        if exact and self.exists():
            raise FileExistsError(str(self))

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._system.deleteOnExit(self._path)
