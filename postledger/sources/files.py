"""File utilities for any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any, ClassVar
from uuid import uuid4

from pyspark.sql import SparkSession


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/{version:010}.json"


class HadoopFiles:
    """Wrapper around Hadoop's ``FileSystem`` for listings, marker files and renames."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if ``folder`` is missing."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        return sorted(
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, for other hosts and libraries."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def create_folder(self, path: str) -> str:
        """Create a directory, which must be new or empty, and return its qualified path."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        return self.qualified(path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not exist yet."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(staging_path), hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")

    def write_json(self, path: str, content: object) -> None:
        """Atomically create a small JSON file."""
        staging_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(content, default=str).encode()))
        finally:
            stream.close()
        self.publish(staging_path, path)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest_version(self, folder: str) -> Any:
        """Return the latest content written by ``add_version``, or ``None`` if there is none."""
        count = self._count_versions(folder)
        return self.read_json(_version_path(folder, count - 1)) if count else None

    def add_version(self, folder: str, content: object) -> None:
        """Write ``content`` as JSON under the next version number."""
        self.write_json(_version_path(folder, self._count_versions(folder)), content)

    def _count_versions(self, folder: str) -> int:
        """Count the contiguously numbered versions by exponential search, avoiding a listing."""

        def is_missing(version: int) -> bool:
            return not self.exists(_version_path(folder, version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory under ``parent`` and delete it if the block succeeds.

        The directory is kept on failure, because a later run may need its contents.
        """
        folder = f"{parent}/{uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        yield folder
        fs.delete(hadoop_path, True)


class FilePublisher(HadoopFiles):
    """Publishes and tracks files. Only files published by this process can be superseded."""

    _published: ClassVar[dict[str, str]] = {}

    def publish(self, staging_path: str, path: str) -> None:
        super().publish(staging_path, path)
        self._published[self.label(path)] = path

    @staticmethod
    def label(path: str) -> str:
        """Return a data file's parent directory and name, which Spark makes unique."""
        return "/".join(path.split("/")[-2:])

    def paths(self, labels: Collection[str]) -> list[str] | None:
        """Return the paths for ``labels``, or ``None`` if any was not published by this process."""
        all_published = self._published.keys() >= set(labels)
        return [self._published[label] for label in labels] if all_published else None

    @contextmanager
    def superseding(self, labels: Collection[str]) -> Iterator[None]:
        """Delete the given files, published by this process, if the block succeeds.

        On failure the files are kept permanently and are no longer tracked.
        """
        paths = [self._published.pop(label) for label in labels]
        yield
        for fs, hadoop_path in map(self._locate, paths):
            fs.delete(hadoop_path, False)
