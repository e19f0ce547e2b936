"""Files that tasks write to, and read from, a folder that all executors share."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def _locate(location: str) -> tuple[FileSystem, str]:
    # Hadoop paths include a URI scheme but are not percent-encoded.
    return FileSystem.from_uri(quote(location, safe="/:@"))


@contextmanager
def published(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``location`` on success.

    A failed task leaves at most a hidden temporary file. Callers write the same bytes on every
    attempt, so it does not matter which attempt commits last.
    """
    fs, path = _locate(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(location)
    return fs.open_input_file(path)


def open_stream(location: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    fs, path = _locate(location)
    return fs.open_input_stream(path)
