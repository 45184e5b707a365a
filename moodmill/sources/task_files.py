"""Executor-side file I/O for formats that Spark has no writer for.

Paths must be fully qualified (see :func:`moodmill.sources.files.qualify_path`) and on a file system that all
executors share and PyArrow can open: a mounted directory, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and move the file to ``path`` on success.

    A retried task writes to the same paths, so it overwrites its earlier output instead of duplicating it.
    """
    filesystem, resolved_path = _resolve_filesystem(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
