"""Read and write files on shared storage directly from tasks, using PyArrow filesystems."""

import mmap
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from aerowake.sources.folders import resolve_arrow_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, file_path = resolve_arrow_path(path)
    return filesystem.open_input_stream(file_path, compression=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if multiple task attempts write to the same path."""
    filesystem, file_path = resolve_arrow_path(path)
    parent_dir = posixpath.dirname(file_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file. Remote files are first copied to an anonymous local temporary file."""
    filesystem, file_path = resolve_arrow_path(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        with pa.memory_map(file_path) as mapped_file:
            return mapped_file.read_buffer()
    with open_file(path) as remote_file, tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(remote_file, local_copy)
        local_copy.flush()
        return pa.py_buffer(mmap.mmap(local_copy.fileno(), 0, access=mmap.ACCESS_READ))
