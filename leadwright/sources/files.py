"""Small files on local or shared storage, read and written from any task."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    uri = folder
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


def exists(path: str) -> bool:
    """True when the file or folder exists (local path or filesystem URI)."""
    fs, root = _filesystem(path)
    return fs.get_file_info(root).type != pafs.FileType.NotFound


def read_lines(folder: str, prefix: str) -> list[bytes]:
    """The whole lines of all files in folder whose names begin with prefix.

    What follows the last line break of a file was cut off while it was written, and is left out.
    """
    fs, root = _filesystem(folder)
    found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    lines = []
    for info in found:
        if info.base_name.startswith(prefix):
            with fs.open_input_stream(info.path) as file:
                lines += file.read().split(b"\n")[:-1]
    return lines


@contextmanager
def line_log(folder: str, name: str) -> Iterator[Callable[[bytes], None]]:
    """A new file in folder, and a function that stores one more line of it before it returns.

    The storage must keep flushed bytes of open files, as local disks and HDFS do.
    """
    fs, root = _filesystem(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root.rstrip('/')}/{name}") as out:
        def add(line: bytes) -> None:
            out.write(line + b"\n")
            out.flush()

        yield add


def write_bytes(folder: str, relative: str, data: bytes) -> None:
    """Store bytes at folder/relative: all of them or, after a crash, no file of that name."""
    with new_file(folder, relative) as out:
        out.write(data)


@contextmanager
def new_file(folder: str, relative: str) -> Iterator[pa.NativeFile]:
    """A stream to folder/relative. The file gets its name once all is written.

    Until then its name begins with a dot, so that Spark doesn't read it as part of a table.
    """
    fs, root = _filesystem(folder)
    path = f"{root.rstrip('/')}/{relative}"
    parent, name = path.rsplit("/", 1)
    fs.create_dir(parent, recursive=True)
    part = f"{parent}/.{name}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(part) as out:
        yield out
    fs.move(part, path)


def remove_folder(folder: str) -> None:
    """Remove a folder that the calling run has made, if there is one."""
    fs, root = _filesystem(folder)
    if fs.get_file_info(root).type != pafs.FileType.NotFound:
        fs.delete_dir(root)
