"""Binary files written and read by tasks, wherever the shared folder is."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI.  ``file:/x`` is read as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def new_file(folder: str, suffix: str):
    """A new file for one task attempt: (its path, an output stream).

    Names are unique, so a repeated attempt never touches the files of another
    one; readers only open files that a finished task has reported.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, at = _open(path)
    system.create_dir(at.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(at, compression=None)


def open_file(path: str):
    """A file for random access."""
    system, at = _open(path)
    return system.open_input_file(at)
