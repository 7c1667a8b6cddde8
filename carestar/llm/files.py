"""Read and write whole files of a shared file system inside tasks.

Every attempt of a task writes files of its own. Those of the attempt that counts are the ones
its output rows name, so a rerun after a lost executor neither repeats nor loses records.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def write_new_file(folder: str, suffix: str, data: bytes | bytearray | memoryview) -> str:
    """Write ``data`` to a new file in ``folder``, a path or URI, and return the file's path or URI."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        out.write(data)
    return name


def read_file(name: str) -> pa.Buffer:
    """The content of the file that ``name``, a path or URI, leads to."""
    system, path = fs.FileSystem.from_uri(name)
    with system.open_input_file(path) as file:
        return file.read_buffer()
