"""Task-side file I/O for formats that have no Spark writer.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits only
one attempt per task, so that listing excludes orphaned files from failed or speculative attempts.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def attempt_file_name(file_index: int, extension: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then file index."""
    context = TaskContext.get()
    return f"{context.partitionId():010d}-{file_index:06d}-{context.taskAttemptId()}.{extension}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, dir_path = _resolve_filesystem(folder)
    file_system.create_dir(dir_path)
    return file_system.open_output_stream(
        f"{dir_path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, dir_path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{dir_path}/{name}")
