"""File I/O inside tasks, for formats that Spark has no writer for.

Each task attempt writes to a unique file name and reports it in its output rows. Spark commits the
rows of only one attempt, so readers never pick up files from failed or duplicate attempts.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return file_system, root.rstrip("/") + path


def part_name() -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, renamed to ``name`` on success."""
    file_system, path = _resolve_filesystem(folder)
    staging_path = f"{path}/.{name}.draft"
    with file_system.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(staging_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")
