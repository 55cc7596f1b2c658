"""List, read and write capture files on local disk, HDFS and object stores.

Python tasks cannot access the Hadoop FileSystem API, so this module uses ``pyarrow.fs``. S3 options
come from the Spark session config, and HDFS options from the Hadoop configuration files.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from os import PathLike
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

Paths = str | PathLike | list[str] | tuple[str, ...]

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Maps Arrow S3 options to Spark config keys.
_S3_SETTINGS = {
    "endpoint_override": "spark.hadoop.fs.s3a.endpoint",
    "region": "spark.hadoop.fs.s3a.endpoint.region",
    "access_key": "spark.hadoop.fs.s3a.access.key",
    "secret_key": "spark.hadoop.fs.s3a.secret.key",
    "session_token": "spark.hadoop.fs.s3a.session.token",
}

HIDDEN_FILE_PREFIXES = (".", "_")

# Failed tasks may leave temporary files behind. They are never input, so listings exclude them.
_TEMP_FILE_PREFIX = ".namesift-draft-"

_URI = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?=/)(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)
_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*\})")
_BRACES = re.compile(r"\{([^{}]*)\}")
_WILDCARD = re.compile(r"[*?\[]")

# Cached because connecting to an object store takes longer than reading a small capture from it.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StoredFile(NamedTuple):
    """A file's full path and stored size in bytes."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def hidden(self) -> bool:
        """Whether the name starts with a dot or underscore, as marker and temporary files do."""
        return self.name.startswith(HIDDEN_FILE_PREFIXES)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for ``path`` and the path within that filesystem."""
    scheme, host, uri_path = _URI.fullmatch(path).groups()
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme or 'file')}://{host or ''}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = _connect(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + uri_path


def get_setting(key: str) -> str | None:
    """Return a session config value, from either an executor task or the driver."""
    if task_context := TaskContext.get():
        return task_context.getLocalProperty(key)
    spark = SparkSession.getActiveSession()
    return spark and spark.conf.get(key, None)


def make_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def split_paths(paths: Paths) -> list[str]:
    """Normalize a sequence or comma-separated string of paths and glob patterns to a list."""
    if isinstance(paths, list | tuple):
        return list(map(str, paths))
    return _COMMA_OUTSIDE_BRACES.split(str(paths))


def glob_files(patterns: Iterable[str]) -> list[StoredFile]:
    """List matching files, including hidden and empty ones, without needing a Spark session."""
    files = set()
    for pattern in patterns:
        matches = list(_expand_glob(pattern))
        if not matches:
            raise FileNotFoundError(f"no file or folder matches {pattern}")
        for path, info in matches:
            if info.is_file:
                files.add(StoredFile(path, info.size))
            else:
                files.update(
                    StoredFile(posixpath.join(path, entry.base_name), entry.size)
                    for entry in _list_children(path)
                    if entry.is_file
                    and not entry.base_name.startswith(_TEMP_FILE_PREFIX)
                )
    return sorted(files)


def open_raw(path: str) -> pa.NativeFile:
    """Open a file for binary reading without decompression."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_whole(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    This prevents failed or retried tasks from exposing partial files to readers.
    """
    filesystem, fs_path = resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), _TEMP_FILE_PREFIX + uuid.uuid4().hex
    )
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _connect(base_uri: str) -> tuple[fs.FileSystem, str]:
    try:
        if base_uri.startswith("s3:"):
            options = {
                name: value
                for name, key in _S3_SETTINGS.items()
                if (value := get_setting(key))
            }
            if options:
                return fs.S3FileSystem(**options), base_uri.removeprefix("s3://")
        return fs.FileSystem.from_uri(base_uri)
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"cannot open {base_uri}: captures are read through PyArrow, which supports file, s3, "
            f"gs, abfs and, given libhdfs, hdfs ({error})"
        ) from error


def _get_file_info(path: str) -> fs.FileInfo:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def _list_children(directory: str) -> list[fs.FileInfo]:
    if _get_file_info(directory).type != fs.FileType.Directory:
        return []
    filesystem, fs_path = resolve_filesystem(directory)
    return filesystem.get_file_info(fs.FileSelector(fs_path))


def _expand_glob(pattern: str) -> Iterator[tuple[str, fs.FileInfo]]:
    info = _get_file_info(pattern)
    if info.type != fs.FileType.NotFound:
        yield pattern, info
    elif braces := _BRACES.search(pattern):
        for choice in braces[1].split(","):
            yield from _expand_glob(
                pattern[: braces.start()] + choice + pattern[braces.end() :]
            )
    elif _WILDCARD.search(pattern):
        parent, _, name = pattern.rstrip("/").rpartition("/")
        for directory, _ in _expand_glob(parent + "/"):
            for entry in _list_children(directory):
                is_hidden_dir = not entry.is_file and entry.base_name.startswith(
                    HIDDEN_FILE_PREFIXES
                )
                if (
                    fnmatchcase(entry.base_name, name.replace("[^", "[!"))
                    and not is_hidden_dir
                ):
                    yield posixpath.join(directory, entry.base_name), entry
