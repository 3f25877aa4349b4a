"""File system operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import os
from contextlib import closing
from itertools import permutations
from uuid import uuid4

from pyspark.sql import SparkSession

# The null placeholder in Hive-style partition paths, and the characters they escape as %XX.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS = frozenset("\"#%'*/:=?[\\]^{\x7f") | {
    chr(code) for code in range(1, 32)
}

_STAGING_PREFIXES = ("_temporary", ".spark-staging-")


def partition_name(column: str, value: object) -> str:
    """Return the escaped ``column=value`` folder name that Spark uses for a partition."""
    text = _NULL_PARTITION_VALUE if value in (None, "") else str(value)
    return f"{column}=" + "".join(
        f"%{ord(c):02X}" if c in _ESCAPED_CHARS else c for c in text
    )


def join_path(parent: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([parent.rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with its scheme, and without ``.`` or ``..``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def check_paths_disjoint(spark: SparkSession, *paths: str) -> None:
    """Reject identical or nested paths, which could let a job overwrite its own input.

    URIs, relative paths, ``..`` and local symlinks are resolved before comparison.
    """
    for inner, outer in permutations([_resolve_path(spark, path) for path in paths], 2):
        if f"{inner}/".startswith(f"{outer.rstrip('/')}/"):
            raise ValueError(
                f"each store needs a folder of its own, but {inner} lies in {outer}"
            )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entries, excluding hidden and metadata files. A missing folder has none."""
    return [
        name for name in _list_entries(spark, path) if not name.startswith(("_", "."))
    ]


def list_unfinished_writes(spark: SparkSession, path: str) -> list[str]:
    """List the staging folders left under ``path`` by interrupted Spark writes."""
    names = _list_entries(spark, path)
    return [
        join_path(path, name) for name in names if name.startswith(_STAGING_PREFIXES)
    ]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file as text, or return None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small marker file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting any existing content."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths the library deletes directly."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = join_path(parent, f"{label}-{uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder now."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _list_entries(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def _resolve_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return os.path.realpath(uri.getPath())
    # Drop the port so that URIs with explicit and default ports compare equal.
    return f"{uri.getScheme()}://{uri.getHost() or uri.getAuthority() or ''}{uri.getPath()}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
