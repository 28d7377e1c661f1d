"""Opens files in shared storage from inside tasks."""

from __future__ import annotations

from pyarrow import fs

#: Hadoop's names for stores that Arrow knows under another one.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path within it."""
    scheme, mark, rest = uri.partition(":")
    if not mark or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
