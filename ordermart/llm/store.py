"""Files in the shared store, opened inside tasks."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(path).path) if scheme else path
    if scheme in ("s3a", "s3n"):
        path = "s3" + path[3:]
    return fs.FileSystem.from_uri(path)
