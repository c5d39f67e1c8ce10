"""File systems for code that opens files itself, in the driver or in tasks."""

from __future__ import annotations

# Spark names object stores by their Hadoop scheme; pyarrow knows the plain one.
HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gcs", "wasbs": "abfs", "abfss": "abfs"}


def arrow_uri(uri: str) -> str:
    """The URI under which pyarrow opens what Spark calls ``uri``."""
    scheme, mark, rest = uri.partition("://")
    if not mark:
        scheme, mark, rest = uri.partition(":")
        return f"file://{rest}" if mark and scheme == "file" else uri
    return f"{HADOOP_SCHEMES.get(scheme, scheme)}://{rest}"


def filesystem(uri: str):
    """pyarrow's file system for ``uri`` and the path in it, which may hold any characters."""
    from pyarrow import fs

    scheme, mark, rest = arrow_uri(uri).partition("://")
    if not mark or scheme == "file":
        return fs.LocalFileSystem(), rest if mark else uri
    host, _, path = rest.partition("/")
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}")
    return store, f"{root.rstrip('/')}/{path}"
