"""Files on shared storage, opened from inside tasks."""

from __future__ import annotations


def open_store(uri: str):
    """The file system of a URI and the path in it; a plain path is a local or mounted folder."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
