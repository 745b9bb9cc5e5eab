"""Binary files on whatever storage a URI names, for code that runs on executors.

Every function takes a URI or a plain path. ``pyarrow.fs`` supplies the storage
(local and mounted disks, HDFS, S3, GCS), so the same job writes to all of them.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system holding ``uri`` and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, content: bytes) -> None:
    """Write a file under a temporary name and rename it, so that a repeated task replaces it whole."""
    store, path = storage(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(unfinished) as out:
        out.write(content)
    store.move(unfinished, path)


def read_file(uri: str) -> bytes:
    store, path = storage(uri)
    with store.open_input_stream(path) as file:
        return file.read()
