"""Files in a folder that all executors share, read and written from Python tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def folder_files(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI such as ``hdfs://`` or ``s3://``."""
    if folder.startswith("file:"):  # Spark writes file:/path, which is not a full URI
        folder = "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder.rstrip("/"))


def write_whole(files: fs.FileSystem, path: str, content: bytes) -> None:
    """Write or replace a small file; readers see the old content or the new one, never a part."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(draft) as out:
        out.write(content)
    files.move(draft, path)
