"""Files that tasks read and write in a folder that all of them reach."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path``, and the path as that file system names it.

    Local paths and all addresses that Spark uses for the stores that pyarrow knows.
    """
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", path)))
