"""File access from inside Spark tasks, on any file system that PyArrow supports."""

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Spark path to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
