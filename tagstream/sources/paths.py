"""Path helpers for file sources."""

from __future__ import annotations

import re


def stream_path(path: str) -> str:
    """A path a file-stream source can list.

    File streams list directories or glob patterns, not single files.  A
    directory or pattern is returned unchanged; a path ending in a file name
    with an extension becomes a one-file glob by wrapping its last character
    in a character class, which matches exactly that file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    last = path.rstrip("/").rsplit("/", 1)[-1]
    if "." in last and not path.endswith("/"):
        return path[:-1] + "[" + re.escape(path[-1]) + "]"
    return path
