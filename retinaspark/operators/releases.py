"""Replacing a model in use without ever leaving readers with half of one.

Every version is saved in a folder of its own. Only then is it put in use, by one
empty file that bears its name; readers take the newest such file. A save that
breaks off leaves no such file, so the earlier version stays in use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs

from ..sources.filesystem import storage, write_file


def releases(root: str) -> list[str]:
    """Names of all versions under ``root`` that were ever put in use, the oldest first."""
    store, path = storage(f"{root}/released")
    return sorted(f.base_name for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True))
                  if not f.base_name.endswith(".tmp"))


def release(root: str, name: str, save: Callable[[str], None]) -> str:
    """Have ``save`` write a new version to the folder it is given, then put it in use; returns the folder.

    The version's own name is its number, counted up from 1, and ``name``. ``save`` must
    replace what an earlier attempt at the same version left behind.
    """
    before = releases(root)
    version = f"{int(before[-1].partition('-')[0]) + 1 if before else 1:08d}-{name}"
    save(f"{root}/versions/{version}")
    write_file(f"{root}/released/{version}", b"")
    return f"{root}/versions/{version}"


def in_use(root: str) -> str | None:
    """Folder of the version in use; None before the first release."""
    released = releases(root)
    return f"{root}/versions/{released[-1]}" if released else None
