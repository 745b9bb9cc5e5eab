"""Column expressions over file paths.

Paths are plain strings such as ``file:/data/x/batch_00/10_left.jpeg``. All
functions are native Spark expressions, so they stay inside whole-stage code
generation and push through the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_key(path: Column) -> Column:
    """Join key of a file: base name up to, not including, the first '.'.

    ``d/a.b.jpeg`` gives ``a``; a name without a dot is itself.
    """
    return F.substring_index(base_name(path), ".", 1)


def file_stem(path: Column) -> Column:
    """Base name up to, not including, the last '.'; names processed copies.

    ``d/a.b.jpeg`` gives ``a.b``; a name without a dot is itself.
    """
    return F.regexp_replace(base_name(path), r"\.[^.]*$", "")


def plain_path(uri: Column) -> Column:
    """A file's URI as the plain path that listings use: ``file:///x/a%20b`` gives ``file:/x/a b``."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, "^file:///", "file:/")


def parent_folder(path: Column) -> Column:
    """Path up to, not including, its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def folder_prefix(path: Column) -> Column:
    """Path up to and including its last '/'."""
    return F.regexp_extract(path, r"^(.*/)[^/]*$", 1)


def class_folder(path: Column) -> Column:
    """Last two folder names joined by '/': ``.../set_b/train/tr3/x`` gives ``train/tr3``."""
    return F.regexp_extract(path, r"([^/]+/[^/]+)/[^/]*$", 1)


def collection_of(path: Column) -> Column:
    """Path up to the '/' before the last two folder names (the class-folder root)."""
    return F.regexp_extract(path, r"^(.*)/[^/]+/[^/]+/[^/]*$", 1)
