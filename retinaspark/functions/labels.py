"""Column expressions for manifest lines: trimming, lenient grade parsing and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Grades run from 0 (none) to 4 (worst).
MIN_LEVEL, MAX_LEVEL = 0, 4
NUM_CLASSES = MAX_LEVEL - MIN_LEVEL + 1


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_level(level: Column) -> Column:
    """Grade as typed -> int, leniently.

    A whole decimal integer with optional sign and leading zeros, after
    trimming (' 2 ' is 2, '01' is 1, '-1' is -1). Anything else ('2.0', 'x',
    '', null, or a number too large for an int) gives null. No range check.
    """
    t = trim_space(level)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def line_key(file_name: Column) -> Column:
    """Join key of a manifest line: trimmed file name up to its first '.'."""
    return F.substring_index(trim_space(file_name), ".", 1)


def is_valid_line(file_name: Column, label: Column) -> Column:
    """A usable line: a file name and a grade within 0-4. Never null, so its negation selects the rest."""
    return file_name.isNotNull() & F.coalesce(label.between(MIN_LEVEL, MAX_LEVEL), F.lit(False))


def is_header_line(file_name: Column, level: Column, any_case: bool = True) -> Column:
    """A repeated CSV header line (``image,level``), in any case unless told otherwise."""
    name, grade = trim_space(file_name), trim_space(level)
    if any_case:
        name, grade = F.lower(name), F.lower(grade)
    return (name == "image") & (grade == "level")
