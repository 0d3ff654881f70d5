"""Path and file-name columns.

The extension rule is the usual split-extension one: the extension runs from
the last '.' of the base name to its end, but only when some character other
than '.' comes before that dot, so leading dots ('.hidden', '..a') never start
an extension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything after the last '.', provided a non-dot character precedes it.
_EXT_PATTERN = r"(?s)^\.*[^.].*(\.[^.]*)$"
# The base name without that extension.
_STEM_PATTERN = r"(?s)^(\.*[^.].*)\.[^.]*$"


def base_name(path: Column) -> Column:
    """Text after the last '/' (the whole string when there is none)."""
    return F.substring_index(path, "/", -1)


def extension(name: Column) -> Column:
    """Extension of a base name, '' when it has none."""
    return F.regexp_extract(name, _EXT_PATTERN, 1)


def stem(name: Column) -> Column:
    """Base name without its extension."""
    return F.regexp_replace(name, _STEM_PATTERN, "$1")


def parent_name(path: Column) -> Column:
    """Name of the folder just above the file, '' when the path has no '/'."""
    return F.regexp_extract(path, r"(?s)([^/]*)/[^/]*$", 1)


def top_folder(path: Column) -> Column:
    """Text before the first '/', '' when the path has none."""
    return F.when(F.instr(path, "/") > 0, F.substring_index(path, "/", 1)).otherwise(
        F.lit("")
    )


def is_mp3(path: Column) -> Column:
    """Case-sensitive '.mp3' suffix, as the stage scans match files."""
    return path.endswith(".mp3")


def chunk_file_name(seg_no: Column, start: Column, end: Column) -> Column:
    """Chunk file name: ordinal with at least three digits, start and end."""
    return F.format_string("%03d-%d-%d.mp3", seg_no, start, end)
