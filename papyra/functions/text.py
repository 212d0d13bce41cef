"""Text column functions (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "(unknown)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and other spaces stay."""
    return F.trim(col_(c))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space (like Python's ``str.strip``)."""
    return F.regexp_replace(col_(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def collapse_whitespace(c) -> Column:
    """Each run of Unicode white space (NBSP, U+3000, tabs, newlines) becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(col_(c), r"[\s\p{Z}]+", " "))


def normalize_name(c, collapse: bool = True) -> Column:
    """Author name cleaning: the graph collapses white space; silver only turns line feeds into spaces."""
    if collapse:
        return collapse_whitespace(c)
    return F.regexp_replace(col_(c), "\n", " ")


def primary_category(c) -> Column:
    """First white-space separated code of a category list; ``(unknown)`` when null or blank."""
    first = F.regexp_extract(col_(c), r"^[\s\p{Z}]*([^\s\p{Z}]+)", 1)
    return F.coalesce(F.nullif(first, F.lit("")), F.lit(UNKNOWN_CATEGORY))


def split_codes(c) -> Column:
    """Split at runs of white space, ignoring empty pieces."""
    return F.filter(F.split(col_(c), r"[\s\p{Z}]+"), lambda x: x != F.lit(""))


def version_number(c) -> Column:
    """Integer after the ``V`` of a version label (``V12`` -> 12); null when absent."""
    digits = F.regexp_extract(F.upper(col_(c)), r"V(\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def row_key(*cols) -> Column:
    """Hex SHA-256 of the values joined by ``_``, nulls as empty strings."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws("_", *parts), 256)
