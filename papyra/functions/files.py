"""File-name helpers for the ingestion job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papyra.functions.text import col_

# Extensions the landing job admits.
ADMITTED_TYPES = ("jpg", "png", "pdf", "mp4", "mp3", "docx", "txt", "json", "xml", "csv", "xlsx", "xls", "ndjson")
STRUCTURED = ("csv", "xlsx", "xls")
SEMI_STRUCTURED = ("json", "xml", "ndjson")


def split_name(c) -> tuple[Column, Column]:
    """(stem, extension) split at the last dot, a dot in first position not counting."""
    name = col_(c)
    has_ext = name.rlike(r"^.+\.[^.]*$")
    stem = F.when(has_ext, F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)).otherwise(name)
    ext = F.when(has_ext, F.regexp_extract(name, r"^.+\.([^.]*)$", 1)).otherwise(F.lit(""))
    return stem, ext


def object_class(file_type) -> Column:
    t = col_(file_type)
    return (F.when(t.isin(*STRUCTURED), "structured").when(t.isin(*SEMI_STRUCTURED), "semi-structured")
             .otherwise("unstructured"))


def file_title(original, stem) -> Column:
    """Text before the first dot of the original name, or of the stem when that is null."""
    return F.substring_index(F.coalesce(col_(original), col_(stem)), ".", 1)


def object_path(file_class, owner, stem) -> Column:
    return F.concat_ws("/", col_(file_class), col_(owner).cast("string"), col_(stem))
