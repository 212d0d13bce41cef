"""JSON helpers over Spark's VARIANT type: invalid text parses to null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papyra.functions.text import col_


def parse(c) -> Column:
    """Parse JSON text into a VARIANT; null for null or invalid text."""
    return F.try_parse_json(col_(c))


def get_str(v: Column, path: str) -> Column:
    """A field as text: strings as themselves, arrays and objects as compact JSON."""
    return F.try_variant_get(v, path, "string")


def get_long(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def get_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def type_of(v: Column, path: str) -> Column:
    """Type name of a field (``STRING``, ``ARRAY<...>``, ``OBJECT<...>``, ``BIGINT``...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_string(v: Column, path: str) -> Column:
    return type_of(v, path) == F.lit("STRING")


def is_array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>").isNotNull()


def first_or_whole(v: Column, path: str) -> Column:
    """First element of an array, or the whole value when it is a string; else null."""
    return (F.when(is_array(v, path), get_str(v, f"{path}[0]"))
            .when(is_string(v, path), get_str(v, path)))
