"""Releases of silver and what differs between them."""

import pytest

from papyra.operators.compare import changed_rows


def test_changed_rows(spark):
    kind = "k string, a string, b int, key int"
    old = spark.createDataFrame([("same", "x", None, 1), ("gone", None, None, None), ("case", "x", 1, 1), ("null", "x", 1, 1), ("both", "x", 1, 1)], kind)
    new = spark.createDataFrame([("same", "x", None, 1), ("new", None, None, None), ("case", "X", 1, 1), ("null", "x", None, 1), ("both", None, 1, 2)], kind)
    got = {r.k: (r.change, r.changed_columns) for r in changed_rows(old, new, "k").collect()}
    assert got == {"gone": ("removed", []), "new": ("added", []), "case": ("changed", ["a"]), "null": ("changed", ["b"]), "both": ("changed", ["a", "key"])}
    assert changed_rows(old, old, "k").isEmpty()
