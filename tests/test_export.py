"""Objects written to a store and read back, on files made up for the test."""

import hashlib
import os

import pytest

from papyra.plans.export import export_texts
from papyra.sources.layers import read_layer
from papyra.sources.objects import ObjectStore

KEYS = ["a/b.txt", "A/b.txt", "a/b", "../up", "", "/", "né ?#%\n", "x" * 5000, "a/b.txt/c"]


def test_any_key_survives(tmp_path):
    store = ObjectStore(f"file://{tmp_path}/s")
    for i, key in enumerate(KEYS):
        assert store.write(key, [b"old"]) and store.write(key, [str(i).encode(), b"\r\n"]) == (len(str(i)) + 2, hashlib.sha256(f"{i}\r\n".encode()).hexdigest())
    assert [b"".join(store.read(k)) for k in KEYS] == [f"{i}\r\n".encode() for i in range(len(KEYS))]
    assert sum(len(f) for _, _, f in os.walk(tmp_path)) == len(KEYS)


def test_a_failed_write_leaves_the_old_object(tmp_path):
    store = ObjectStore(str(tmp_path))
    store.write("k", [b"whole"])

    def broken():
        yield b"half"
        raise OSError("lost")

    for key in ("k", "new"):
        with pytest.raises(OSError):
            store.write(key, broken())
    assert b"".join(store.read("k")) == b"whole" and sum(len(f) for _, _, f in os.walk(tmp_path)) == 1


def test_export_keeps_the_newest_text_of_each_key(spark, tmp_path):
    rows = [(1, "p/a", "txt", "old", "2025-01-01"), (2, "p/a", "txt", "néw\r\n ", "2025-01-02"), (3, "p/a", "txt", "undated", None), (4, "p/A", "txt", "", None),
            (5, "p/A", "txt", "later id", None), (6, "p/c", "txt", None, "2025-01-01"), (7, "p/d", "csv", "", "2025-01-01")]
    files = spark.createDataFrame(rows, "id long, file_path string, file_type string, content string, day string").selectExpr("*", "cast(day as timestamp_ntz) created_at")
    wanted = {("p/a.txt", 2, "néw\r\n "), ("p/A.txt", 5, "later id"), ("p/d.csv", 7, "")}
    for _ in range(2):
        got = export_texts(files, f"{tmp_path}/store", f"{tmp_path}/report").collect()
        assert {tuple(r) for r in got} == {(k, i, len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for k, i, t in wanted}
    store = ObjectStore(f"{tmp_path}/store")
    assert {(k, b"".join(store.read(k)).decode()) for k, _, _ in wanted} == {(k, t) for k, _, t in wanted}


def test_texts_that_cannot_be_stored_are_reported(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    files = spark.createDataFrame([(1, "a", "txt", "x", None)], "id long, file_path string, file_type string, content string, created_at timestamp_ntz")
    assert export_texts(files, f"{tmp_path}/file", f"{tmp_path}/report").collect() == []
    assert read_layer(spark, f"{tmp_path}/report").first()["error"]
