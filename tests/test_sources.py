import datetime as dt
import os
import tempfile

from papyra.sources.landing import scan_files

# Made-up file names for the test: spaces, plus and percent signs, CJK, several dots, no
# extension, an empty file and a nested folder.
NAMES = ["a b.PDF", "x+y.jpg", "p%20q.csv", "报告.docx", "Q3.Report.0000123.csv", "noext", "empty.txt"]


def _landing():
    folder = tempfile.mkdtemp(prefix="papyra-land-")
    for i, name in enumerate(NAMES):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x" * (0 if name == "empty.txt" else i + 1))
    os.makedirs(os.path.join(folder, "sub", "deeper"))
    with open(os.path.join(folder, "sub", "deeper", "inner.png"), "wb") as f:
        f.write(b"12345")
    return folder


def _expected(folder, recursive):
    out = {}
    for dirpath, dirs, files in os.walk(folder):
        if not recursive and dirpath != folder:
            continue
        for name in files:
            st = os.stat(os.path.join(dirpath, name))
            mtime = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=st.st_mtime_ns // 1000)
            out[name] = (mtime, st.st_size)
    return out


def test_listing_matches_the_file_system(spark):
    folder = _landing()
    for recursive in (False, True):
        got = {r.filename: (r.mtime, r.size) for r in scan_files(spark, folder, recursive).collect()}
        assert got == _expected(folder, recursive)
    assert "empty.txt" in got and got["empty.txt"][1] == 0
    assert "inner.png" in got


def test_file_uri_paths(spark):
    folder = _landing()
    rows = scan_files(spark, "file://" + folder).collect()
    assert {r.filename for r in rows} == set(NAMES)
    assert all(r.path.startswith("file://") for r in rows)


def test_listing_times_are_exact_and_zone_free(spark):
    folder = tempfile.mkdtemp(prefix="papyra-land-")
    for i in range(300):
        with open(os.path.join(folder, f"f{i}.txt"), "w") as f:
            f.write("x" * i)
    want = _expected(folder, False)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            listing = scan_files(spark, folder)
            assert str(listing.schema["mtime"].dataType) == "TimestampNTZType()"
            assert {r.filename: (r.mtime, r.size) for r in listing.collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
