"""Influence, cluster keywords and the harvest audit against plain Python calculations."""

import math
import re
import xml.etree.ElementTree as ET
from datetime import datetime

import numpy as np
import pytest
from papyra.plans.audit import quarantine_records
from papyra.sources.tables import Tables


def _dated(text, pattern):
    try:
        return bool(datetime.strptime(text or "", pattern))
    except ValueError:
        return False


def _issues(pages):
    """Issues by an XML parser, record by record in the order of arrival."""
    seen = set()
    for page in sorted((p for p in pages if p["source"] == "oai"), key=lambda p: (p["fetched_at"], p["page_id"])):
        root = ET.fromstring(page["body"].encode())
        for e in root.iter():
            e.tag = e.tag.rsplit("}", 1)[-1]
        for position, record in enumerate(root.iter("record"), 1):
            eprint = record.find(".//eprint")
            if eprint is None:
                yield page["page_id"], position, "no_metadata", None
                continue
            key = eprint.findtext("id")
            for name in ("id", "title", "abstract"):
                if not (eprint.findtext(name) or "").strip():
                    yield page["page_id"], position, f"missing_{name}", key
            days = [record.findtext("header/datestamp"), eprint.findtext("created")]
            times = [v.findtext("date") for v in eprint.iter("version")]
            if not all(_dated(d, "%Y-%m-%d") for d in days) or not all(_dated(t, "%a, %d %b %Y %H:%M:%S GMT") for t in times):
                yield page["page_id"], position, "bad_date", key
            if key in seen:
                yield page["page_id"], position, "repeated", key
            if key is not None:
                seen.add(key)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_harvest_audit(spark, folder, request, tmp_path):
    pages = Tables(spark, request.getfixturevalue(folder)).harvest_pages
    got = [tuple(r) for r in quarantine_records(pages, str(tmp_path / "flawed")).collect()]
    assert sorted(got, key=str) == sorted(_issues(pages.collect()), key=str)
    stored = spark.read.parquet(str(tmp_path / "flawed"))
    assert stored.count() == len({r[:2] for r in got})
    assert stored.where(~stored["record"].startswith("<record")).count() == 0
