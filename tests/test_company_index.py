"""The company index after field-wise changes, against changes applied one by one."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from papyra.operators.cdc import COMPANIES_TOPIC
from papyra.plans.company_index import company_documents, refresh_company_index
from papyra.sources.tables import Tables
from papyra.streaming.cdc_sync import CHANGES_SCHEMA

NAMES = ["name", "category_all", "capital", "phone"]


def apply(companies, messages):
    """``companies`` (id -> fields) after each message in turn."""
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        if m["topic"] != COMPANIES_TOPIC or m["value"] is None:
            continue
        try:
            payload = json.loads(bytes(m["value"]).decode())["payload"]
            if payload["op"] == "d":
                companies.pop((payload.get("before") or json.loads(bytes(m["key"]).decode()))["company_id"], None)
            else:
                after = payload["after"]
                companies.setdefault(after["company_id"], dict.fromkeys(NAMES)).update({k: after[k] for k in NAMES if k in after})
        except (ValueError, KeyError, TypeError):
            continue
    return companies


def fields(rows):
    return {r.company_id: {c: r[c] for c in NAMES} for r in rows}


def test_fields_change_one_by_one(spark, tmp_path):
    # companies and changes made up for the test
    rng = random.Random(9)
    start = [(f"c{i}", f"Company {i}", "trade", i, None) for i in range(30)]
    messages = []
    for i in range(300):
        key = {"company_id": f"c{rng.randrange(45)}"}
        image = key | {n: v for n, v in (("name", f"N{i}"), ("category_all", None), ("capital", i), ("phone", rng.choice([None, "1"]))) if rng.random() < 0.4}
        payload = {"op": "d", "before": rng.choice([None, key]), "after": None} if rng.random() < 0.3 else {"op": "u", "before": None, "after": image}
        messages.append((COMPANIES_TOPIC, i % 3, i, dt.datetime(2024, 1, 1, 0, 0, i // 9), json.dumps(key).encode(), json.dumps({"payload": payload}).encode()))
    messages.append((COMPANIES_TOPIC, 0, 999, dt.datetime(2024, 2, 1), json.dumps({"company_id": "c1"}).encode(), None))
    companies = spark.createDataFrame(start, "company_id string, name string, category_all string, capital long, phone string")
    changes = spark.createDataFrame(messages, CHANGES_SCHEMA)
    want = apply(fields(companies.collect()), [r.asDict() for r in changes.collect()])
    first = refresh_company_index(companies, changes, str(tmp_path))
    assert fields(first.collect()) == want
    assert fields(refresh_company_index(first, changes, str(tmp_path)).collect()) == want  # replaying changes nothing


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_index_of_the_directory(spark, folder, request, tmp_path):
    t = Tables(spark, request.getfixturevalue(folder))
    rows = refresh_company_index(t.companies, t.changes, str(tmp_path)).collect()
    assert fields(rows) == apply(fields(t.companies.collect()), [r.asDict() for r in t.changes.collect()]) and len(rows) == len({r.company_id for r in rows})
    vectors = np.array([r.vector for r in rows if r.vector], dtype=float)
    label = np.array([r.cluster for r in rows if r.vector])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5) and set(label) == set(range(min(20, len(np.unique(vectors, axis=0)))))
    centres = np.array([vectors[label == c].mean(0) for c in range(label.max() + 1)])
    distance = np.linalg.norm(vectors[:, None] - centres, axis=2)
    assert (distance[np.arange(len(label)), label] <= distance.min(1) + 1e-6).all()


def test_companies_without_text_have_no_cluster(spark):
    blank = spark.createDataFrame([("a", None, " "), ("b", "", None)], "company_id string, name string, category_all string")
    assert [(r.vector, r.cluster) for r in company_documents(blank).collect()] == [(None, None)] * 2
