"""Bucketed state, the stored inverted index and searches over both, against fresh computations."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from papyra.streaming import cdc_sync
from papyra.streaming.buckets import BucketedTable
from tests.test_cdc import changes_df, env, file_row, msg


def state(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, deleted boolean, at long").select("id", "name", "deleted", F.struct("at").alias("_order"))


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_an_update_writes_only_the_buckets_it_changes(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", buckets=16)
    assert table.latest() is None and table.replace(table.news(state(spark, []))) == []
    table.replace(table.news(state(spark, [(i, "a", False, 1) for i in range(200)])))
    before, places = files(tmp_path / "data"), table.places()
    change = state(spark, [(7, "b", False, 2), (8, None, True, 2), (9, "late", False, 0)])
    touched = table.replace(table.news(change))
    assert 1 <= len(touched) <= 2
    now = files(tmp_path / "data")
    assert all(now[f] == t for f, t in before.items())
    assert {b for b, v in table.places().items() if places[b] != v} == set(touched)
    assert table.replace(table.news(change)) == [] and files(tmp_path / "data") == now
    rows = {r.id: (r.name, r.deleted) for r in BucketedTable(spark, str(tmp_path), "id").latest().collect()}
    assert rows == {i: ("a", False) for i in range(200)} | {7: ("b", False), 8: (None, True)}
    for at in range(3, 6):
        table.replace(table.news(state(spark, [(7, f"c{at}", False, at)])))
    kept = [f for f in files(tmp_path / "data") if f"bucket={touched[0]}/" in f or f"bucket={touched[-1]}/" in f]
    assert len({f.split("/v=")[1][:12] for f in kept}) <= 3  # old versions of the changed bucket are gone


def brute_force(docs, queries):
    """Ranked hits of each (query, keyword) over {id: (title, content)}."""
    words = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    fields = [{i: Counter(words(t[f])) for i, t in docs.items() if t[f] is not None} for f in (0, 1)]
    out = set()
    for query, keyword in queries:
        terms, scores = set(words(keyword)) - {"undefined"}, {}
        for i in docs:
            hits = [[f[i][t] for f in fields if i in f] for t in terms]
            if terms and all(map(any, hits)):
                scores[i] = 0
                for f in (f for f in fields if i in f):
                    mean = sum(c.total() for c in f.values()) / len(f)
                    for t in (t for t in terms if f[i][t]):
                        df = sum(c[t] > 0 for c in f.values())
                        scores[i] += math.log(1 + (len(f) - df + 0.5) / (df + 0.5)) * f[i][t] * 2.2 / (f[i][t] + 1.2 * (0.25 + 0.75 * f[i].total() / mean))
        ranked = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:10]
        out |= {(query, len(scores), r, i, round(scores[i], 5)) for r, i in enumerate(ranked, 1)} or {(query, 0, None, None, None)}
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_file_search_over_a_synced_index(spark, tmp_path, parts):
    # files, changes and searches made up for the test
    topic, rows, docs = "cdc.public.files", [], {}
    for step in range(60):
        i = step * 7 % 23
        if step % 6 == 5:
            rows.append(msg(topic, 0, step, step % 60, {"id": i}, env("d", before={"id": i})))
            docs.pop(i, None)
        else:
            row = file_row(i, None if i == 3 else f"Report {step % 4} budget") | {"content": None if step % 5 == 0 else f"budget plan {'plan ' * (step % 7)}{i}"}
            rows.append(msg(topic, 0, step, step % 60, {"id": i}, env("u", after=row)))
            docs[i] = (row["title"], row["content"] or "")
    searches = ["budget", "plan Report", "report undefined", "undefined", "missing", "PLAN plan", "2"]
    logs = spark.createDataFrame([(n, "full_search", '{"index": "files", "search_query": ["%s"]}' % q) for n, q in enumerate(searches)], "id long, action string, details string")
    sync = cdc_sync.SearchSync(spark, str(tmp_path), keywords=True)
    assert {(r.query_id, r.total_hits, r.rank) for r in cdc_sync.search_files(logs, sync).collect()} == {(n, 0, None) for n in range(7)}
    for n in range(parts):
        sync(changes_df(spark, rows[n * 60 // parts:(n + 1) * 60 // parts]), 0)
    got = {(r.query_id, r.total_hits, r.rank, r.file_id, r.score and round(r.score, 5)) for r in cdc_sync.search_files(logs, sync).collect()}
    assert got == brute_force(docs, enumerate(searches))
