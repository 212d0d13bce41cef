"""Change-feed decoding and keyed state: worked cases, batch/stream equality, restarts."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from papyra.operators import cdc as C
from papyra.sources.tables import read_table
from papyra.streaming import cdc_sync as S

TS = "2025-01-01 00:00:{:02d}"


def msg(topic, part, off, sec, key, value):
    k = json.dumps(key).encode() if key is not None else None
    v = json.dumps(value).encode() if isinstance(value, dict) else value
    return (topic, part, off, TS.format(sec), k, v)


def env(op, before=None, after=None):
    return {"schema": {}, "payload": {"op": op, "before": before, "after": after}}


def changes_df(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts string, key binary, value binary")
    return df.select("topic", "partition", "offset", F.to_timestamp_ntz("ts").alias("timestamp"), "key", "value")


def file_row(i, title):
    return {"id": i, "title": title, "file_path": f"c/{i}", "file_type": "txt", "file_size": 1, "topic_id": 1,
            "owner_id": 1, "external_uid": 1, "life_circle_id": None, "content": None, "created_at": 0}


def worked_case(spark):
    t = C.FILES_TOPIC
    rows = [
        msg(t, 0, 0, 1, {"id": 1}, env("c", after=file_row(1, "a"))),
        msg(t, 0, 1, 2, {"id": 1}, env("u", after=file_row(1, "b"))),
        msg(t, 0, 2, 3, {"id": 1}, env("d", before=file_row(1, "b"))),
        msg(t, 0, 3, 4, {"id": 1}, None),
        msg(t, 1, 0, 5, {"id": 2}, env("d", before={"id": 2})),
        msg(t, 1, 1, 6, {"id": 2}, env("c", after=file_row(2, "z"))),
        msg(t, 1, 2, 7, {"id": 3}, b"not-json"),  # made-up invalid message for the test
    ]
    return changes_df(spark, rows)


def test_worked_case_batch(spark):
    raw = worked_case(spark)
    docs = C.file_documents(C.file_state(C.decode(raw)))
    assert [r.id for r in docs.collect()] == [2]
    assert [r.reason for r in C.quarantine(raw).collect()] == ["not_json_object"]
    kinds = sorted((r.offset, r.partition, r.kind) for r in C.decode_changes(raw).collect())
    assert len(kinds) == 5


@pytest.mark.parametrize("files", [1, 3, 7])
def test_worked_case_any_split(spark, files):
    raw = worked_case(spark)
    work = tempfile.mkdtemp(prefix="papyra-test-")
    S.land_as_files(raw, f"{work}/landed", files=files)
    q, sink = S.start_search_sync(spark, S.change_stream(spark, f"{work}/landed", max_per_trigger=1),
                                  f"{work}/state", f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    assert sorted(r.doc_id for r in sink.documents().collect()) == ["2"]


def test_stream_matches_batch_and_survives_restart(spark, sf001):
    raw = read_table(spark, sf001, "changes")
    batch_docs = {(r.id, r.title, r.content) for r in C.cdc_file_index_job(spark, sf001).collect()}
    batch_queries = {r.id for r in C.cdc_query_index_job(spark, sf001).collect()}
    work = tempfile.mkdtemp(prefix="papyra-test-")
    ordered = raw.orderBy("timestamp", "partition", "offset")
    first, second = ordered.randomSplit([0.5, 0.5], seed=3)
    S.land_as_files(first, f"{work}/landed/a", files=2)
    stream = S.change_stream(spark, f"{work}/landed/*", max_per_trigger=1)
    q, _ = S.start_search_sync(spark, stream, f"{work}/state", f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    S.land_as_files(second, f"{work}/landed/b", files=3)
    stream = S.change_stream(spark, f"{work}/landed/*", max_per_trigger=1)
    q, sink = S.start_search_sync(spark, stream, f"{work}/state", f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    got = {(r.id, r.title, r.content) for r in sink.file_documents().collect()}
    assert got == batch_docs
    queries = {r.doc_id for r in sink.documents().where("index_name = 'queries'").collect()}
    assert queries == batch_queries


def test_file_index_matches_sequential_apply(spark, sf001):
    rows = read_table(spark, sf001, "changes").where(F.col("topic") == C.FILES_TOPIC).collect()
    rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    docs = {}
    for r in rows:
        if r.value is None:
            continue
        try:
            v = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        p = v.get("payload") if isinstance(v, dict) else None
        if not isinstance(p, dict):
            continue
        if p.get("op") == "d":
            b = p.get("before")
            if isinstance(b, dict) and b.get("id") is not None:
                docs.pop(b["id"], None)
        elif isinstance(p.get("after"), dict) and p["after"].get("id") is not None:
            a = dict(p["after"])
            a["content"] = a.get("content") or ""
            docs[a["id"]] = a
    got = {r.id: r for r in C.cdc_file_index_job(spark, sf001).collect()}
    assert got.keys() == docs.keys()
    for i, d in docs.items():
        assert got[i].title == d.get("title") and got[i].content == d["content"]
        assert got[i].file_size == d.get("file_size")
        if got[i].vector_title is not None:
            assert abs(sum(x * x for x in got[i].vector_title) - 1) < 1e-5


def test_lost_checkpoint_keeps_stored_companies(spark, tmp_path):
    from papyra.streaming.cdc_sync import CompanyMirror
    # change messages made up for the test
    def message(offset, company):
        value = '{"payload": {"op": "c", "after": {"company_id": "%s", "name": "n%s", "capital": 1, "phone": null}}}' % (company, company)
        return ("cdc.public.companies", 0, offset, None, b'{"company_id": "%s"}' % company.encode(), value.encode())
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary"
    batches = [spark.createDataFrame([message(i, str(i))], schema) for i in range(4)]
    for number, batch in enumerate(batches[:3]):
        CompanyMirror(spark, str(tmp_path))(batch, number)
    again = CompanyMirror(spark, str(tmp_path))
    for number, batch in enumerate([batches[0], batches[3]]):
        again(batch, number)
    assert {r.company_id for r in again.rows().collect()} == {"0", "1", "2", "3"}


def test_undecodable_changes_are_stored(spark, odd, tmp_path):
    from papyra.operators import cdc
    from papyra.sources.tables import Tables
    raw = Tables(spark, odd).changes
    valid = cdc.split_changes(raw, str(tmp_path / "bad")).count()
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert bad.where("reason is null").isEmpty()
    assert valid + bad.count() == raw.where("value is not null").count()
