"""Joins, numbering and archives of the training-data operators on small tables with odd rows."""

import numpy as np

from papyra.llm import components, near_vectors, sharding, templates, warc


def test_components_of_chains_and_loops(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (7, 7), (None, 1)], "src long, dst long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 12))
    vectors = np.concatenate([centres[i % 6] + 0.12 * rng.standard_normal(12) for i in range(60)]).reshape(60, 12)
    vectors[10] = vectors[4]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(60)
    for _ in range(60):
        label = np.where(near, label, 99).min(1)
    assert got == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(60)} | {100 + i: (0, 100 + i) for i in range(6)}


def test_near_vectors_of_several_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAST_ROWS", 40)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.standard_normal((40, 64)), 6, axis=0) + 0.17 * rng.standard_normal((240, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert 0 < links.sum() < 240 * 5 and got == dict(enumerate(links.tolist()))


def test_vectors_are_sent_once_for_each_tile_whatever_their_length(spark):
    single = spark.range(20_000).selectExpr("id as first", "1L as copies", "array_repeat(float(id), 64) as embedding")
    assert near_vectors._tiled(single).count() == near_vectors.LEAST_TILES * 20_000


def test_shards_have_gapless_slots_and_grow_in_place(spark):
    from pyspark.sql import functions as F
    docs = spark.range(3000).withColumn("id", F.when(F.col("id") % 3 > 0, F.col("id"))).repartition(5)
    one, two = {s: 1.0 for s in range(4)}, {s: 1.0 for s in range(5)}
    rows = sharding.with_slots(docs.select("id", sharding.rendezvous_shard(F.col("id"), one).alias("shard"), sharding.rendezvous_shard(F.col("id"), two).alias("grown"))).collect()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert len(rows) == 3000 and all(r.grown in (r.shard, 4) for r in rows)


def test_archives_read_back(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "v", ""), (5, "w", "x" * 70_000)]
    index = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = {r.page_id: (r.record_type, r.refers_to, bytes(r.payload), r.payload_bytes) for r in warc.read_warc(index, str(tmp_path / "warc")).collect()}
    assert got == {1: ("revisit", 2, b"", 5), 2: ("response", None, "<p>é".encode(), 5), 3: ("revisit", 4, b"", 0), 4: ("response", None, b"", 0),
                   5: ("response", None, b"x" * 70_000, 70_000)}


def _texts(spark, bodies, tag):
    pages = [(i, f"https://a.example/{i}", f"<body><{tag}>{''.join(f'<p>{p}</p>' for p in body)}</{tag}></body>") for i, body in enumerate(bodies)]
    return {r.page_id: r.text.split("\n") for r in templates.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


def test_copies_of_a_page_are_no_template(spark):
    # pages made up for the test: nine copies of one article with a changed paragraph each, and three others
    copies = [[f"Paragraph {k} of the copied article." for k in range(8)] for _ in range(9)]
    for i, body in enumerate(copies):
        body[i % 8] = f"Paragraph changed in copy {i} alone."
    bodies = copies + [[f"Sentence {k} of article {i}, unlike others." for k in range(4)] for i in range(3)]
    assert _texts(spark, bodies, "div") == _texts(spark, bodies, "article") == dict(enumerate(bodies))


def test_lines_that_a_host_repeats_in_its_articles_are_left_out(spark):
    # pages made up for the test
    bodies = [[f"Sentence {k} of article {i}, unlike others." for k in range(4)] for i in range(5)]
    assert _texts(spark, [[b[0], "Share this with friends", *b[1:]] for b in bodies], "article") == dict(enumerate(bodies))
