"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors are rotated and cut into low-dimensional blocks.  If two of them are close, then in at least
one block they are within that block's share of the squared distance.  So each block is joined by range
on its own, and what any block finds is checked exactly on the whole vectors.  Vectors are dealt into a few large
tiles that meet pair by pair, so each one is sent once for every tile and not for every block.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, stored
from papyra.llm.components import connected_components

BLOCK_DIMS = 8
TILE_NUMBERS = 1 << 22  # components in a tile; two tiles are one task
LEAST_TILES, LEAST_ROWS = 8, 1024  # small tables are cut further, so that there are tasks for all cores
STEP = 256, 4096
SLACK = 1e-6


def _blocks(dims: int) -> list[int]:
    """Where blocks of about ``BLOCK_DIMS`` dimensions begin."""
    return list(range(0, dims, BLOCK_DIMS))


def _radii(dims: int, cosine: float) -> np.ndarray:
    """Squared distance that each block may have: the whole budget, shared out by dimensions."""
    sizes = np.diff([*_blocks(dims), dims])
    return (2 - 2 * cosine) * sizes / dims + SLACK


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision with length 1."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of very small and large values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors turned by a fixed random rotation, which spreads their distances over all blocks."""
    dims = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]
    return np.concatenate([(_units(vectors[a:a + 8192]) @ rotation).astype(np.float32) for a in range(0, len(vectors), 8192)])


def _merged(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label``, which names the first member of each row's group, once rows ``i`` and ``j`` are linked, too."""
    while (apart := label[i] != label[j]).any():
        i, j = i[apart], j[apart]
        first, low = np.arange(len(label)), np.minimum(label[i], label[j])
        np.minimum.at(first, label[i], low)
        np.minimum.at(first, label[j], low)
        while (first[first] != first).any():
            first = first[first]
        label = first[label]
    return label


def _join_tiles(cosine: float):
    """Links between two tiles or within one.  Pairs that are close in several blocks count in the first of them."""
    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        dims, low, high = key
        names, copies, tile = (rows[c].to_numpy() for c in ("first", "copies", "tile"))
        vectors = np.stack(rows["embedding"])
        turned, starts, radii = _rotated(vectors), _blocks(dims), _radii(dims, cosine)
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, label = np.zeros(len(names), np.int64), np.arange(len(names))
        for block, start in enumerate(starts):
            part = turned[:, start:start + BLOCK_DIMS]
            squares, ones = (part * part).sum(1) / 2, np.ones(len(part))
            lefts = np.column_stack((part, -squares, ones)).astype(np.float32)[left]
            rights = np.column_stack((part, ones, -squares)).astype(np.float32)[right].T
            for a, b in product(range(0, len(left), STEP[0]), range(0, len(right), STEP[1])):
                if low == high and b + STEP[1] <= a:
                    continue  # these pairs come the other way round
                near = lefts[a:a + STEP[0]] @ rights[:, b:b + STEP[1]] >= -radii[block] / 2 - 1e-5
                found = np.flatnonzero(near)
                for f in range(0, len(found), 1 << 17):
                    i, j = np.divmod(found[f:f + (1 << 17)], near.shape[1])
                    i, j = left[a + i], right[b + j]
                    if low == high:
                        i, j = i[i < j], j[i < j]
                    close = np.add.reduceat((turned[i].astype(np.float64) - turned[j]) ** 2, starts, axis=1) <= radii
                    keep = close[:, block] & ~close[:, :block].any(1)
                    i, j = i[keep], j[keep]
                    linked = np.einsum("ij,ij->i", _units(vectors[i]), _units(vectors[j])) >= cosine
                    i, j = i[linked], j[linked]
                    links += np.bincount(i, copies[j], len(names)).astype(np.int64) + np.bincount(j, copies[i], len(names)).astype(np.int64)
                    label = _merged(label, i, j)
        own = links > 0
        return pd.DataFrame({"node": names[own], "links": links[own], "leader": names[label[own]]})
    return join


def _tiled(single: DataFrame) -> DataFrame:
    """``single`` with each vector once for every pair of tiles, ``low`` and ``high``, that its own ``tile`` is in."""
    number, dims = single.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tiles = max(1, -(-number * (dims or 1) // TILE_NUMBERS), min(LEAST_TILES, number // LEAST_ROWS))
    return (single.select("first", "copies", "embedding", F.size("embedding").alias("dims"), F.pmod(F.xxhash64("first"), F.lit(tiles)).cast("int").alias("tile"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``(key, n_links, component_id, kept)``.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``; ``n_links``
    counts a row's links, ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the row that bears it.  Vectors that are null, empty or zero or hold null or non-finite values link
    with nothing, and neither do vectors of different length.  Equal vectors are joined as one, with
    their number.
    """
    e = F.col("embedding")
    usable = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("embedding"))
    rows = rows.select("id", F.when(F.coalesce(usable, F.lit(False)), e).alias("embedding"))
    rows = rows.select("id", "embedding", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    single = stored(rows.where("embedding is not null").groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")), "vectors")
    found = stored(_tiled(single).groupBy("dims", "low", "high").applyInPandas(_join_tiles(cosine), "node bigint, links bigint, leader bigint"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("src"), F.col("leader").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(single.select("h1", "h2", "first", "copies").join(links, F.col("first") == links["node"], "left").drop("node")
                   .join(components, F.col("first") == F.col("node"), "left")
                   .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "vector-groups")
    result = rows.select("id", F.when(F.col("embedding").isNotNull(), F.col("h1")).alias("h1"), "h2").join(known, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with cosine 0.95 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))
