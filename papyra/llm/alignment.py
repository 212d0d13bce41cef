"""Which tokens of two tokenizers cover the same bytes of a text, and which pairs of tokens go together in a corpus.

Byte offsets where tokens of both end are shared cuts.  An interval is divided at a shared cut near its middle,
found by bisection, and so are its halves; intervals without a cut are the groups.  Words behind spaces end in
shared cuts, so each distinct word of a batch is encoded and divided once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from papyra.llm.common import byte_slices, read_table, stored, with_results
from papyra.llm.pieces import BYTE, NORMAL, SPACE, default_model, load_pieces
from papyra.llm.shingles import mix

BATCH_BYTES = 1 << 24
BLOCK_BYTES = 1 << 26
STEP = 1 << 15
NEVER = 1 << 40  # the size of an id that stands for no bytes of a text
WORD_START = re.compile(r"(?<=\S)(?= )")  # no token of either kind goes over such a place
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how byte-level vocabularies of this kind cut texts


@dataclass
class ByteVocabulary:
    """A byte-level byte-pair vocabulary: the id of each token's bytes, in the order of merges."""
    ranks: dict[bytes, int]

    @cached_property
    def encoder(self):
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def sizes(self) -> list[int]:
        sizes = [0] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            sizes[i] = len(token)
        return sizes

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}


def load_byte_pairs(path: str) -> ByteVocabulary:
    """Read a tokenizer file in JSON.  Only byte-level byte-pair models whose ids follow the order of merges, and
    which keep texts as they are, can be used."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    model, split = rules["model"], rules["pre_tokenizer"] or {}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, the others for U+0100 on
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if model["type"] != "BPE" or rules["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or merged != sorted(merged):
        raise ValueError(f"{path}: not a byte-level byte-pair vocabulary in the order of its merges")
    return ByteVocabulary({bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()})


@dataclass
class PieceVocabulary:
    """A SentencePiece model file and the number of bytes that each of its ids stands for."""
    model: bytes
    sizes: list[int]
    space: int

    @cached_property
    def encoder(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "encoder"}


def load_piece_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece model file; models that rewrite texts, or have pieces over several words, are refused."""
    pieces = load_pieces(path)
    sizes = [len(token) if kind in (NORMAL, BYTE) else NEVER for token, kind in zip(pieces.decoded, pieces.kinds)]
    with open(path, "rb") as file:
        return PieceVocabulary(file.read(), sizes, pieces.pieces.index(SPACE))


def shared_groups(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Divide two lists of token ends, the last of which is equal, at their shared values: the range of tokens on
    both sides of each group, in order."""
    if len(left) == 1 or len(right) == 1:
        return [(0, len(left), 0, len(right))]
    groups, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        middle = (a + b - 1) // 2
        for step in range(2 * (b - a - 1) if d - c > 1 else 0):  # outwards from the middle
            at = middle + (step + 1) // 2 * (-1 if step % 2 else 1)
            if a <= at < b - 1:
                other = bisect_left(right, left[at], c, d - 1)
                if other < d - 1 and right[other] == left[at]:
                    todo += [(at + 1, b, other + 1, d), (a, at + 1, c, other + 1)]
                    break
        else:
            groups.append((a, b, c, d))
    return groups


@lru_cache(1 << 16)
def _short_groups(left: tuple[int, ...], right: tuple[int, ...]) -> list[tuple[int, int, int, int]] | None:
    ends, last = list(accumulate(left)), list(accumulate(right))
    return shared_groups(ends, last) if ends[-1] == last[-1] else None


def word_groups(left: tuple[int, ...], right: tuple[int, ...]) -> list[tuple[int, int, int, int]] | None:
    """The groups of a word from the bytes of its tokens, None if both aren't the same number.  Short words are
    remembered, as many have tokens of the same sizes."""
    return (_short_groups if len(left) + len(right) < 50 else _short_groups.__wrapped__)(left, right)


@dataclass
class Pair:
    """Two tokenizers side by side: the second puts a space before each text, so the first gets one too."""
    first: ByteVocabulary
    second: PieceVocabulary

    def words(self, text: str | None) -> list[str]:
        return WORD_START.split(" " + text) if text else []

    def encode(self, words: Sequence[str]) -> Iterator[tuple[list[int], list[int], list[tuple[int, int, int, int]] | None]]:
        """The ids of both for each word and their groups, None if the tokens aren't the word's bytes."""
        encode, left, right = self.first.encoder.encode_ordinary, self.first.sizes.__getitem__, self.second.sizes.__getitem__
        for word, b in zip(words, self.second.encoder.encode([w[1:] for w in words], num_threads=1)):
            a, b = encode(word), b or [self.second.space]
            yield a, b, word_groups(tuple(map(left, a)), tuple(map(right, b)))


def aligned(pair: Pair, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, as ids of the first and of the second tokenizer."""
    out = []
    for a, b, groups in pair.encode(pair.words(text)):
        if groups is None:
            return []
        out += [(a[i:j], b[k:m]) for i, j, k, m in groups]
    return out


def align_texts(docs: DataFrame, first: ByteVocabulary, second: PieceVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by ``groups``: the smallest runs of tokens of both that cover the same bytes.

    Whole texts count.  Null and empty texts, and those that the tokens don't give back, have no groups."""
    sent = docs.sparkSession.sparkContext.broadcast(Pair(first, second))
    shape = "groups array<struct<first: array<int>, second: array<int>>>"
    return with_results(docs.drop("groups"), text, lambda texts: [[[{"first": a, "second": b} for a, b in aligned(sent.value, t)] for t in texts]], shape)


@dataclass
class _Batch:
    """Some texts as lists of distinct words, and each word's links as places in a list of token pairs."""
    words: np.ndarray
    word_sizes: np.ndarray
    links: np.ndarray
    link_sizes: np.ndarray
    pairs: np.ndarray
    texts: np.ndarray  # how many texts hold each pair
    block: np.ndarray
    rows: list


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _word_links(pair: Pair, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The links of some words, one word after the other; for each word its links, tokens of both kinds and groups;
    and its groups as text.  Words that the tokens don't give back have none."""
    left, right, texts, sizes = [], [], [], np.zeros((len(words), 4), np.int64)
    for i, (a, b, groups) in enumerate(pair.encode(words)):
        if groups is None:
            texts.append("")
            continue
        texts.append(";".join([f"{a[i]}|{b[k]}" if j - i == m - k == 1 else f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}" for i, j, k, m in groups]))
        sizes[i, 1:] = len(a), len(b), len(groups)
        left += a
        right += b
    left, right = np.array(left, np.int64), np.array(right, np.int64)
    ends, last = np.cumsum(np.array(pair.first.sizes)[left]), np.cumsum(np.array(pair.second.sizes)[right])
    every = np.union1d(ends, last)  # between two ends lies the overlap of one token of each kind
    at = np.searchsorted(ends, every)
    sizes[:, 0] = np.bincount(np.repeat(np.arange(len(words)), sizes[:, 1])[at], minlength=len(words))
    return left[at] << 32 | right[np.searchsorted(last, every)], sizes, texts


def _batch(pair: Pair, texts: Sequence[str | None], blocks: int) -> _Batch:
    index: dict[str, int] = defaultdict(count().__next__)
    found = [np.fromiter(map(index.__getitem__, pair.words(t)), np.int32) for t in texts]
    distinct = list(index)
    parts = [_word_links(pair, distinct[i:i + STEP]) for i in range(0, len(distinct), STEP)] or [_word_links(pair, [])]
    names = [name for part in parts for name in part[2]]
    sizes = np.concatenate([part[1] for part in parts])
    rows = []
    for i, own in enumerate(found):
        if len(own) and sizes[own, 0].all():
            links, a, b, groups = sizes[own].sum(0).tolist()
            rows.append((a, b, groups, links, hashlib.sha256(";".join(map(names.__getitem__, own.tolist())).encode()).hexdigest()))
        else:
            found[i] = own[:0]
            rows.append((0, 0, 0, 0, ""))

    pairs, links = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    block = (mix(pairs.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    pairs, links, block, link_sizes = pairs[order], place[links], block[order], sizes[:, 0]
    starts, held = np.cumsum(link_sizes) - link_sizes, np.zeros(len(pairs), np.int64)
    for own in found:
        own = np.unique(own)
        held[np.unique(links[_ranges(starts[own], link_sizes[own])])] += 1
    return _Batch(np.concatenate([np.empty(0, np.int32), *found]), np.array([len(f) for f in found], np.int64), links, link_sizes, pairs, held, block, rows)


def _small(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype(np.uint32).tobytes(), 1)


def _large(values: bytes, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(zlib.decompress(values), kind).astype(np.int64)


def _count_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up in how many texts the pairs of one block occur: the sums for each batch in its own order, and each
    first token's highest sum."""
    pairs = [np.frombuffer(p, np.int64) for p in rows["pairs"]]
    every, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.bincount(at, np.concatenate([_large(t) for t in rows["texts"]]), len(every)).astype(np.int64)
    cuts = np.cumsum([len(p) for p in pairs])[:-1]
    tokens, owner = np.unique(every >> 32, return_inverse=True)
    best = np.zeros(len(tokens), np.int64)
    np.maximum.at(best, owner, total)
    return pd.DataFrame({"batch": [*rows["batch"], None], "block": [*rows["block"], None],
                         "totals": [*(zlib.compress(t.tobytes(), 1) for t in np.split(total[at], cuts)), None],
                         "tokens": [None] * len(rows) + [tokens], "best": [None] * len(rows) + [best]}).astype({"batch": "Int64", "block": "Int64"})


def link_support(docs: DataFrame, first: ByteVocabulary, second: PieceVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How usual each text's token pairs are: one row per row of ``docs``.

    A pair of overlapping tokens is a link; its count is the number of texts that hold it.  Columns: ``key``, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links that no other partner of the first token exceeds),
    ``count_sum`` over all links, and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.  Null and empty
    texts, and those that the tokens don't give back, count as texts without tokens: zeros and an empty string.
    Repeated rows are texts of their own.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, volume // BLOCK_BYTES)
    sent = docs.sparkSession.sparkContext.broadcast(Pair(first, second))
    result = StructType.fromDDL("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string")
    one = StructType([docs.schema["key"], *result])
    schema = (StructType.fromDDL("batch bigint, block bigint, pairs binary, texts binary").add(StructField("rows", ArrayType(one)))
              .add("words", "binary").add("word_sizes", "binary").add("links", "binary").add("link_sizes", "binary").add("owners", "binary"))
    arrow, inner = to_arrow_schema(schema), to_arrow_schema(result)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in byte_slices(batches, "text", BATCH_BYTES):
            name, made = next(number), _batch(sent.value, batch.column("text").to_pylist(), blocks)
            cuts = np.flatnonzero(np.diff(made.block)) + 1
            rows = [{"batch": name, "block": int(made.block[a]), "pairs": made.pairs[a:b].tobytes(), "texts": _small(made.texts[a:b])}
                    for a, b in zip([0, *cuts], [*cuts, len(made.block)]) if a < b]
            keys = pa.StructArray.from_arrays([batch.column("key"), *(pa.array(x, f.type) for x, f in zip(zip(*made.rows), inner))], names=one.names)
            packed = {c: _small(getattr(made, c)) for c in ("words", "word_sizes", "links", "link_sizes")} | {"owners": _small(made.pairs >> 32)}
            table = {f.name: pa.array([r.get(f.name) for r in rows] + [packed.get(f.name, name if f.name == "batch" else None)], f.type)
                     for f in arrow if f.name != "rows"}
            table["rows"] = pa.ListArray.from_arrays(pa.array([None] * len(rows) + [0, len(keys)], pa.int32()), keys)
            yield pa.RecordBatch.from_arrays([table[f.name].cast(f.type) for f in arrow], schema=arrow)

    read_once = stored(docs.mapInArrow(read, schema), "links")
    counted = stored(read_once.where("block is not null").select("batch", "block", "pairs", "texts").groupBy("block")
                     .applyInPandas(_count_links, "batch bigint, block bigint, totals binary, tokens array<bigint>, best array<bigint>"), "link-counts")
    highest = (counted.where("batch is null").select(F.explode(F.arrays_zip("tokens", "best")).alias("x"))
               .groupBy("x.tokens").agg(F.max("x.best").alias("best")).toPandas())  # one row for each id of the vocabulary
    best = np.zeros(len(first.sizes), np.int64)
    best[highest["tokens"]] = highest["best"]
    best = docs.sparkSession.sparkContext.broadcast(best)
    out = StructType([docs.schema["key"], *result[:4], *StructType.fromDDL("n_best bigint, count_sum bigint"), result[4]])
    out_arrow = to_arrow_schema(out)

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words, word_sizes, links, link_sizes, owners = (_large(texts.column(c)[0].as_py()) for c in ("words", "word_sizes", "links", "link_sizes", "owners"))
        order = np.argsort(totals.column("block").to_numpy())
        parts = totals.column("totals").to_pylist()
        total = np.concatenate([_large(parts[i], np.int64) for i in order] or [np.empty(0, np.int64)])
        sums = []
        for values in (total == best.value[owners], total):
            by_word = np.diff(np.concatenate(([0], np.cumsum(values[links])))[np.concatenate(([0], np.cumsum(link_sizes)))])
            sums.append(np.diff(np.concatenate(([0], np.cumsum(by_word[words])))[np.concatenate(([0], np.cumsum(word_sizes)))]))
        rows = texts.column("rows").combine_chunks().flatten()
        columns = dict(zip(one.names, rows.flatten())) | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
        return pa.Table.from_arrays([columns[f.name].cast(f.type) for f in out_arrow], schema=out_arrow)

    texts = read_once.where("block is null").drop("block", "pairs", "texts")
    return (texts.groupBy("batch").cogroup(counted.where("batch is not null").select("batch", "block", "totals").groupBy("batch"))
            .applyInArrow(add_up, out).withColumnRenamed("key", key))


def align_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies overlap in every document, and how usual its links are."""
    first = load_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return link_support(read_table(spark, root, "documents"), first, load_piece_vocabulary(default_model()))
