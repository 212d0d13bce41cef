"""Benchmark passages in documents, allowing for edits: q-gram filtering, then banded alignment.

Items too short for that, or made of common phrases alone, are looked up as they are, from word to word."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, stored, text_blocks, unused, with_results

GRAM = 8
PASSAGE = 100
#: Length and distance of an item's passages.  Every excerpt of 79 characters or more holds one of the short ones;
#: the long ones also find texts whose edits lie close together.
CUTS = ((PASSAGE, 50), (60, 20))
#: Edits a character that a match may have.  Larger shares would leave too few whole q-grams to search by.
EDITS = 0.1
#: Items below this many characters must occur without edits, as whole words.
LEAST_CHARS = 32
#: A q-gram of this many different items is common.  A stretch of common q-grams is an instruction or a form, and no
#: sign of the item, unless it is at least ``CONTEXT`` characters long, as a text is that many questions are about.
COMMON_ITEMS = 10
CONTEXT = 200
#: Words, and single characters of scripts that put no spaces between words.
_LETTER = r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
WORD = re.compile(rf"{_LETTER}+|\S")
INSIDE = re.compile(rf"{_LETTER}{{2}}")
BLOCK_CHARS = 4_000_000
_MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def plain(text: str | None) -> str:
    """Lower case, with runs of white space as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` = 8 characters from each place on."""
    hashes = codes.astype(np.uint64)
    for k, mixer in enumerate(_MIXERS):
        hashes = hashes[:-(1 << k)] * mixer + hashes[1 << k:] if len(hashes) > 1 << k else hashes[:0]
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class PassageIndex:
    """Different passages of benchmark items, the items of each, and the q-grams to search by, sorted by hash."""
    items: list[list[int]]
    passages: list[np.ndarray]
    sizes: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    distinct: np.ndarray
    first: np.ndarray
    slots: np.ndarray
    whole: dict[str, list[int]]
    whole_sizes: dict[str, list[int]]

    def entries(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` the index knows, and their places in ``distinct``: a table over the first
        bits says where to begin, and almost always the first try is right."""
        slot = self.slots[(hashes >> np.uint64(42)).astype(np.int64)]
        at = np.flatnonzero(slot >= 0)
        slot, wanted, found = slot[at], hashes[at], []
        while len(at):
            right = self.distinct[slot] == wanted
            found.append((at[right], slot[right]))
            on = ~right & (slot + 1 < len(self.distinct))
            at, slot, wanted = at[on], slot[on] + 1, wanted[on]
            on = self.distinct[slot] >> np.uint64(42) == wanted >> np.uint64(42)
            at, slot, wanted = at[on], slot[on], wanted[on]
        return np.concatenate([a for a, _ in found] or [at]), np.concatenate([s for _, s in found] or [at])


def _whole_items(texts: dict[str, list[int]]) -> tuple[dict[str, list[int]], dict[str, list[int]]]:
    """The items to look up as they are, and the lengths of their texts by first word."""
    sizes = defaultdict(set)
    for text in texts:
        sizes[WORD.match(text)[0]].add(len(text))
    return texts, {w: sorted(n) for w, n in sizes.items()}


def item_grams(text: str | None) -> np.ndarray:
    """The different q-grams of an item."""
    return np.unique(gram_hashes(_codes(plain(text))))


def _common_places(codes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which q-grams of an item are ``common`` (sorted hashes), and which of those lie in stretches below ``CONTEXT``."""
    hashes = gram_hashes(codes)
    known = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
    form = known.copy()
    for start, end in zip(edges[::2], edges[1::2]):
        form[start:end] = end - start + GRAM - 1 < CONTEXT
    return known, form


def index_passages(items: Sequence[tuple[int, str | None]], edits: float = EDITS, common: np.ndarray | None = None) -> PassageIndex:
    """Cut each item into overlapping passages as ``CUTS`` says; a shorter item is one passage.

    A passage of n characters may have ``edits`` * n edits.  Each edit changes at most ``GRAM`` of its
    n - ``GRAM`` + 1 q-grams, so a match shares the rest.  ``common`` q-grams don't count: a passage is searched by
    its others, with as many edits as these allow, and left out if it has none, except inside long common stretches.
    An item without any passage left is looked up as it is."""
    if not 0 <= edits <= EDITS:
        raise ValueError(f"edits must lie between 0 and {EDITS}")
    common = np.empty(0, np.uint64) if common is None else common
    owners: dict[bytes, set[int]] = defaultdict(set)
    counted: dict[bytes, np.ndarray] = {}
    whole = defaultdict(set)
    for item, text in items:
        codes = _codes(text := plain(text))
        cuts = set()
        if len(codes) >= LEAST_CHARS:
            known, form = _common_places(codes, common)
            for size, step in CUTS:
                last = max(len(codes) - size, 0)
                cuts |= {(start, min(start + size, len(codes))) for start in (*range(0, last, step), last)}
            cuts = {(start, end) for start, end in cuts if not (known[start:end - GRAM + 1].all() and form[start:end - GRAM + 1].any())}
        for start, end in sorted(cuts):
            passage = codes[start:end].tobytes()
            owners[passage].add(item)
            inside = known[start:end - GRAM + 1]
            counted[passage] = inside if inside.all() else ~inside
        if text and not cuts:
            whole[text].add(item)
    passages = [np.frombuffer(p, np.uint32) for p in owners]
    sizes = np.array([len(p) for p in passages], np.int64)
    grams = [gram_hashes(p)[counted[k]] for k, p in zip(owners, passages)]
    numbers = np.array([len(g) for g in grams], np.int64)
    budget = np.minimum((sizes * edits).astype(np.int64), (numbers - 1) // GRAM)
    hashes = np.concatenate([np.empty(0, np.uint64), *grams])
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    slots = np.full(1 << 22, -1, np.int32)
    slots[(distinct[::-1] >> np.uint64(42)).astype(np.int64)] = np.arange(len(distinct))[::-1]
    return PassageIndex([sorted(i) for i in owners.values()], passages, sizes, hashes[order], np.repeat(np.arange(len(grams)), numbers)[order],
                        np.concatenate([np.empty(0, np.int64), *(np.flatnonzero(counted[k]) for k in owners)])[order], budget, numbers - GRAM * budget,
                        distinct, np.append(first, len(hashes)), slots, *_whole_items({t: sorted(i) for t, i in whole.items()}))


def band_edits(text: np.ndarray, starts: np.ndarray, passages: np.ndarray, width: int) -> np.ndarray:
    """Fewest edits that turn each of ``passages`` (rows of one length) into a part of ``text`` whose
    alignment stays in the ``width`` diagonals from its start on; ``text`` must reach far enough."""
    places = np.arange(width)
    cost = np.zeros((len(starts), width), np.int64)
    for i in range(passages.shape[1]):
        step = cost + (text[starts[:, None] + (i + places)] != passages[:, i:i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - places, axis=1) + places
    return cost.min(1)


def _find_whole(text: str, index: PassageIndex) -> list[int]:
    """The items without passages that ``text`` holds from the start of a word to the end of one."""
    found = set()
    for word in WORD.finditer(text):
        for size in index.whole_sizes.get(word[0], ()):
            end = word.start() + size
            if (ids := index.whole.get(text[word.start():end])) and not INSIDE.match(text, end - 1):
                found.update(ids)
    return sorted(found)


def find_passages(texts: Sequence[str | None], index: PassageIndex) -> list[list[dict]]:
    """For each text the items it holds a passage of: ``item_id``, its number of such ``passages``, and the
    fewest ``edits`` of one."""
    found: list[list[dict]] = [[] for _ in texts]
    texts = [plain(t) for t in texts]
    if index.whole:
        found = [[{"item_id": item, "passages": 1, "edits": 0} for item in _find_whole(t, index)] for t in texts]
    if not len(index.hashes):
        return found
    margin = PASSAGE + 4 * int(index.edits.max() + 1)
    for a, b in text_blocks(texts):
        gap = "\0" * margin
        codes = _codes(gap + gap.join(texts[a:b]) + gap)
        begins = np.cumsum([margin, *(len(t) + margin for t in texts[a:b])])
        at, entry = index.entries(gram_hashes(codes))
        low, times = index.first[entry], index.first[entry + 1] - index.first[entry]
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner = index.owners[entry]
        start = np.repeat(at, times) - index.offsets[entry]  # the diagonal: where the passage would begin
        # the diagonals of one alignment differ by its edits at most, so one of two overlapping bands holds them all
        half = index.edits[owner] + 1
        keys = [(start // half - k) * len(index.passages) + owner for k in (0, 1)]
        bands, shared = np.unique(np.concatenate(keys), return_counts=True)
        owner = bands % len(index.passages)
        close = shared >= index.least[owner]
        bands, owner = bands[close] // len(index.passages), owner[close]
        hits: dict[tuple[int, int], list[tuple[int, int]]] = {}
        shapes = index.sizes[owner] * PASSAGE + index.edits[owner]
        for shape in np.unique(shapes):
            own, starts = owner[shapes == shape], bands[shapes == shape]
            size, budget = divmod(int(shape), PASSAGE)
            starts = np.maximum(starts * (budget + 1), 0)
            edits = band_edits(codes, starts, np.stack([index.passages[p] for p in own]), 2 * (budget + 1))
            near = edits <= budget
            texts_at = np.searchsorted(begins, starts[near] + size // 2, "right") - 1
            for text, p, n in zip(texts_at.tolist(), own[near].tolist(), edits[near].tolist()):
                for item in index.items[p]:
                    hits.setdefault((a + text, item), []).append((p, n))
        for (text, item), matches in sorted(hits.items()):
            found[text].append({"item_id": item, "passages": len({p for p, _ in matches}), "edits": min(e for _, e in matches)})
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", edits: float = EDITS) -> DataFrame:
    """``(key, item_id, passages, edits)``: one row for each document and benchmark item of which the
    document holds a passage with at most ``edits`` edits a character.

    Case and white space don't count.  Items below ``LEAST_CHARS`` characters match without edits, as whole
    words, so an item of one word is found wherever that word is.  Null and empty items are left out; null
    and empty documents hold nothing.  A line that ``COMMON_ITEMS`` items share, such as an instruction, is no passage
    of theirs.  The benchmark is taken in blocks of about ``BLOCK_CHARS`` characters, each sent to the tasks that read
    the documents."""
    results = None
    for index in _indexes(benchmark, edits):
        found = with_results(docs.select(key, text), text, lambda texts, index=index: [find_passages(texts, index.value)],
                             "found array<struct<item_id:bigint,passages:int,edits:int>>").select(key, F.inline("found"))
        results = found if results is None else results.union(found)
    return results


def _common_grams(items: DataFrame) -> DataFrame:
    """``(gram, blocks)``: the q-grams of ``COMMON_ITEMS`` or more different texts, with the blocks that hold them."""
    grams = with_results(items.select("block", "text").distinct(), "text", lambda texts: [[item_grams(t).view(np.int64) for t in texts]], "grams array<bigint>")
    return (grams.select("block", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
            .where(F.col("n") >= COMMON_ITEMS).drop("n"))


def _indexes(benchmark: DataFrame, edits: float) -> Iterator[Broadcast[PassageIndex]]:
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = max(-(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS), 1)
    items = benchmark.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    common = stored(_common_grams(items), "common-grams")
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        grams = common.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("gram").toArrow()["gram"].to_numpy()
        yield benchmark.sparkSession.sparkContext.broadcast(index_passages([tuple(r) for r in rows], edits, np.sort(grams.astype(np.int64).view(np.uint64))))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", edits: float = EDITS) -> DataFrame:
    """``docs`` without the rows in which ``contaminated`` finds a benchmark passage."""
    clean = unused(docs, "clean")
    for index in _indexes(benchmark, edits):
        docs = with_results(docs, text, lambda texts, index=index: [[not f for f in find_passages(texts, index.value)]], f"{clean} boolean", keep=True).where(F.col(clean)).drop(clean)
    return docs


def contaminated_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
