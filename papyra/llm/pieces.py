"""SentencePiece encoding and decoding with numpy, for many words at once.

Words of equal length advance together.  In a unigram model they share a Viterbi pass: substring hashes
are looked up among the sorted hashes of all pieces, and the best score per place keeps a back pointer.
A byte-pair model has no sum to maximise, its result being defined by the order of merges; there the
same batches merge their best pair, round by round.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, text_blocks, with_results

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file
WORD = re.compile(r" *[^ ]+| +")
_BASE, _ALL = 0x9E3779B97F4A7C15, 0xFFFFFFFFFFFFFFFF
MOST_WORDS = 250_000


@dataclass
class PieceModel:
    """A vocabulary: each piece's text, score and kind, by id; ``merges`` for byte-pair models."""
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    merges: bool
    prefix: bool = True
    words: dict[str, bytes] = field(default_factory=dict, repr=False)
    older: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        usable = np.flatnonzero(self.kinds == NORMAL)
        self.unknown = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.bytes = {int(self.pieces[i][3:5], 16): int(i) for i in np.flatnonzero(self.kinds == BYTE)}
        self.letters = {self.pieces[i]: int(i) for i in usable if len(self.pieces[i]) == 1}
        self.longest = max((len(self.pieces[i]) for i in usable), default=1)
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in usable):
            raise ValueError("pieces that span words are not supported")
        if self.merges:
            known = {self.pieces[i]: int(i) for i in usable}
            pairs = sorted((known[p[:k]] << 32 | known[p[k:]], i) for p, i in known.items() for k in range(1, len(p)) if p[:k] in known and p[k:] in known)
            self.keys = np.array([k for k, _ in pairs], np.int64)
            self.merged = np.array([i for _, i in pairs], np.int64)
            self.costs = np.append(-self.scores[self.merged], np.inf).astype(np.float32)
        else:
            hashes = np.array([_hash(self.pieces[i]) for i in usable], np.uint64)
            order = np.argsort(hashes)
            self.keys, self.merged = hashes[order], usable[order]
            self.costs = None
        self.decoded = [bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else p.replace(SPACE, " ").encode()
                        for p, k in zip(self.pieces, self.kinds)]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}, "older": {}}

    def split(self, text: str) -> list[str]:
        """Runs of spaces with the word that follows; no piece reaches over their ends."""
        return WORD.findall((" " if self.prefix and text else "") + text.replace(SPACE, " "))

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet.  Two sets of up to ``MOST_WORDS`` are remembered between
        blocks; when the newer one is full, the older one goes."""
        wanted = set(words)
        new = wanted.difference(self.words)
        if len(self.words) + len(new) > MOST_WORDS:
            new = wanted
            self.older, self.words = self.words, {}
        if self.older:
            self.words.update((w, self.older[w]) for w in new if w in self.older)
            new.difference_update(self.words)
        groups: dict[int, list[str]] = {}
        for word in new:
            groups.setdefault(len(word), []).append(word)
        for length, group in groups.items():
            step = max(1, (1 << 18) // length)
            for a in range(0, len(group), step):
                part = group[a:a + step]
                letters = np.frombuffer("".join(part).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(part), length)
                for rows, ids in (_merge if self.merges else _viterbi)(self, letters):
                    width, raw = 4 * ids.shape[1], ids.astype(np.int32).tobytes()
                    self.words.update((part[r], raw[k * width:(k + 1) * width]) for k, r in enumerate(rows.tolist()))
                    for k in np.flatnonzero((ids < 0).any(1)):
                        self.words[part[rows[k]]] = self._spelled(ids[k]).astype(np.int32).tobytes()

    def _spelled(self, ids: np.ndarray) -> np.ndarray:
        """Replace unknown characters (negative codes) by their bytes, or by the unknown piece."""
        out: list[int] = []
        for i in ids.tolist():
            if i >= 0:
                out.append(i)
            elif self.bytes:
                out += [self.bytes[b] for b in chr(~i).encode("utf-8", "replace")]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return np.array(out)

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        """The piece ids of each text; null for null."""
        sizes, values = np.zeros(len(texts) + 1, np.int32), []
        for a, b in text_blocks([t or "" for t in texts], 1 << 20):
            split = [self.split(t or "") for t in texts[a:b]]
            self.learn(w for words in split for w in words)
            ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
            sizes[a + 1:b + 1] = [len(x) // 4 for x in ids]
            values.append(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate(values) if values else np.empty(0, np.int32)),
                                        mask=pa.array([t is None for t in texts], pa.bool_()))

    def decode(self, ids: Sequence[int] | None) -> str | None:
        """The text of piece ids; bytes that are no UTF-8 become replacement characters."""
        if ids is None:
            return None
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def _hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = value * _BASE + ord(c) + 1 & _ALL
    return value


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in sorted ``keys``; their number if it isn't there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return np.where(keys[at] == wanted, at, len(keys)) if len(keys) else np.zeros(wanted.shape, np.int64)


def _viterbi(model: PieceModel, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The segmentations with the largest sum of scores for words of one length, one per row: row numbers
    and ids, for each number of pieces.  Negative ids are unknown characters."""
    rows, length = letters.shape
    best = np.full((rows, length + 1), -np.inf)
    best[:, 0] = 0
    back, piece, count = (np.zeros((rows, length + 1), np.int64) for _ in range(3))
    least = float(model.scores[model.merged].min(initial=0)) - 10
    scores, ids, every = np.append(model.scores[model.merged], -np.inf), np.append(model.merged, -1), np.arange(rows)
    for end in range(1, length + 1):
        value, power = np.zeros(rows, np.uint64), 1
        for start in range(end - 1, max(end - model.longest, 0) - 1, -1):
            value = value + (letters[:, start].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
            power = power * _BASE & _ALL
            found = _find(model.keys, value)
            score, own = scores[found], ids[found]
            if start == end - 1:
                score, own = np.where(own < 0, least, score), np.where(own < 0, ~letters[:, start].astype(np.int64), own)
            better = best[:, start] + score > best[:, end]
            best[better, end] = (best[:, start] + score)[better]
            back[better, end], piece[better, end] = start, own[better]
        count[:, end] = count[every, back[:, end]] + 1
    for n in np.unique(count[:, length]):
        own = np.flatnonzero(count[:, length] == n)
        out, at = np.empty((len(own), n), np.int64), np.full(len(own), length)
        for k in range(n - 1, -1, -1):
            out[:, k], at = piece[own, at], back[own, at]
        yield own, out


def _merge(model: PieceModel, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte-pair segmentations of words of one length, as from ``_viterbi``: each round merges every row's
    pair of best score, the leftmost of equals; rows without a pair that makes a piece are done."""
    codes, at = np.unique(letters, return_inverse=True)
    ids = np.array([model.letters.get(chr(c), ~int(c)) for c in codes], np.int64)[at.reshape(letters.shape)]
    live, none = np.arange(len(ids)), len(model.keys)

    def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where((left >= 0) & (right >= 0), _find(model.keys, left << 32 | np.maximum(right, 0)), none).astype(np.int32)

    found = pairs(ids[:, :-1], ids[:, 1:])
    while ids.shape[1] > 1 and len(live):
        cost = model.costs[found]
        place, row = cost.argmin(1), np.arange(len(live))
        more = cost[row, place] < np.inf
        if not more.all():
            yield live[~more], ids[~more]
            ids, found, place, live = ids[more], found[more], place[more], live[more]
            row = row[:len(live)]
        ids[row, place] = model.merged[found[row, place]]
        places = np.arange(ids.shape[1] - 1)
        ids = np.where(places > place[:, None], ids[:, 1:], ids[:, :-1])
        found = np.where(places[:-1] >= place[:, None], found[:, 1:], found[:, :-1])
        for left in (place - 1, place):
            ok = (left >= 0) & (left + 1 < ids.shape[1])
            found[row[ok], left[ok]] = pairs(ids[row[ok], left[ok]], ids[row[ok], left[ok] + 1])
    if len(live):
        yield live, ids


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file.  Models that rewrite texts before they encode them are refused."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.model_type not in (1, 2):
        raise ValueError(f"{path}: only unigram and byte-pair models that keep texts as they are can be used")
    return PieceModel([p.piece for p in proto.pieces], np.array([p.score for p in proto.pieces]), np.array([p.type for p in proto.pieces]),
                      proto.trainer_spec.model_type == 2, rules.add_dummy_prefix)


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by ``ids``: whole texts, null for null, no ids for an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs.drop("ids"), text, lambda texts: [sent.value.encode(texts)], "ids array<int>")


def decode_ids(encoded: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """``encoded`` with its ids replaced by ``text``, the reverse of ``encode_texts``."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)
    return with_results(encoded.drop("text"), ids, lambda rows: [[sent.value.decode(r) for r in rows]], "text string")


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, their number, and whether they decode to the same text."""
    model = load_pieces(default_model())
    docs = read_table(spark, root, "documents").select("doc_id", F.xxhash64("text").alias("digest"), "text")
    decoded = decode_ids(encode_texts(docs, model).withColumn("again", F.col("ids")), model, "again")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", (F.xxhash64("text") == F.col("digest")).alias("round_trip"))
