"""Secrets in texts: known credential formats, and strings whose characters look random."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from math import log2

from pyspark.sql import DataFrame, SparkSession

from papyra.llm.common import read_table, with_results

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Character classes: the strings that one window slides over, and the bits a character that mark a secret.
#: Fewer kinds of characters give random strings less entropy, so keys of one case have a lower mark.  Those that
#: stand alone come before the strings of all characters, so a path around a key stays; those glued to other letters come last.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{20,}"), 3.0),
    (re.compile(r"(?<![A-Za-z0-9])(?:[a-z0-9]{20,}+|[A-Z0-9]{20,}+)(?![A-Za-z0-9])"), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9),
    (re.compile(r"(?<![a-z0-9])[a-z0-9]{20,}|(?<![A-Z0-9])[A-Z0-9]{20,}"), 3.4),
)
WINDOW = 20
#: Where digits meet letters or a capital follows a small letter.  Words, paths and dates have few such places.
JOINT = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")
LEAST_JOINTS = 3

#: What has high entropy but is no secret: UUIDs, alphabets and digits in order, documentation samples.  A pattern
#: takes out of a string what it matches; one that begins with ``\A.*`` and ends with ``.*`` takes out the whole string.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:\A.*(abcdefgh|ijklmnop|qrstuvwx|example).*)",
    r"(0123456789|1234567890)+[0-9]*",
)
_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_span(string: str, bits: float, window: int = WINDOW, joints: int = 0) -> tuple[int, int] | None:
    """From the first to the last window of ``string`` that holds letters, digits and ``joints`` places of ``JOINT``,
    and has at least ``bits`` of Shannon entropy a character.  Each step updates the counts of two characters."""
    counts: dict[str, int] = {}
    places = {m.start() for m in JOINT.finditer(string)} if joints else ()
    if len(places) < joints:
        return None
    terms, digits, letters, joined, first, last = 0.0, 0, 0, 0, None, 0
    most = window * (log2(window) - bits)
    for i, new in enumerate(string):
        n = counts.get(new, 0)
        counts[new] = n + 1
        terms += _TERMS[n + 1] - _TERMS[n]
        digits += new.isdigit()
        letters += new.isalpha()
        joined += (i in places) - (i - window + 1 in places)
        if i >= window:
            old = string[i - window]
            n = counts[old]
            counts[old] = n - 1
            terms += _TERMS[n - 1] - _TERMS[n]
            digits -= old.isdigit()
            letters -= old.isalpha()
        if i >= window - 1 and terms <= most and digits and letters and joined >= joints:
            first = i - window + 1 if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def _merged(spans: Sequence[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The ranges that ``(start, kind, end)`` spans cover, in order and apart from each other."""
    ranges: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if ranges and start <= ranges[-1][1]:
            start, end = ranges[-1][0], max(end, ranges.pop()[1])
        ranges.append((start, end))
    return ranges


def _uncovered(start: int, end: int, ranges: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range that lie in none of ``ranges``."""
    for a, b in sorted(ranges):
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, in order; ``kind`` is a place in ``KINDS``.

    Credential formats are found leftmost first and never suppressed.  Of other strings, each part outside these spans
    and the matches of ``allowed`` becomes a span as a whole once one window looks random."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for strings, bits in CLASSES:
        covered = _merged(found)
        starts, ends = [a for a, _ in covered], [b for _, b in covered]
        for m in strings.finditer(text):
            start, end = m.span()
            known = covered[bisect_right(ends, start):bisect_left(starts, end)]
            known += [(start + x.start(), start + x.end()) for x in allowed.finditer(m[0])]
            found += [(a, 3, b) for a, b in _uncovered(start, end, known) if b - a >= WINDOW and random_span(text[a:b], bits, joints=LEAST_JOINTS)]
    return sorted(found)


def _named(spans: Sequence[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with its texts replaced by what they hide: ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans of these three kinds) and ``spans`` (``kind:start:end``, joined by commas).

    Whole texts are read; a null text counts as empty, and a text without secrets has an empty ``spans``.
    """
    allow = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.DOTALL)

    def scan(texts: list) -> list:
        rows = []
        for found in (find_secrets(t, allow) for t in texts):
            base = [x for x in found if x[1] < 3]
            rows.append((*(sum(x[1] == kind for x in base) for kind in range(3)), hashlib.sha256(_named(base).encode()).hexdigest(), _named(found)))
        return list(zip(*rows)) if rows else [[]] * 5

    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    return with_results(docs.drop(*names), text, scan, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` finds replaced by ``mark``; overlapping spans count
    as one.  Null texts stay null, and texts without secrets stay as they are."""
    allow = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.DOTALL)

    def clean(value: str | None) -> str | None:
        if value is None or not (found := find_secrets(value, allow)):
            return value
        parts, at = [], 0
        for start, _, end in found:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    return with_results(docs, text, lambda texts: [[clean(t) for t in texts]], f"`{text}` string").select(*docs.columns)


def scan_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
