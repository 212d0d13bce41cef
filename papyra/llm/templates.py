"""Main text of web pages, by the template that the pages of a host share.

Tokens are the elements of a page, named by their place in it, and all its text blocks, those of articles
included.  What occurs on most of a host's pages is its template, where pages with the same main content
count as one.  A page's text is what the template leaves open, without elements whose tag or class names
something else, as long as those don't hold most of it.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import byte_slices, read_table, stored

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^>"'])*/>"""
                    r"""|<(script|style|noscript|template|svg|textarea|select|iframe|title)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[/!?a-z][^>]*>""", re.IGNORECASE | re.DOTALL)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADING = re.compile(r"/h[1-6](?:\.[^/]*)?$")  # articles of one host may well share their headings
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
OUTSIDE_TAGS = {"aside", "button", "dialog", "footer", "head", "menu", "nav"}
OUTSIDE_ROLES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """``(path, text)`` of each text block outside menus, footers and the like.  A path names the elements
    around the block with their class words, and starts with + if the block goes on with the line of the one before.
    Elements that HTML leaves open end with their parent, paragraphs and list items also where the next one starts."""
    page = page or ""
    blocks, parts = [], []
    stack = [("", "", False)]  # tag, path, outside the main text
    at, goes_on = 0, False

    def flush(line_ends: bool = True) -> None:
        nonlocal goes_on
        if text := " ".join("".join(parts).split()):
            blocks.append(("+" * goes_on + stack[-1][1], text))
            goes_on = True
        goes_on = goes_on and not line_ends
        parts.clear()

    def text(end: int) -> None:
        if end > at and not stack[-1][2]:
            parts.append(entities.unescape(page[at:end]))

    for m in MARKUP.finditer(page):
        text(m.start())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if stack[-1][1] != stack[depth - 1][1]:
                        flush(tag not in INLINE)
                    del stack[depth:]
                    break
            continue
        if tag in VOID or m[4].endswith("/"):
            continue
        if tag not in INLINE:
            depth = len(stack) - 1
            while stack[depth][0] in INLINE:
                depth -= 1
            if stack[depth][0] == "p" or stack[depth][0] == tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                del stack[depth:]
        _, path, outside = stack[-1]
        roles = {w.lower() for r in ROLE.findall(m[4]) for w in WORD.findall("".join(r))} if m[4] else set()
        if tag not in INLINE and tag != "p" or roles & OUTSIDE_ROLES:
            if tag in INLINE:
                flush(False)
            path = f"{path}/{tag}" + "".join(f".{r}" for r in sorted(roles))
        stack.append((tag, path, outside or tag in OUTSIDE_TAGS))
    text(len(page))
    flush()
    return blocks


@lru_cache(1 << 14)
def _place(path: str) -> tuple[bool, tuple[str, ...]]:
    """Whether ``path`` lies in an article, and the elements on it whose tag or class words speak against main text."""
    article, doubtful, at = False, [], ""
    for element in path.lstrip("+").split("/")[1:]:
        at = f"{at}/{element}"
        tag, *roles = element.split(".")
        if tag in ARTICLE:
            article = True
        elif tag not in ("html", "body") and (tag == "form" or tag == "header" and not article or not OUTSIDE_ROLES.isdisjoint(roles)):
            doubtful.append(at)
    return article, tuple(doubtful)


def main_blocks(blocks: Sequence[tuple[str, str]]) -> list[int]:
    """The places of the blocks outside doubtful elements.  From the smallest on, these are left out unless
    they hold half or more of the text still there; where there are articles, only their text counts."""
    places = [_place(path) for path, _ in blocks]
    articles = any(article for article, _ in places)
    sizes = [len(text) if article or not articles else 0 for (article, _), (_, text) in zip(places, blocks)]
    members = defaultdict(list)
    for i, (_, doubtful) in enumerate(places):
        for element in doubtful:
            members[element].append(i)
    kept, left = set(range(len(blocks))), sum(sizes)
    for element in sorted(members, key=lambda e: (sum(sizes[i] for i in members[e]), -len(e))):
        own = kept.intersection(members[element])
        if 2 * (size := sum(sizes[i] for i in own)) < left:
            kept -= own
            left -= size
    return sorted(kept)


def _sum(text: str) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"))


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z]+://|[/?#:].*$", "", (url or "").strip().lower())


def _packed(pages: DataFrame) -> DataFrame:
    """``pages`` with the blocks of ``html`` in its place: ``paths`` and ``texts``, a line for each block."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "html"):
            blocks = [page_blocks(page) for page in batch.column("html").to_pylist()]
            columns = [pa.array(["\n".join(b[k] for b in page) for page in blocks], pa.string()) for k in (0, 1)]
            hosts = pa.array(map(_host, batch.column("url").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), hosts, *columns], names=["page_id", "url", "host", "paths", "texts"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(parse, f"page_id {kind}, url string, host string, paths string, texts string")


def _unpacked(batch: pa.RecordBatch) -> Iterator[list[tuple[str, str]]]:
    for paths, texts in zip(batch.column("paths").to_pylist(), batch.column("texts").to_pylist()):
        yield list(zip(paths.split("\n"), texts.split("\n"))) if texts else []


def host_templates(packed: DataFrame, frequent: float = 0.6, least_pages: int = 3) -> DataFrame:
    """``(host, main, template)``: the path of the element with the main text, for pages that don't mark
    articles, and the checksums of text blocks that belong to the host's template.

    Candidates are texts on ``frequent`` of the host's pages, and on ``least_pages`` at least.  Pages that
    consist of candidates for more than half are copies of each other and count as one, others with the same
    longest text too.  A candidate that is as frequent among what then counts is template."""
    arrow = pa.schema([("host", pa.string()), ("token", pa.string()), ("pages", pa.int64()), ("chars", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "texts"):
            sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
            for host, blocks in zip(batch.column("host").to_pylist(), _unpacked(batch)):
                chars = Counter({f"={_sum(text)}": 0 for _, text in blocks})
                if not any(_place(path)[0] for path, _ in blocks):
                    for path, text in (blocks[i] for i in main_blocks(blocks)):
                        chars[""] += len(text)
                        path = path.lstrip("+")
                        while path:
                            chars[path] += len(text)
                            path = path.rpartition("/")[0]
                chars[""] += 0
                for token, n in chars.items():
                    own = sums[host, token]
                    own[0] += 1
                    own[1] += n
            rows = [(*key, *own) for key, own in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, arrow)], schema=arrow)

    tokens = (packed.select("host", "paths", "texts").mapInArrow(count, "host string, token string, pages bigint, chars bigint")
              .groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
              .where(F.col("token").isin("") | F.col("token").startswith("/") | (F.col("pages") >= least_pages)))
    tokens = stored(tokens, "tokens")
    hosts = tokens.where("token = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    often = tokens.where("token <> ''").join(hosts, "host").where(F.col("pages") >= frequent * F.col("all_pages"))
    # the innermost element of the template that holds nearly all text
    holds = F.col("token").startswith("/") & (F.col("chars") >= 0.9 * F.col("all_chars")) & (F.col("all_chars") > 0)
    text = F.when(F.col("token").startswith("="), F.substring("token", 2, 20).cast("long"))
    found = stored(often.groupBy("host").agg(F.max_by("token", F.when(holds, F.length("token"))).alias("main"), F.collect_list(text).alias("candidates")), "candidates")

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "texts"):
            rows = set()
            for host, candidates, blocks in zip(batch.column("host").to_pylist(), batch.column("candidates").to_pylist(), _unpacked(batch)):
                candidates = set(candidates)
                main = [blocks[i][1] for i in main_blocks(blocks)]
                rest = [t for t in main if _sum(t) not in candidates]
                own = _sum(max(rest, key=lambda t: (len(t), t))) if 2 * sum(map(len, rest)) >= sum(map(len, main)) > 0 else -1
                rows |= {(host, token, own) for token in candidates.intersection(_sum(t) for _, t in blocks) | {-1}}
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["host", "token", "content"])

    groups = (packed.join(found.where(F.size("candidates") > 0), "host").select("host", "candidates", "paths", "texts")
              .mapInArrow(regroup, "host string, token bigint, content bigint").distinct().groupBy("host", "token").agg(F.count("*").alias("n")))
    groups = stored(groups, "groups")
    totals = groups.where("token = -1").select("host", F.col("n").alias("all"))
    template = (groups.where("token >= 0").join(totals, "host").where((F.col("n") >= least_pages) & (F.col("n") >= frequent * F.col("all")))
                .groupBy("host").agg(F.collect_list("token").alias("template")))
    return found.select("host", "main").join(template, "host", "left")


def _main_text(blocks: list[tuple[str, str]], main: str | None, template: set[int]) -> str:
    lines, line = [], 0
    for path, text in blocks:
        line += not path.startswith("+")
        lines.append((path, text, line))
    lines = [b for b in lines if _sum(b[1]) not in template or HEADING.search(b[0]) and _place(b[0])[0]] or lines
    lines = [lines[i] for i in main_blocks([b[:2] for b in lines])]
    kept = [b for b in lines if _place(b[0])[0]]
    if 2 * sum(len(b[1]) for b in kept) < sum(len(b[1]) for b in lines):
        kept = [b for b in lines if not main or f"{b[0].lstrip('+')}/".startswith(f"{main}/")] if not kept else lines
    joined: dict[int, list[str]] = defaultdict(list)
    for _, text, line in kept or lines:
        joined[line].append(text)
    return "\n".join(map(" ".join, joined.values()))


def main_text(page: str | None, main: str | None, template: set[int]) -> str:
    """What ``template`` leaves open of a page: its articles if they hold half of that or more, on pages without
    articles the blocks in ``main``, and otherwise all blocks outside adverts and the like."""
    return _main_text(page_blocks(page), main, template)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    White space in a block becomes one space, and blocks are joined by line ends.  A null or empty html
    gives an empty text; pages with a null url share a template."""
    packed = stored(_packed(pages), "blocks")
    templates = stored(host_templates(packed), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "texts"):
            made = [_main_text(blocks, main, set(template or ()))
                    for blocks, main, template in zip(_unpacked(batch), batch.column("main").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(made, pa.string()), pa.array(map(len, made), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (packed.join(templates, "host", "left").select("page_id", "url", "paths", "texts", "main", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint"))


def extract_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
