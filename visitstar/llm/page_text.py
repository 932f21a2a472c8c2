"""Main text of web pages, by structure and by comparison with the nearest page.

Pages of a site repeat their menus, notices and footers. Each page is compared with the
other page of its host whose URL path is nearest, copies of a page being one: their text
lines are aligned by a longest common subsequence, and lines that both share are
boilerplate. This decides on all parts that the markup leaves open: those in no article,
and those in one whose name only has to do with menus, adverts and the like, such as
"related-work" or "share-links". What is plainly article text is never deleted
that way, since neighbours may quote the same passage, and what is plainly a menu, advert,
form or comment is never kept. A part called "sidebar" and a form may also stand around a
whole article; the text they hold tells those.
"""

from __future__ import annotations

import bisect
import hashlib
import html
import math
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import stable_row_ids
from ..operators.sizing import broadcast_checked, materialize
from .common import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
# Elements whose content is text of no markup, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "noembed", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line; every other tag starts a new one.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
PAGE = {"html", "body"}
ARTICLE = {"article", "main"}
BESIDE = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "head"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Whole class, id and role names of parts beside the article.
BESIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookies", "disqus_thread", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "respond", "share", "sharing", "sidebar",
    "signup", "social", "sponsored", "subscribe", "toolbar",
}
# Longer names with such a word stand for boilerplate ("site-menu") and for article text ("related-work") alike.
VAGUE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{'|'.join(sorted(BESIDE_NAMES | {'cookie', 'widget', 'widgets'}))})(?=$|[\s_-])")
NAMING = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
SPACE = re.compile(r"\s+")

FREE, IN_ARTICLE, IS_BESIDE, VAGUE = 0, 1, 2, 3


def page_lines(source: str) -> list[tuple[int, str]]:
    """Text lines of a page in order, each with where it stands: free, article or beside it.

    Vaguely named parts outside the article are beside it, and free on a page without one.

    A form or an element with one of the ``BESIDE_NAMES`` does not count as beside the article
    when it holds an article longer than all article text outside such parts, nor does a
    form with most of the page's text.
    """
    lines = _unwrapped_lines(source)
    vague = IS_BESIDE if any(place == IN_ARTICLE for place, _ in lines) else FREE
    return [(vague if place == VAGUE else place, text) for place, text in lines]


def _unwrapped_lines(source: str) -> list[tuple[int, str]]:
    """Lines of a page, once all wrappers of its article are known."""
    wrappers: set[int] = set()
    while True:
        lines, hidden = _placed_lines(source, wrappers)
        if not hidden:
            return lines
        article = sum(len(text) for place, text in lines if place == IN_ARTICLE)
        half = sum(len(text) for _, text in lines) / 2
        # An article that is itself named, such as a comment, counts only where there is no other.
        least = {"article": article, "named": 0 if not article else math.inf, "form": half if not article else math.inf}
        longer = [h for h in hidden if h[1] > least[h[0]]]
        if not longer:
            return lines
        # Of articles with equal text the innermost stands first.
        _, _, around = max(longer, key=lambda h: (h[0] == "article", h[0] == "named", h[1]))
        while around:
            at, around = around
            wrappers.add(at)


def _placed_lines(source: str, wrappers: set[int]) -> tuple[list[tuple[int, str]], list[tuple[str, int, tuple]]]:
    """Lines of a page, and kind, text length and surroundings of articles and forms beside the article.

    Surroundings are linked from the inside out, each part known by the end of its tag;
    parts in ``wrappers`` count as plain. Unclosed and crossing tags are tolerated: an end
    tag closes the nearest open element of its name and all inside it, or nothing.
    """
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int, tuple | None]] = []
    watched: list[tuple[int, str, int, tuple]] = []
    hidden: list[tuple[str, int, tuple]] = []
    place, at, length = FREE, 0, 0
    # Parts that may be wrappers, or None inside one that is beside the article for certain.
    around: tuple | None = ()

    def close(depth: int) -> None:
        while watched and watched[-1][0] >= depth:
            _, kind, begin, outside = watched.pop()
            hidden.append((kind, length - begin, outside))

    def flush() -> None:
        nonlocal length
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            length += len(text)
            lines.append((place, text))

    while match := TAG.search(source, at):
        parts.append(source[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        if match[1]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                outside = open_tags[depth][1]
                if outside != place:
                    flush()
                place, around = outside, open_tags[depth][2]
                close(depth)
                del open_tags[depth:]
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in VOID and not match[3].endswith("/"):
            named = " ".join(filter(None, (x for found in NAMING.findall(match[3]) for x in found))).lower()
            certain = BESIDE_NAMES.intersection(named.split()) if name not in HEADINGS else set()
            inner, inside, kind = place, around, ""
            if around is not None:
                if (name == "header" or "header" in certain) and any(tag in ARTICLE for tag, _, _ in open_tags):
                    certain = certain - {"header"}  # an article's own header has its title
                elif name in BESIDE:
                    inner, inside = IS_BESIDE, None
                if inside is None:
                    pass
                elif name not in PAGE and at not in wrappers and (name == "form" or certain):
                    inner, inside = IS_BESIDE, (at, around)
                    kind = "named" if name in ARTICLE else "form" if name == "form" and not around else ""
                elif name in ARTICLE:
                    inner, kind = (IS_BESIDE, "article") if around else (IN_ARTICLE, "")
                elif name not in PAGE and not around and VAGUE_NAMES.search(named):
                    inner = FREE if any(tag in ARTICLE for tag, _, _ in open_tags) else VAGUE
            if inner != place:
                flush()
            # Only the innermost open paragraph matters, so unclosed ones do not pile up.
            if name != "p" or not open_tags or open_tags[-1][0] != "p":
                if kind:
                    watched.append((len(open_tags), kind, length, inside))
                open_tags.append((name, place, around))
            place, around = inner, inside
    parts.append(source[at:])
    flush()
    close(0)
    return lines, hidden


def shared_lines(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    where: dict[int, list[int]] = {}
    for j in range(len(other) - 1, -1, -1):
        where.setdefault(other[j], []).append(j)
    # Longest increasing run of places in ``other``; each match remembers the one before.
    ends: list[int] = []
    last: list[tuple] = []
    for i, value in enumerate(own):
        for j in where.get(value, ()):
            k = bisect.bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    found, link = [], last[-1] if last else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _boilerplate(pages: DataFrame, id_col: str) -> DataFrame:
    """``page_key`` and the free ``lines`` that each page shares with its nearest neighbour."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, contents = [], []
            for value in batch.column("html"):
                every = page_lines(value.as_py())
                contents.append(hashlib.blake2b("\n".join(f"{p}{t}" for p, t in every).encode(), digest_size=16).digest())
                # Article lines are never deleted, so they need no comparison.
                found = [(p, t) for p, t in every if p != IN_ARTICLE]
                free = any(p == FREE for p, _ in found)
                hashes.append([zlib.crc32(t.encode()) << 2 | p for p, t in found] if free else [])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("page_key", "host", "path")), pa.array(contents, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["page_key", "host", "path", "content", "hashes"],
            )

    address = F.regexp_replace("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    keyed = pages.select(
        "page_key", F.lower(F.substring_index(address, "/", 1)).alias("host"), F.regexp_replace(address, "^[^/]*", "").alias("path"), "html"
    )
    outlined = materialize(
        keyed.mapInArrow(outline, "page_key bigint, host string, path string, content binary, hashes array<bigint>").where(F.size("hashes") > 0)
    )
    # Copies tell nothing about each other, so all copies on a host stand at the first path.
    distinct = outlined.groupBy("host", "content").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"))
    ranked = stable_row_ids(distinct, [F.col("host"), F.col("path"), F.col("content")], "place")

    def neighbour(step: int, name: str) -> DataFrame:
        return ranked.select((F.col("place") + step).alias("place"), F.struct("host", "path", "hashes").alias(name))

    both = ranked.join(neighbour(1, "before"), "place", "left").join(neighbour(-1, "after"), "place", "left")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def common(a: str, b: str) -> int:
            x, y = a.split("/"), b.split("/")
            return next((i for i, (s, t) in enumerate(zip(x, y)) if s != t), min(len(x), len(y)))

        for batch in batches:
            hosts, contents, lines = [], [], []
            for row in batch.to_pylist():
                near = [n for n in (row["before"], row["after"]) if n and n["host"] == row["host"]]
                if not near:
                    continue
                nearest = max(near, key=lambda n: common(n["path"], row["path"]))
                free = [i for i in shared_lines(row["hashes"], nearest["hashes"]) if row["hashes"][i] & 3 == FREE]
                if free:
                    hosts.append(row["host"])
                    contents.append(row["content"])
                    lines.append(free)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(contents, pa.binary()), pa.array(lines, pa.list_(pa.int32()))],
                names=["host", "content", "lines"],
            )

    shared = both.select("host", "path", "content", "hashes", "before", "after").mapInArrow(
        compare, "host string, content binary, lines array<int>"
    )
    return materialize(
        outlined.select("page_key", "host", "content").dropDuplicates(["page_key"]).join(shared, ["host", "content"]).select("page_key", "lines")
    )


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` for every row of ``pages``.

    Blocks are joined by a line break, white space inside a block is one space. Null or
    empty html gives an empty text. Pages without a URL share the empty host. Pages of a host
    whose lines are all equal are copies, and get the same text.
    """
    source = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("raw_url"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("page_key", F.xxhash64("id", "url", "html"))
    deletions = _boilerplate(source, id_col).withColumnRenamed("page_key", "deleted_key")
    joined = source.join(
        broadcast_checked(deletions, what="pages with shared lines"), F.col("page_key") == F.col("deleted_key"), "left"
    ).select("id", "raw_url", "html", "lines")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source_html, deleted in zip(batch.column("html"), batch.column("lines")):
                gone = set(deleted.as_py() or ())
                kept, outside = [], 0
                for place, text in page_lines(source_html.as_py()):
                    if place == IN_ARTICLE:
                        kept.append(text)
                        continue
                    if place == FREE and outside not in gone:
                        kept.append(text)
                    outside += 1
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("raw_url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_col, url_col, "text", "n_chars"],
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(extract, f"`{id_col}` {id_type}, `{url_col}` string, text string, n_chars bigint")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every raw web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
