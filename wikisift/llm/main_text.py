"""Extract the main text of web pages.

Markup decides where it can: menus, headers, footers, sidebars, notices, adverts,
forms, scripts and comments go, and what stands in an article stays. All other
text is judged by its host: the pages' token streams form a suffix array, cut at
RUN tokens, and a block made up of runs that also stand on pages of the host with
another body is boilerplate. Copied pages and quoted sentences therefore stay."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wikisift.llm.common import written

RUN = 8
#: Blocks of so many tokens are prose that can tell which body a page has.
PROSE = 25

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.I | re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
# In an article only an element of these can be boilerplate by its name; others are part of its text.
_BOXES = {"div", "section", "ul", "ol", "dl", "table", "details"}
_NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
_NOISE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_WITHOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with)[_-][\w-]+", re.I)  # says what stands beside the text
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def page_blocks(page: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, bool]]:
    """The page's blocks of text in order, without those that markup calls
    boilerplate, each with whether it stands in an article or a quotation.

    Where all articles lie in elements with names of boilerplate, those elements
    wrap the page: it is read again with their places as wrappers."""
    blocks: list[tuple[str, bool]] = []
    held: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, is it noise, is it an article
    named: list[int] = [-1]  # for each of the stack, its place if its name makes it noise
    around: set[int] = set()
    articles = False

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks.append((text, stack[-1][2]))
        held.clear()

    at = 0
    for m in _TOKEN.finditer(page):
        if not stack[-1][1]:
            held.append(page[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            held.append(" ")
        elif tag not in _INLINE:
            close()
        if tag in _EMPTY:
            continue
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close() if stack[depth][1:] != stack[depth - 1][1:] else None
                    del stack[depth:], named[depth:]
                    break
        elif not m["more"].endswith("/"):
            _, noise, article = stack[-1]
            found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(m["more"])} if m["more"] else {}
            names = " ".join(found[name] for name in ("class", "id", "role") if name in found)
            by_name = bool(names and tag not in ("html", "body", "article", "main") and m.start() not in wrappers
                           and (tag in _BOXES or not article)
                           and _NOISE_NAME.search(_WITHOUT.sub("", names)))
            here = (by_name or tag in _NOISE_TAGS or tag == "header" and not article
                    or "hidden" in found or bool(_HIDDEN.search(found.get("style", ""))))
            if here and not noise:
                close()
            if tag in ("p", "li") and stack[-1][0] == tag:  # left open
                stack.pop(), named.pop()
                _, noise, article = stack[-1]
            if tag in ("article", "main"):
                around.update(named)
                articles |= not (noise or here)
            stack.append((tag, noise or here, article or tag in ("article", "main", "blockquote")))
            named.append(m.start() if by_name else -1)
    if not stack[-1][1]:
        held.append(page[at:])
    close()
    if not articles and not wrappers and around - {-1}:
        return page_blocks(page, frozenset(around))
    return blocks


def page_bodies(blocks: DataFrame) -> DataFrame:
    """(page_id, body) from rows (page_id, host, blocks): equal for copied pages.

    The body is told by the page's longest block of prose, where blocks count less
    the more pages of the host have them; without prose, by all of its text."""
    text = F.col("blocks.text")
    prose = F.filter(F.transform(text, lambda t: F.struct(F.xxhash64(t).alias("block"), F.size(F.split(t, " ")).alias("n"))),
                     lambda b: b["n"] >= PROSE)
    pages = blocks.select("page_id", "host", F.xxhash64(text).alias("whole"), F.array_distinct(prose).alias("prose"))
    each = pages.select("page_id", "host", F.explode("prose").alias("b")).select("page_id", "host", "b.*")
    often = each.groupBy("host", "block").agg(F.count(F.lit(1)).alias("pages"))
    best = each.join(often, ["host", "block"]).groupBy("page_id") \
        .agg(F.max(F.struct(F.col("n") / F.sqrt("pages"), "block")).alias("best"))
    return pages.join(best, "page_id", "left").groupBy("page_id") \
        .agg(F.min(F.coalesce("best.block", "whole")).alias("body"))


def main_text(pages: DataFrame, run: int = RUN) -> DataFrame:
    """(page_id, url, text, n_chars) for every page. White space inside a block
    is one space, blocks are joined by line breaks. Null and empty pages, and
    pages that are all boilerplate, have an empty text. Pages without a host in
    their url are compared with each other."""
    block = "struct<text: string, sure: boolean, start: int>"

    def parse(batches):
        for batch in batches:
            parsed = []
            for page in batch.column(2):
                at, blocks = 0, []
                for text, sure in page_blocks(page.as_py() or ""):
                    blocks.append({"text": text, "sure": sure, "start": at})
                    at += 0 if sure else text.count(" ") + 1
                parsed.append(blocks)
            kind = pa.list_(pa.struct([("text", pa.string()), ("sure", pa.bool_()), ("start", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parsed, kind)],
                                             ["page_id", "url", "blocks"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    parsed = written(pages.mapInArrow(parse, f"page_id long, url string, blocks array<{block}>"), "page-blocks")
    doubtful = F.filter("blocks", lambda b: ~b["sure"])
    tokens = F.flatten(F.transform(doubtful, lambda b: F.split(b["text"], " ")))
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    open_pages = parsed.where(F.size(doubtful) > 0).withColumn("host", host)
    streams = open_pages.select("page_id", "host", tokens.alias("tokens")).join(page_bodies(open_pages), "page_id")
    starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - run, F.lit(0)))
    suffixes = streams.select("page_id", "host", "body", "tokens", F.explode(starts).alias("start")) \
        .select("page_id", "host", "body", "start", F.array_join(F.slice("tokens", F.col("start") + 1, run), " ").alias("suffix"))
    repeated = suffixes.groupBy("host", "suffix").agg(F.min("body").alias("a"), F.max("body").alias("b")) \
        .where("a < b").select("host", "suffix")
    covered = suffixes.join(repeated, ["host", "suffix"]).groupBy("page_id").agg(F.collect_set("start").alias("covered"))

    def kept(b):
        unique = F.filter(F.split(b["text"], " "), lambda _, i: ~F.exists(
            "covered", lambda s: (s <= b["start"] + i) & (b["start"] + i < s + run)))
        quoted = F.size(unique) * 5 > F.size(F.split(b["text"], " "))  # a run within a text of its own
        return F.when(b["sure"] | F.col("covered").isNull() | quoted, b["text"]).otherwise(F.array_join(unique, " "))

    text = F.array_join(F.filter(F.transform("blocks", kept), lambda t: t != ""), "\n")
    judged = parsed.where(F.size(doubtful) > 0).join(covered, "page_id", "left")
    settled = parsed.where(F.size(doubtful) == 0)  # markup decided on all blocks: no need to move them
    return judged.select("page_id", "url", text.alias("text")) \
        .unionByName(settled.select("page_id", "url", F.array_join("blocks.text", "\n").alias("text"))) \
        .withColumn("n_chars", F.length("text").cast("long"))
