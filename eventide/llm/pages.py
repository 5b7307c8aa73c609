"""Main text of web pages by template deduction from pages of the same host.

Tokens are the elements and the text blocks of a page, each with the elements it lies in. Tokens that occur
equally often on the same pages of a host form an equivalence class. Classes with elements found on most of
its pages are the host's template. Its elements cut a page into slots: the text is what fills the slot with most of
the host's text, without the template's own blocks, menus and other page furniture.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import slices
from eventide.session import written

LEAST_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S | re.I)
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_FURNITURE = {"head", "nav", "footer", "aside", "form", "header", "menu", "dialog", "button", "select", "iframe"}
_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?\b(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|alert|popup|modal|menu|nav\w*"
    r"|breadcrumbs?|sidebar|footer|header|comments?|replies|disqus|related|share|social|newsletter|subscribe|complementary|contentinfo)\b", re.I)
# Inside an article only whole names count: a "market-share" is no share button.
_ARTICLE_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?|(?=\S))(?:ads?|advert\w*|banner|promo|sponsored|cookies?|consent|notice|alert|popup|modal|menu|nav|navigation"
    r"|breadcrumbs?|sidebar|footer|comments?|replies|disqus|related|share|social|newsletter|subscribe|complementary|contentinfo"
    r"|(?:advert|cookie|comments?|sidebar|newsletter)[-_][\w-]+)(?=[\s\"'>/]|\Z)", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ARTICLE = re.compile(r".*?/(?:article|main)(?=[./]|\Z)[^/]*")

TOKEN_FIELDS = "host string, page long, token long, element string, n long, chars long"


def parsed(page: str | None) -> tuple[list[str], list[tuple[str, str]]]:
    """Paths of the elements of a page, and its text blocks outside page furniture with the path of each."""
    elements, out, stack, words = [], [], [], []

    def close():
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text and not any(s[1] for s in stack):
            out.append((stack[-1][2] if stack else "", text))

    for raw, end, name, rest, text in _TOKEN.findall(page or ""):
        name = name.lower()
        if text:
            words.append(text)
            continue
        if not name:
            continue
        inside = any(s[0] in ("article", "main") for s in stack)
        named = bool(rest) and bool((_ARTICLE_NAMES if inside else _NAMES).search(rest))
        if name in _INLINE and not named and not (end and stack and stack[-1][0] == name):
            if name == "br":
                words.append(" ")
        elif end:
            close()
            if name in [s[0] for s in stack]:
                while stack.pop()[0] != name:
                    pass
        else:
            close()
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            if name not in _VOID:
                kind = ".".join([name, *"".join(next(iter(_CLASS.findall(rest)), ())).replace("/", " ").split()])
                stack.append((name, name in _FURNITURE and not (name == "header" and inside) or named, f"{stack[-1][2] if stack else ''}/{kind}"))
                elements.append(stack[-1][2])
    close()
    return elements, out


def _number(token: str) -> int:
    return int.from_bytes(blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _within(path: str, element: str) -> bool:
    return path == element or path.startswith(element + "/")


def page_tokens(page: str | None) -> list[tuple[int, str | None, int, int]]:
    """Tokens of a page: number, path of an element, occurrences, and characters of text in it. The whole page is token 0."""
    elements, blocks = parsed(page)
    chars = Counter()
    for path, text in blocks:
        while path:
            chars[path] += len(text)
            path = path.rpartition("/")[0]
    return [(0, "", 1, sum(len(text) for _, text in blocks)), *((_number(e), e, n, chars[e]) for e, n in Counter(elements).items()),
            *((_number(f"{path}>{text}"), None, n, 0) for (path, text), n in Counter(blocks).items())]


def page_text(page: str | None, template: set[int], slot: str | None) -> str:
    """Blocks of the page's text, one a line: those in the slot, else in an article, else all, without the template's."""
    blocks = parsed(page)[1]
    inside = [b for b in blocks if slot and _within(b[0], slot)] or [b for b in blocks if _ARTICLE.match(b[0])] or blocks
    # A host's pages may all be versions of one text, which then looks like its template.
    left = [b for b in inside if _number(f"{b[0]}>{b[1]}") not in template] if template else inside
    return "\n".join(text for _, text in left or inside)


def templates(pages: DataFrame) -> DataFrame:
    """``template`` (numbers of its text blocks) and ``slot`` (path of the element with most text) for each ``host`` of ``html`` pages."""

    def tokens(batches):
        for part in slices(batches, "html"):
            found = [(host, _number(page or ""), *token) for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist())
                     for token in page_tokens(page)]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], [f.split()[0] for f in TOKEN_FIELDS.split(", ")])

    # Equal pages count once. The sum over a token's pages stands for its occurrence vector.
    occurs = pages.mapInArrow(tokens, TOKEN_FIELDS).groupBy("host", "page", "token", "element").agg(F.max("n").alias("n"), F.max("chars").alias("chars"))
    vectors = written(occurs.groupBy("host", "token", "element").agg(
        F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector")
    ).where(F.col("pages") >= LEAST_PAGES), "occurrence-vectors")
    whole = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    frequent = vectors.join(whole, "host").where("2 * pages > all_pages")
    # The whole page is an element too. Of elements with the same text the outermost is the slot.
    slot = F.when(F.col("element").isNotNull() & (2 * F.col("chars") > F.col("all_chars")), F.struct("chars", F.length("element"), "element"))
    classes = frequent.groupBy("host", "vector").agg(
        F.collect_list(F.when(F.col("element").isNull(), F.col("token"))).alias("blocks"), F.count("element").alias("elements"), F.min(slot).alias("slot"))
    return classes.where("elements > 0").groupBy("host").agg(
        F.flatten(F.collect_list("blocks")).alias("template"), F.min("slot")["element"].alias("slot"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text``: the blocks of each page's text, one a line.

    A null or empty page has an empty text. A host's template is deduced from ``LEAST_PAGES`` different pages or
    more. Pages of other hosts give the blocks of their article, or all blocks if they have none.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))

    def extract(batches):
        for part in slices(batches, "html"):
            hosts, texts = {}, []
            for host, page, template, slot in zip(
                    part.column("host").to_pylist(), part.column("html").to_pylist(), part.column("template"), part.column("slot").to_pylist()):
                if host not in hosts:
                    # A slot in an article stands for the article, with its title.
                    article = _ARTICLE.match(slot or "")
                    hosts[host] = set(template.as_py() or ()), article.group() if article else slot
                texts.append(page_text(page, *hosts[host]))
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(written(templates(rows), "templates"), "host", "left").select("key", "url", "html", "host", "template", "slot").mapInArrow(
        extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)
