"""Main text of web pages by removing what a site repeats on its pages.

Every element subtree of a page is hashed.  Spark counts on how many different pages
of a host each subtree occurs; those on a good part of them are the site's template and
are deleted.  A marked article, what it holds and what it stands in never count: a site
may post one article on many pages.  Elements that announce themselves as
navigation, adverts, forms, comments and the like go too, because a notice may be
new on every page and a small site has too few pages to count.  What a name says is
passed over where the element holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|([^<]+|<)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
TELLING = re.compile(r"(?i)class|id|role|itemprop|hidden|style").search
SPACES = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: What an element of the key's kind closes when it opens without an end tag before it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
NEVER_TEXT = frozenset("head script style noscript template title nav aside footer button select textarea input iframe object svg canvas dialog menu "
                       "noembed noframes audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words of a class or id that announce something other than the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
                  "newsletter subscribe subscription signup login sidebar rail menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment "
                  "comments disqus replies related recommended share sharing social widget popup modal overlay pagination pager skip toolbar".split())
ARTICLE_MARKS = frozenset("articlebody article-body article-content entry-content post-content post-body story-body main-content maincontent".split())
#: Names that begin so tell what a page has or is filed under, not what the element is.
ABOUT = re.compile(r"(?:has|no|with|without|category|tag)[-_]").match


class Element:
    """``dropped`` is 2 for what is never main text, 1 for what only its name says isn't."""

    __slots__ = ("tag", "dropped", "article", "holds_article", "parts", "at")

    def __init__(self, tag: str, dropped: int, article: bool, at: int):
        self.tag, self.dropped, self.article, self.at, self.parts = tag, dropped, article, at, []
        self.holds_article = article


def _kind(tag: str, attributes: str, in_article: bool) -> tuple[int, bool]:
    """Whether an element is dropped for what it says it is, and whether it opens the article."""
    if tag in NEVER_TEXT or tag == "header" and not in_article:
        return 2, False
    if not TELLING(attributes):
        return int(tag == "form"), tag in ("article", "main")
    found = {k.lower(): html.unescape(v.strip("\"'")).lower() for k, v in ATTRIBUTE.findall(attributes)}
    names = [n for n in f"{found.get('class', '')} {found.get('id', '')}".split() if not ABOUT(n)]
    role = found.get("role", "")
    opens = tag in ("article", "main") or role in ("main", "article") or "articlebody" in found.get("itemprop", "") or not ARTICLE_MARKS.isdisjoint(names)
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    if role in ROLES or hidden:
        return 2, opens
    # An article's names often list its topics, so only a whole name counts there.
    parts = names if tag == "article" else [part for n in names for part in re.split(r"[-_]+", n)]
    marked = not MARKS.isdisjoint(parts) and tag not in ("html", "body", "main")
    return int(marked or tag == "form" or role == "form"), opens


class Page:
    """The parsed page: for each element, in the order of their start tags, the number of the one
    around it (-1: none), how it is dropped, whether it opens an article, the hash of its subtree and
    whether that may count as template; and the text ``blocks``, each with the number of its element."""

    def __init__(self) -> None:
        self.around: list[int] = []
        self.dropped: list[int] = []
        self.article: list[bool] = []
        self.forms: set[int] = set()
        self.subtrees: list[tuple[int, bool]] = []
        self.blocks: list[tuple[str, int]] = []


def parse(text: str) -> Page:
    page, stack, words_before = Page(), [Element("", 0, False, -1)], []
    articles, still_open = 0, Counter()

    def flush() -> None:
        if words_before:
            if words := SPACES.sub(" ", html.unescape("".join(words_before))).strip():
                page.blocks.append((words, stack[-1].at))
                stack[-1].parts.append(words)
            words_before.clear()

    def close(depth: int) -> None:
        nonlocal articles
        while len(stack) > depth:
            e = stack.pop()
            still_open[e.tag] -= 1
            articles -= e.article
            digest = blake2b("\x00".join([e.tag, *e.parts]).encode("utf-8", "replace"), digest_size=8).digest()
            page.subtrees[e.at] = (int.from_bytes(digest, "little", signed=True), bool(e.parts) and not e.holds_article and not articles)
            stack[-1].holds_article |= e.holds_article
            if e.parts:
                stack[-1].parts.append(digest.hex())

    muted = ""  # the inline element whose text is passed over, inside a block that goes on
    depth_muted, at, end = 0, 0, len(text)
    while at < end:
        m = TOKEN.match(text, at)
        at = m.end()
        if m[7]:
            if not muted:
                words_before.append(m[7])
            continue
        slash, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if muted and tag == muted:
            depth_muted += -1 if slash else 1
            muted = muted if depth_muted else ""
            continue
        if slash and tag in INLINE:
            continue
        if slash:
            muted = ""
            if still_open[tag] > 0:
                flush()
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        if tag in RAW:
            ending = re.compile(f"</{tag}", re.I).search(text, at)
            at = ending.start() if ending else end
            if ending:
                at = text.find(">", at) + 1 or end
            continue
        if tag in VOID:
            words_before.append(" ")
            if tag not in INLINE:
                flush()
            continue
        dropped, article = _kind(tag, attributes, articles > 0)
        if tag in INLINE:
            if dropped and not muted:
                muted, depth_muted = tag, 1
            continue
        flush()
        while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in CLOSES.get(tag, ())):
            close(len(stack) - 1)
        e = Element(tag, dropped, article, len(page.subtrees))
        page.around.append(stack[-1].at)
        page.dropped.append(dropped)
        page.article.append(article)
        page.subtrees.append((0, False))
        if tag == "form":
            page.forms.add(e.at)
        stack.append(e)
        still_open[tag] += 1
        articles += article
    flush()
    close(1)
    return page


def _kept(page: Page, template: frozenset[int], spared: set[int]) -> list[tuple[str, bool]]:
    """The blocks outside dropped and template elements, and whether each stands in an article."""
    out, inside = [False] * (len(page.around) + 1), [False] * (len(page.around) + 1)  # the last stands for "no element"
    for i, around in enumerate(page.around):
        digest, countable = page.subtrees[i]
        out[i] = out[around] or page.dropped[i] > (i in spared) or countable and digest in template
        inside[i] = inside[around] or page.article[i]
    return [(words, inside[at]) for words, at in page.blocks if not out[at]]


def _holding_most(page: Page, article_inside: bool) -> set[int]:
    """Elements dropped for their name alone that hold over half of the page's text outside of what is
    never main text; with ``article_inside`` only forms and those with an undropped article in them."""
    n = len(page.around)
    never, size, holds = [False] * (n + 1), [0] * (n + 1), [False] * (n + 1)
    for i, around in enumerate(page.around):
        never[i] = never[around] or page.dropped[i] == 2
    for words, at in page.blocks:
        size[at] += 0 if never[at] else len(words)
    for i in range(n - 1, -1, -1):
        size[page.around[i]] += size[i]
        holds[page.around[i]] |= holds[i] or page.article[i] and not page.dropped[i]
    return {i for i in range(n) if page.dropped[i] == 1 and 2 * size[i] > size[n] and (holds[i] or i in page.forms or not article_inside)}


def main_text(text: str | None, template: frozenset[int] = frozenset(), share: float = 0.4) -> str:
    """The blocks that are neither dropped nor in a template subtree, joined by line breaks.

    Where marked articles hold at least ``share`` of that text, only they count; where they hold less they
    are cards that point to other pages, and the rest counts.
    """
    if not text:
        return ""
    page = parse(text)
    names_say = 1 in page.dropped
    kept = _kept(page, template, _holding_most(page, True) if names_say else set())
    if not kept and names_say:
        kept = _kept(page, template, _holding_most(page, False))
    in_articles = sum(len(words) for words, article in kept if article)
    wanted = in_articles > 0 and in_articles >= share * sum(len(words) for words, _ in kept)
    return "\n".join(words for words, article in kept if article == wanted)


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, share: float = 0.1) -> DataFrame:
    """``host`` and ``template``, the hashes of subtrees on at least ``share`` of the host's different pages.

    A few pages may share something by chance, so a subtree on n of m pages has the share (n - 2) / (m + 8):
    on a small site it takes four pages alike, and the correction fades as the site grows.  Copies of one
    page count once.  No host has more templates than its average page has subtrees, divided by ``share``.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for name, text in zip(b["host"], b["html"], strict=True):
                if text:
                    whole = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                    # The row without a subtree counts the page itself.
                    rows += [(name, digest, whole) for digest in {None, *(d for d, countable in parse(text).subtrees if countable)}]
            yield pd.DataFrame(rows, columns=["host", "subtree", "page"], dtype=object)

    found = pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(hashes, "host string, subtree bigint, page bigint")
    counts = stored(found.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where("n > 2"), "subtrees")
    sites = counts.where("subtree IS NULL").select("host", F.col("n").alias("pages"))
    common = counts.where("subtree IS NOT NULL").join(sites, "host").where((F.col("n") - 2) / (F.col("pages") + 8) >= share)
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame, share: float = 0.1) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null or empty html gives an empty text; pages without a host share one template.
    """
    # Stored, so that Spark knows the templates' size and sends them to all tasks only if they are small.
    templates = stored(site_templates(pages, share), "templates")
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(templates, "host", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, frozenset[int]] = {}
        for b in batches:
            texts = []
            for name, page, template in zip(b["host"], b["html"], b["template"], strict=True):
                if name not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[name] = frozenset() if template is None else frozenset(template.tolist())
                texts.append(main_text(page, known[name]))
            yield b[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"page_id {id_type}, url string, text string, n_chars bigint")
