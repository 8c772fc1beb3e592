"""The main text of web pages, found through the templates that pages of one host share.

Pages of a host come from few templates, so what belongs to the template stands in all of them alike.
``deduce_templates`` counts tokens per host: elements, told apart by their path
from the root, and blocks of text.  Tokens with the same occurrences in every page (an
equivalence class) come from the same piece of template, and classes nest as
their elements do.  Between them lie the slots that the pages fill.  From each
host's nested classes follow

* ``main``: the innermost element that holds the slots of the article, and
* ``fixed``: texts inside it that are part of the template, such as notices.

``extract_text`` then reads every page: the blocks inside ``main``, without the
fixed texts and without elements whose tag, role or class name says that they are
menus, headers, footers, sidebars, notices, adverts, forms or comments.  A page without
its host's ``main``, or whose host has no other pages, is its own template.

A null or empty page gives an empty text, a page cut off in the middle gives
what is there, and pages without a readable address count as one host.
Repeated pages are read one by one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from sluice.llm.common import fresh_name, small, stored
from sluice.session import load_table

# Markup: comments, elements whose content is no text, tags, declarations.  Each runs to the end of the page if it never closes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|iframe|svg|title)\b(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
TELLING = re.compile(r"\b(?:class|id|role|hidden)\b", re.I)  # attributes that say what an element is for
ATTRIBUTE = re.compile(r"([^\s=/]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)|([^\s=/]+)")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
# Elements that hold several blocks, and may hold the article.
CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
# A start tag on the left ends open elements on the right, as every block's does open paragraphs and the head,
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# but none beyond these.
SCOPES = frozenset("article aside blockquote body center details div dl fieldset footer form header main nav ol section table ul".split())
# Elements that are never part of an article.
ASIDE = frozenset("aside button dialog footer form head label menu nav select".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in the class or id of such elements.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertisements advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer form gdpr login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promoted promotion recommended related reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget".split())
HEAD_WORDS = frozenset("header masthead topbar".split())  # these too, unless they stand in the article
CONTENT_WORDS = frozenset("body content has no with without".split())  # beside these, the words above say nothing

SHARE = 0.8  # of the text that an element must hold to stand for the one around it
COMMON = 0.5  # of a host's pages that a token of its template stands in
TEMPLATE_PAGES = 8  # pages that must agree before a text counts as part of the template
ROOT = 0


class Element(NamedTuple):
    tag: str
    role: int  # the path to its container: tags and class names from the root
    aside: bool
    article: bool
    linked: bool
    title: bool


class Block(NamedTuple):
    roles: tuple[int, ...]  # of the containers around it, outermost first
    text: str
    plain: int  # characters outside links
    title: bool


class Token(NamedTuple):
    """A container or a text of a page or, summed up, of a host's pages."""

    token: int
    around: int  # the role of the container around it
    is_text: bool
    article: bool
    mark: int  # stands for the token's occurrences, page by page
    pages: int
    plain: int
    titles: int  # characters in first-level headings


@lru_cache(1 << 16)
def digest(*parts: object) -> int:
    """A 64-bit number that stands for ``parts``."""
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1 << 14)
def _element(tag: str, attributes: str, around: Element) -> Element:
    """The element that a start tag opens."""
    named = {(match[1] or match[3]).lower(): (match[2] or "").strip("\"'") for match in ATTRIBUTE.finditer(attributes)}
    names = sorted({re.sub(r"\d+", "", name) for name in f"{named.get('class', '')} {named.get('id', '')}".split()})
    article = around.article or tag in ("article", "main") or named.get("role") in ("article", "main")
    aside = around.aside or tag in ASIDE or tag == "header" and not article or named.get("role", "").lower() in ASIDE_ROLES \
        or "hidden" in named or named.get("aria-hidden") == "true"
    if not aside and tag not in ("html", "body", "main"):
        for name in names:
            words = {word.lower() for word in WORD.findall(name)}
            if words & (ASIDE_WORDS if article else ASIDE_WORDS | HEAD_WORDS) and not words & CONTENT_WORDS:
                aside = True
    role = digest(around.role, tag, *names) if tag in CONTAINERS else around.role
    return Element(tag, role, aside, article, around.linked or tag == "a", around.title or tag == "h1")


def read_blocks(html: str) -> tuple[list[Block], dict[int, tuple[int, bool, int]]]:
    """A page's text blocks in order, and its containers by role: the role around it, whether it is an article, and its count.

    Elements beside the article, and all in them, are left out.
    """
    stack = [Element("", ROOT, False, False, False, False)]
    blocks, containers, pieces, linked = [], {ROOT: (ROOT, False, 1)}, [], 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            roles = dict.fromkeys(element.role for element in stack)
            blocks.append(Block(tuple(roles), text, max(len(text) - linked, 0), stack[-1].title))
        pieces.clear()
        linked = 0

    at = 0
    for match in MARKUP.finditer(html):
        text, at, top = html[at: match.start()], match.end(), stack[-1]
        if text and not top.aside:
            pieces.append(unescape(text))
            if top.linked:
                linked += len(pieces[-1])
        end, tag, attributes = match["end"], (match["tag"] or "").lower(), match["attributes"]
        if end:
            depth = len(stack) - 1
            while depth and stack[depth].tag != tag:
                depth -= 1
            if depth:
                if pieces and any(element.tag not in INLINE for element in stack[depth:]):
                    finish()
                del stack[depth:]
        elif tag == "br":
            pieces.append(" ")
        elif tag:
            if tag not in INLINE:
                if pieces:
                    finish()
                ended = ("p", "head", *ENDS.get(tag, ()))
                for n in range(len(stack) - 1, 0, -1):
                    if stack[n].tag in SCOPES:
                        break
                    if stack[n].tag in ended:
                        del stack[n:]
            if tag not in VOID:
                inner = _element(tag, attributes if TELLING.search(attributes) else "", stack[-1])
                if tag in CONTAINERS and not inner.aside:
                    _, _, seen = containers.get(inner.role, (0, False, 0))
                    containers[inner.role] = stack[-1].role, tag in ("article", "main"), seen + 1
                stack.append(inner)
    if not stack[-1].aside:
        pieces.append(unescape(html[at:]))
    finish()
    return blocks, containers


def text_token(block: Block) -> int:
    return digest(block.roles[-1], block.text)


def page_tokens(html: str) -> list[Token]:
    """The page's containers and texts, each with what it holds and a mark of how often the page has it."""
    blocks, containers = read_blocks(html)
    page = digest(html)
    plain, titles, texts = defaultdict(int), defaultdict(int), defaultdict(list)
    for block in blocks:
        texts[text_token(block)].append(block)
        for role in block.roles:
            plain[role] += block.plain
            titles[role] += len(block.text) * block.title
    # marks are added up over a host's pages: 31 bits leave room for billions
    return [Token(role, around, False, article, digest(page, seen) & 0x7FFFFFFF, 1, plain[role], titles[role])
            for role, (around, article, seen) in containers.items()] + \
        [Token(token, same[0].roles[-1], True, False, digest(page, len(same)) & 0x7FFFFFFF, 1, sum(block.plain for block in same), len(same[0].text) * same[0].title)
         for token, same in texts.items()]


def choose_slots(tokens: list[Token]) -> tuple[int, list[int]]:
    """``main`` and ``fixed`` of a template, from the tokens that are common in its pages."""
    containers = {token.token: token for token in tokens if not token.is_text}
    inside = defaultdict(list)
    for token in containers.values():
        if token.token != ROOT:
            inside[token.around].append(token)

    def outermost_articles(role: int) -> Iterator[Token]:
        for token in inside[role]:
            yield from [token] if token.article else outermost_articles(token.token)

    main = containers[ROOT]
    while True:
        articles = list(outermost_articles(main.token))
        # a marked article is believed as long as it is the only one; other containers must hold nearly all text and the title
        if len(articles) == 1 and (not main.article or articles[0].plain >= SHARE * main.plain and articles[0].titles == main.titles):
            main = articles[0]
            continue
        fuller = [token for token in inside[main.token] if token.plain >= SHARE * main.plain > 0 and token.titles == main.titles]
        if main.article or articles or not fuller:
            break
        main = fuller[0]

    def enclosing(token: Token) -> Iterator[Token]:
        while token.around in containers:
            token = containers[token.around]
            yield token
            if token.token in (main.token, ROOT):
                return

    fixed = []
    for token in tokens:
        if token.is_text and token.pages >= TEMPLATE_PAGES and not token.titles:
            around = list(enclosing(token))
            if around and around[-1].token == main.token and any((token.mark, token.pages) == (outer.mark, outer.pages) for outer in around):
                fixed.append(token)
    # where nearly all text is the same, the pages are copies of one another
    if sum(token.plain for token in fixed) > (1 - SHARE) * main.plain:
        fixed = []
    return main.token, sorted(token.token for token in fixed)


def main_text(html: str, main: int | None, fixed: list[int] | None) -> str:
    """The text of a page's slots in ``main``, one line per block."""
    blocks, containers = read_blocks(html)
    if main not in containers:
        main, fixed = choose_slots(page_tokens(html))
    fixed = frozenset(fixed or ())
    return "\n".join(block.text for block in blocks if main in block.roles and text_token(block) not in fixed)


def host_of(url: Column) -> Column:
    """The host name of an address, or an empty text."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


TOKEN_SCHEMA = "host string, token long, around long, is_text boolean, article boolean, mark long, pages long, plain long, titles long"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of a task's pages, summed up per host within each batch."""
    for batch in batches:
        sums = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            for token in page_tokens(html.as_py()):
                key = host, token.token
                held = sums.get(key)
                sums[key] = token if held is None else token._replace(
                    article=held.article or token.article, mark=held.mark + token.mark, pages=held.pages + 1,
                    plain=held.plain + token.plain, titles=held.titles + token.titles)
        rows = [(host, *token) for (host, _), token in sums.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("host", *Token._fields), row)) for row in rows],
                                         pa.schema([("host", pa.string()), ("token", pa.int64()), ("around", pa.int64()), ("is_text", pa.bool_()),
                                                    ("article", pa.bool_()), *((name, pa.int64()) for name in Token._fields[4:])]))


@F.arrow_udf(StructType().add("main", LongType()).add("fixed", ArrayType(LongType())))
def _slots(templates: pa.Array) -> pa.Array:
    found = [choose_slots([Token(**token) for token in tokens]) for tokens in templates.to_pylist()]
    return pa.array([{"main": main, "fixed": fixed} for main, fixed in found], pa.struct([("main", pa.int64()), ("fixed", pa.list_(pa.int64()))]))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array, mains: pa.Array, fixed: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py() or "", main.as_py(), texts.as_py()) for page, main, texts in zip(pages, mains, fixed)), pa.string())


def deduce_templates(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """The template of every host: ``host``, ``main`` and ``fixed``."""
    held = pages.where(F.length(html_column) > 0).select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    first = [F.first(name).alias(name) for name in ("around", "is_text")]
    sums = [F.sum(name).alias(name) for name in ("mark", "pages", "plain", "titles")]
    tokens = stored(held.mapInArrow(_tokens, TOKEN_SCHEMA).groupBy("host", "token").agg(*first, F.bool_or("article").alias("article"), *sums), "page-tokens")
    sizes = small(stored(tokens.where(F.col("token") == ROOT).select("host", F.col("pages").alias("all_pages")), "host-sizes"))
    # at most a few times as many tokens as an average page of the host has
    common = tokens.join(sizes, "host").where(F.col("pages") >= COMMON * F.col("all_pages"))
    template = common.groupBy("host").agg(F.collect_list(F.struct(*Token._fields)).alias("tokens"))
    return template.select("host", _slots("tokens").alias("slots")).select("host", "slots.main", "slots.fixed")


def extract_text(pages: DataFrame, url_column: str, html_column: str, name: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in the column ``name``."""
    host, main, fixed = (fresh_name(part) for part in ("host", "main", "fixed"))
    templates = small(stored(deduce_templates(pages, url_column, html_column).toDF(host, main, fixed), "page-templates"))
    found = pages.join(templates, host_of(F.col(url_column)) == F.col(host), "left")
    kept = [F.col(f"`{column}`") for column in pages.columns if column != name]
    return found.select(*kept, _main_texts(html_column, main, fixed).alias(name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, "url", "html").select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
