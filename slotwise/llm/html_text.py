"""Text blocks and element subtrees of an HTML page.

A forgiving single pass over the tags: unclosed and stray tags, cut-off pages
and raw-text elements are handled the way browsers do as far as text and block
boundaries go.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:.*?</(?P=raw)[^>]*>|.*)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z/!?][^>]*+(?:>|$)",
    re.I | re.S,
)
#: Elements that end a text block where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose subtrees are compared between pages.
CONTAINERS = frozenset("aside div dl figure footer form header menu nav ol section table ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to the main text.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Class or id names that mark page furniture, alone or joined with each other and with ``NAME_PARTS``.
ASIDE_NAMES = frozenset(
    "ad ads adbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how furniture stands. Names with any other word, such as
#: ``has-sidebar`` or ``content-with-sidebar``, can belong to the content as well.
NAME_PARTS = frozenset(
    "area article articles bar block bottom box button buttons container form inner item items left links list main post posts primary right "
    "secondary section site slot top unit user users v wrap wrapper".split()
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARK, _BASE = (1 << 64) - 1, 0x9E3779B97F4A7C15


@dataclass
class Page:
    """``blocks`` in page order, and for every container its subtree hash and the blocks from ``first`` to ``last`` in it."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)


def _is_aside_tag(tag: str, in_article: bool) -> bool:
    return tag in ASIDE_TAGS or (tag == "header" and not in_article)


def _is_aside_name(name: str) -> bool:
    words = set(re.findall("[a-z]+", name))
    return not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | NAME_PARTS


def _is_named_aside(tag: str, attrs: str, in_article: bool) -> bool:
    """Whether class, id or role mark furniture. They never do for the page as a whole or for an article that is not within another."""
    if tag in ("html", "body", "main") or (tag == "article" and not in_article):
        return False
    for name, *values in _NAMES.findall(attrs) if "=" in attrs else ():
        names = "".join(values).lower().split()
        if not ASIDE_ROLES.isdisjoint(names) if name.lower() == "role" else any(map(_is_aside_name, names)):
            return True
    return False


def _add_block(blocks: list[str], parts: list[str]) -> None:
    """Move the collected text to ``blocks``, with white space joined and character references decoded."""
    if parts:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(text)


def visible_blocks(html: str) -> list[str]:
    """All visible text of the page in blocks, menus and other furniture included."""
    blocks: list[str] = []
    parts: list[str] = []
    position = 0
    for match in _TOKEN.finditer(html):
        if match.start() > position:
            parts.append(html[position : match.start()])
        position = match.end()
        tag = match["tag"]
        if tag and (tag := tag.lower()) == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            _add_block(blocks, parts)
    parts.append(html[position:])
    _add_block(blocks, parts)
    return blocks


def read_page(html: str) -> Page:
    """The page's main text in blocks, and its element subtrees.

    Only text of ``article`` or ``main`` elements counts, if the page has any,
    and menus, notices, forms and other furniture are left out. What holds the
    page's first article is no furniture, whatever its name; later articles in
    such elements are comments or related stories.
    """
    page, parts = Page(), []
    wanted = re.search(r"<(?:article|main)\b", html, re.I) is not None
    stack: list[tuple[str, bool, bool, int, int, int]] = []  # tag, aside, article, first block, tokens before, their hash
    asides = articles = tokens = state = position = 0
    open_tags: Counter[str] = Counter()
    found = False

    def close(to: int) -> None:
        nonlocal asides, articles
        while len(stack) > to:
            tag, aside, article, first, before, old = stack.pop()
            open_tags[tag] -= 1
            asides -= aside
            articles -= article
            if tag in CONTAINERS:
                subtree = (state - old * pow(_BASE, tokens - before, 1 << 64)) & _MARK
                page.subtrees.append((subtree, first, len(page.blocks)))

    for match in _TOKEN.finditer(html):
        text = html[position : match.start()]
        position = match.end()
        if text:
            tokens, state = tokens + 1, (state * _BASE + xxhash.xxh64_intdigest(text)) & _MARK
            if not asides and (articles or not wanted):
                parts.append(text)
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        is_block = tag in BLOCKS
        if is_block:
            _add_block(page.blocks, parts)
        if match["end"]:
            # An end tag without its start closes nothing, and isn't looked for.
            for depth in range(len(stack) - 1, -1, -1) if open_tags[tag] else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
        else:
            if is_block and stack and stack[-1][0] == "p":
                close(len(stack) - 1)
            article = tag in ("article", "main")
            aside = _is_aside_tag(tag, articles > 0) or _is_named_aside(tag, match["attrs"], articles > 0)
            if article and not found:
                stack = [(name, was and _is_aside_tag(name, False), *rest) for name, was, *rest in stack]
                asides = sum(entry[1] for entry in stack)
                found = not asides
            if (aside or article or tag in CONTAINERS) and tag not in VOID:
                stack.append((tag, aside, article, len(page.blocks), tokens, state))
                open_tags[tag] += 1
                asides += aside
                articles += article
        tokens, state = tokens + 1, (state * _BASE + xxhash.xxh64_intdigest(match[0])) & _MARK
    if position < len(html) and not asides and (articles or not wanted):
        parts.append(html[position:])
    _add_block(page.blocks, parts)
    close(0)
    return page
