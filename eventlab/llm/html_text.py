"""The main text of web pages.

A page is read as a flat list of text blocks.  A decision tree tells article
blocks from the rest by their word count and link density, those of their
neighbours, and what kind of element holds them.  The tree learns from the
small labelled table below each time, in a few milliseconds.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Elements whose content is never text.
SILENT = {"title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "head", "select", "textarea", "button"}
#: Elements that stay within a block.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id or role that often name such parts, but also wrappers of whole pages.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|notice|gdpr"
    r"|newsletter|subscribe|share|sharing|social|related|recommended|comments?|replies|disqus|popup|modal|overlay|login|signup|search|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Whole names of parts that readers or advertisers write, or that ask for
#: consent.  Unlike the words above, no wrapper of an article is called so.
FOREIGN_NAMES = re.compile(
    r"(?:^|\s)(?:comments?|comments?[_-](?:list|area|body|content|section|text|thread|wrap|wrapper)|comment-\d+|respond|replies|disqus\w*"
    r"|ads?|ads?[_-]\w+|advert\w*|sponsor(?:ed)?|promo(?:tion)?|(?:cookies?|consent|gdpr)(?:[_-]\w+)*|notice|newsletter(?:[_-]\w+)*)(?:$|\s)",
    re.IGNORECASE,
)
#: Elements of a head.  Any other one ends it, as its tags may be left out.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: An element that an end tag or a sibling closes although its own end tag is missing.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: bool
    named: bool
    article: bool


class _Blocks(HTMLParser):
    """Splits a page into blocks; broken markup never fails."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # name, around an article, named so, in an article
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, around, named, article = self.open[-1] if self.open else ("", False, False, False)
            self.blocks.append(Block(text, text.count(" ") + 1, self.linked, around, named, article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag in INLINE or tag in VOID:
            if tag in ("br", "img", "hr", "wbr") and tag != "wbr":
                self.parts.append(" ")
            return
        self.end_block()
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:  # a head without end tag ends here
            self.open, self.silent = [], 0
        while self.open and self.open[-1][0] in CLOSES.get(tag, ()):
            self.open.pop()
        _, around, named, article = self.open[-1] if self.open else ("", False, False, False)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        foreign = tag not in ("html", "body", "main") and bool(FOREIGN_NAMES.search(names))
        around = around or tag in AROUND or (tag == "header" and not article) or foreign
        # What a wrapper is called says nothing about an article or a headline in it.
        named = tag not in ("body", "article", "main", "h1") and (named or bool(AROUND_NAMES.search(names)))
        self.open.append((tag, around, named, article or tag in ("article", "main")))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        if any(tag == name for name, *_ in self.open):
            while True:
                name = self.open.pop()[0]
                self.silent -= name in SILENT
                if name == tag:
                    break
        self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order; none for NULL or empty pages."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def features(found: list[Block]) -> np.ndarray:
    """Per block: words and link density of the block before, itself and the
    one after, whether it lies around an article, in a part named so, in an
    article, or on a page without one."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.concatenate((edge, own[:-1])), np.concatenate((own[1:], edge))
    place = np.array([(b.around, b.named, b.article) for b in found], float).reshape(-1, 3)
    bare = np.full((len(found), 1), float(not any(b.article for b in found)))
    return np.concatenate((before[: len(own)], own, after[: len(own)], place, bare), axis=1)


#: Labelled blocks: words and link density of the block before, of the block
#: and of the one after; around an article; in a part named so; in an article; page without an
#: article element; and whether the block is main text.
LABELLED = """
7 1  1 0.3  4 1  1 0 0 0  0
2 1  2 1  1 0  1 0 0 0  0
7 1  4 1  200 0  1 0 0 0  0
7 1  7 0.3  4 0  1 0 0 0  0
2 0  12 1  4 0  1 0 0 0  0
12 1  25 0.3  200 1  1 0 0 0  0
60 0  60 1  200 0  1 0 0 0  0
1 1  200 0  4 1  1 0 0 0  0
60 0  1 1  12 1  1 0 1 0  0
25 0  2 0.2  60 0  1 0 1 0  0
25 0  4 1  1 0  1 0 1 0  0
25 0  7 0.2  2 0  1 0 1 0  0
12 0  12 0  12 0  1 0 1 0  0
200 0  25 0  200 1  1 0 1 0  0
2 0  60 0  60 0  1 0 1 0  0
12 0  200 1  60 0  1 0 1 0  0
1 1  1 0.3  1 0  1 0 0 1  0
25 0  2 0  12 0  1 0 0 1  0
12 0  4 0  1 0  1 0 0 1  0
1 1  7 1  7 0  1 0 0 1  0
12 0  12 1  4 0  1 0 0 1  0
25 0  25 1  25 0  1 0 0 1  0
60 1  60 0.3  200 0  1 0 0 1  0
2 1  200 0.3  12 0  1 0 0 1  0
7 1  1 0  12 1  0 0 1 0  1
25 1  2 1  1 1  0 0 1 0  1
1 0  4 0  60 1  0 0 1 0  1
200 1  7 1  25 1  0 0 1 0  1
200 0  12 0  1 1  0 0 1 0  1
12 1  25 1  200 1  0 0 1 0  1
4 0  60 0  25 1  0 0 1 0  1
12 1  200 0  12 0  0 0 1 0  1
4 0  1 0  12 0  0 0 1 0  1
25 1  2 0  4 0  0 0 1 0  1
25 0  4 0.4  25 0  0 0 1 0  1
2 0  7 1  25 1  0 0 1 0  1
12 0  12 0  7 0  0 0 1 0  1
25 1  25 0  4 0  0 0 1 0  1
25 1  60 0  4 1  0 0 1 0  1
200 1  200 0  25 1  0 0 1 0  1
60 1  1 0  1 0  0 0 0 0  0
1 1  2 1  200 0  0 0 0 0  0
1 1  4 1  200 1  0 0 0 0  0
7 1  7 0  2 0  0 0 0 0  0
1 0  12 0  1 0  0 0 0 0  0
1 0  25 0  200 1  0 0 0 0  0
3 1  12 0  60 0  0 0 0 1  1
12 0  60 0  25 0  0 0 0 1  1
60 0  25 0.1  7 0  0 0 0 1  1
25 0  7 0  200 0  0 0 0 1  1
7 0  200 0.1  2 0  0 0 0 1  1
60 0  2 0  25 0  0 0 0 1  1
60 0  4 0  12 0  0 0 0 1  1
4 0  12 0  2 1  0 0 0 1  1
0 0  1 1  2 1  0 0 0 1  0
1 1  2 1  4 1  0 0 0 1  0
2 1  4 1  12 0  0 0 0 1  0
12 0  4 1  7 1  0 0 0 1  0
4 1  7 0.8  25 0.9  0 0 0 1  0
7 1  25 0.9  1 1  0 0 0 1  0
60 0  12 0.7  4 1  0 0 0 1  0
200 0  1 1  60 0  0 0 0 1  0
7 0.1  12 0  2 0  0 0 1 0  1
2 0  1 0  35 0  0 0 1 0  1
45 0  60 0  45 0  0 0 1 0  1
60 0  12 0  200 1  0 0 1 0  1
45 0  35 0  60 1  0 0 1 0  1
12 0  1 1  12 0  0 0 1 0  1
60 0  35 0  45 0  0 0 1 0  1
1 0  2 1  1 1  0 0 1 0  1
45 0  25 0  4 0.1  0 0 1 0  1
60 1  45 0  200 1  0 0 1 0  1
7 0  25 0  2 1  0 0 1 0  1
45 0.1  7 0  60 0  0 0 1 0  1
25 0  2 0  12 0  0 0 1 0  1
12 0.1  25 1  4 0  0 0 1 0  1
12 0  200 0  7 0  0 0 1 0  1
45 0  200 0.1  60 0  0 0 1 0  1
25 0.1  25 0  12 0.1  0 0 1 0  1
200 1  2 0  45 1  0 0 1 0  1
1 0  60 0  45 0  0 0 1 0  1
60 0  12 0.1  35 0  0 0 1 0  1
7 0  45 0.1  35 0.1  0 0 1 0  1
7 0  35 0  7 0  0 0 1 0  1
45 0  7 0  60 0  0 0 1 0  1
200 0  25 0.1  60 0.1  0 0 1 0  1
2 1  35 0  7 0  0 0 1 0  1
12 1  45 0  25 0  0 0 1 0  1
60 0  35 0  200 0.1  0 0 1 0  1
200 0  4 0  12 0.1  0 0 1 0  1
200 0  45 0  35 0  0 0 1 0  1
4 0  1 0.1  200 0.1  0 0 1 0  1
7 0  60 0  1 1  0 0 1 0  1
25 0.1  60 0  45 0  0 0 1 0  1
1 0  200 1  2 0  0 0 1 0  1
1 1  25 0  2 0  0 0 1 0  1
25 0.1  2 0.1  2 0  0 0 1 0  1
12 0.1  35 0  7 0  0 0 1 0  1
2 0.1  200 0.1  25 0.1  0 0 1 0  1
2 0.1  7 0.1  12 0  0 0 1 0  1
60 0  4 0  25 0  0 0 1 0  1
45 0  25 0  12 0  0 0 1 0  1
200 0.1  2 1  200 0  0 0 1 0  1
60 0  7 0  35 0  0 0 1 0  1
1 1  1 0.1  200 1  0 0 1 0  1
12 0.1  60 0.1  45 0  0 0 1 0  1
12 0  200 0  25 0.1  0 0 1 0  1
2 1  200 0  4 0  0 0 1 0  1
25 1  7 0  200 0  0 0 1 0  1
35 0  4 0  25 0  0 0 1 0  1
1 0  200 0  1 0  0 0 1 0  1
4 1  4 0  200 0  0 0 1 0  1
4 0  45 0.1  7 1  0 0 1 0  1
45 0  45 1  200 1  0 0 1 0  1
45 0  35 0  60 0.1  0 0 1 0  1
200 1  200 1  60 0  0 0 1 0  1
200 0.1  35 0  45 1  0 0 1 0  1
12 0.1  2 1  12 0  0 0 1 0  1
45 0.1  7 1  45 1  0 0 1 0  1
200 1  2 0  60 0  0 0 1 0  1
35 0  4 1  2 0  0 0 1 0  1
60 1  35 0  60 0.1  0 0 0 1  1
4 1  4 0  12 0.1  0 0 0 1  1
45 0  4 0  60 0  0 0 0 1  1
2 0  4 0  2 0  0 0 0 1  1
60 1  1 0  45 0.1  0 0 0 1  1
35 1  25 0  4 0  0 0 0 1  1
200 1  200 0  60 0  0 0 0 1  1
60 0  200 0  200 0  0 0 0 1  1
25 1  2 0.1  1 0  0 0 0 1  1
2 1  4 1  1 0  0 0 0 1  0
200 0  7 0  45 1  0 0 0 1  1
60 1  1 0  2 1  0 0 0 1  1
1 0  1 0  1 0  0 0 0 1  1
7 1  25 0.1  12 0  0 0 0 1  1
4 1  35 1  45 0  0 0 0 1  0
60 0.1  12 0  7 0  0 0 0 1  1
7 0  1 0  45 0.1  0 0 0 1  1
60 0  25 0  200 0.1  0 0 0 1  1
12 0  200 1  12 0  0 0 0 1  0
45 0  4 0.1  60 0  0 0 0 1  1
25 0  1 0  45 0  0 0 0 1  1
60 1  60 1  60 0  0 0 0 1  0
2 0  4 0  1 0  0 0 0 1  1
1 1  200 0  25 0  0 0 0 1  1
4 0  7 0  1 0  0 0 0 1  1
45 0.1  2 0.1  7 1  0 0 0 1  1
60 0.1  45 0  200 0  0 0 0 1  1
45 1  4 0  60 1  0 0 0 1  1
25 0  35 0  25 0  0 0 0 1  1
45 0  4 0  45 0  0 0 0 1  1
60 0.1  45 0  1 0  0 0 0 1  1
35 0  200 0.1  45 0  0 0 0 1  1
60 1  1 1  60 0  0 0 0 1  0
2 1  45 0  4 0  0 0 0 1  1
45 0  7 0.1  200 0.1  0 0 0 1  1
7 0  200 0  4 1  0 0 0 1  1
12 1  7 0  35 0  0 0 0 1  1
25 0  60 1  200 0  0 0 0 1  0
200 0.1  1 0.1  45 0  0 0 0 1  1
2 0  200 1  7 0  0 0 0 1  0
200 0  1 0  60 1  0 0 0 0  0
45 0.1  60 0  60 0  0 0 0 0  1
45 0  12 0  60 0  0 0 0 0  1
200 0  1 0  60 0.1  0 0 0 0  1
200 0  35 0  45 0  0 0 0 0  1
2 1  1 1  1 1  0 0 0 0  0
35 0  2 0  2 0  0 0 0 0  0
60 0  60 0  1 0.1  0 0 0 0  1
60 0  2 0  200 1  0 0 0 0  0
200 0  2 1  200 0  0 0 0 0  0
4 0.1  1 0  12 1  0 0 0 0  0
25 0.1  4 0  60 1  0 0 0 0  0
45 1  4 1  45 0  0 0 0 0  0
200 0  60 1  200 1  0 0 0 0  0
45 0  45 0  60 0  0 0 0 0  1
60 0  45 0  200 0  0 0 0 0  1
45 0  25 1  60 0  0 0 0 0  0
45 0.1  1 0.1  60 0  0 0 0 0  1
45 0  35 0  12 0  0 0 0 0  0
45 0  1 1  60 0  0 0 0 0  0
200 0  25 0  45 0  0 0 0 0  1
60 0.1  35 1  200 0  0 0 0 0  0
35 1  4 0  2 0  0 0 0 0  0
60 0  12 0.1  60 0  0 0 0 0  1
35 0  12 0  35 0.1  0 0 0 0  0
60 0  2 0  45 1  0 0 0 0  0
60 0  4 1  200 0  0 0 0 0  0
200 0.1  4 0.1  60 0.1  0 0 0 0  1
60 0  2 0.1  45 0  0 0 0 0  1
60 0  12 1  45 1  0 0 0 0  0
45 0.1  200 0.1  4 0  0 0 0 0  1
200 0.1  60 0  1 1  0 0 0 0  1
45 1  4 0  60 0  0 0 0 0  0
1 0  1 0  7 0  0 0 0 0  0
45 0  200 0  200 0.1  0 0 0 0  1
2 1  7 0  7 1  0 0 0 0  0
45 0  4 0  200 0  0 0 0 0  1
200 1  45 0  60 0  0 0 0 0  1
45 0  200 0.1  60 0  0 0 0 0  1
7 0.1  7 0  1 0  0 0 0 0  0
2 0.1  4 1  45 0.1  0 0 0 0  0
200 1  4 1  60 0.1  0 0 0 0  0
45 0  25 0  200 1  0 0 0 0  0
1 0  12 0  35 0  0 0 0 0  0
4 0  60 0.1  7 1  0 0 0 0  1
4 1  4 0  200 1  0 0 0 0  0
60 0  12 1  200 0  0 0 0 0  0
12 0  12 0  7 0  0 0 0 0  0
200 0  35 0  12 0  0 0 0 0  0
35 0.1  25 1  200 0  0 0 0 0  0
200 0  45 1  45 1  0 0 0 0  0
200 0.1  45 0.1  45 0  0 0 0 0  1
12 0  4 0.1  2 1  0 0 0 0  0
60 1  45 0  200 1  0 0 0 0  1
200 0.1  200 0.1  45 0  0 0 0 0  1
1 0.1  25 1  7 0  0 0 0 0  0
60 0.1  45 0  60 0  0 0 0 0  1
45 0.1  1 0  200 0  0 0 0 0  1
200 0.1  4 0  60 0  0 0 0 0  1
25 0  45 0.1  25 0  0 0 0 0  1
4 0  45 0.1  35 1  0 0 0 0  1
45 0  25 1  45 1  0 0 0 0  0
4 1  2 0  45 0  0 0 0 0  0
200 0  7 0.1  1 0  0 0 0 0  0
1 0  2 1  4 0.1  0 0 0 0  0
2 0.1  25 0  12 0  0 0 0 0  0
60 1  12 1  45 0  0 0 0 0  0
200 0  12 0.1  45 1  0 0 0 0  0
12 0.1  35 0.1  2 1  0 0 0 0  0
45 0.1  200 1  4 0  0 0 0 0  0
12 0  25 0.1  12 1  0 0 0 0  0
200 1  60 0.1  200 0  0 0 0 0  1
60 0.1  45 0  200 1  0 0 0 0  1
60 0  4 0  200 0.1  0 0 0 0  1
45 1  12 0.1  35 0  0 0 0 0  0
35 0  12 0.1  25 0  0 0 0 0  0
7 1  45 0  2 0  0 0 0 0  1
60 0  200 0  60 0  0 0 0 0  1
200 0  60 0  1 0  0 0 0 0  1
2 1  25 0.1  60 0.1  0 0 0 0  0
200 0  200 0.1  200 0  0 0 0 0  1
60 1  12 0  45 0  0 0 0 0  0
7 0  45 1  7 0  0 0 0 0  0
12 1  4 0  60 0  0 0 0 0  0
60 0  7 0  25 0  0 0 0 0  0
60 0  12 0  4 0  0 0 0 0  0
200 0  2 0  60 0  0 0 0 0  1
4 0  4 0  200 1  0 0 0 0  0
12 0  4 0  1 0  0 0 0 0  0
45 0  45 1  4 0  0 0 0 0  0
12 0  200 0  12 1  0 0 0 0  1
1 0  60 1  45 0  0 0 0 0  0
200 0.1  12 0  200 0.1  0 0 0 0  1
35 0.1  45 0  60 1  0 0 0 0  1
1 1  60 0  7 0.1  0 0 0 0  1
200 0  12 0  200 0  0 0 0 0  1
35 0  7 0  60 0  0 0 0 0  0
35 1  12 0.1  7 0  0 0 0 0  0
4 0  2 0.1  2 1  0 0 0 0  0
2 0  7 0  7 0  0 0 0 0  0
2 0  12 0  4 0  0 0 0 0  0
2 0.1  200 0  2 1  0 0 0 0  1
35 0.1  7 1  2 0.1  0 0 0 0  0
12 0  12 0  25 0.1  0 0 0 0  0
7 0  60 0.1  7 0  0 0 0 0  1
25 0  45 0.1  7 0  0 0 0 0  1
60 1  4 1  200 0  0 0 0 0  0
200 0.1  25 1  45 1  0 0 0 0  0
45 0  200 0.1  45 0  0 0 0 0  1
4 0  4 0  2 0  0 0 0 0  0
200 0.1  60 0  200 0  0 0 0 0  1
25 0.1  35 0  7 0  0 0 0 0  0
45 0  4 0  45 0.1  0 0 0 0  1
200 0  12 1  45 1  0 0 0 0  0
200 0.1  1 0  12 1  0 0 0 0  0
7 0.1  35 0.1  12 0  0 0 0 0  0
2 0  35 0  35 0  0 0 0 0  0
45 1  60 0.1  200 0  0 0 0 0  1
12 0  25 0  45 0.1  0 0 0 0  0
200 0  4 0  45 0  0 0 0 0  1
12 0  200 0  35 0  0 0 0 0  1
60 0  2 0  45 0  0 0 0 0  1
35 0  2 1  4 0.1  0 0 0 0  0
1 0.1  200 0  45 0.1  0 0 0 0  1
4 0.1  200 1  35 0  0 0 0 0  0
7 0.1  12 1  12 0  0 0 0 0  0
2 0  1 0  2 1  0 0 0 0  0
200 1  60 0  4 0.1  0 0 0 0  1
60 0.1  35 0.1  45 0  0 0 0 0  1
4 0.1  7 0  2 0  0 1 0 0  0
2 0  1 0  25 0  0 1 0 0  0
45 0  45 1  200 0  0 1 0 0  0
35 1  4 1  25 0  0 1 0 0  0
12 0.1  200 0.1  200 0.1  0 1 0 0  1
45 1  4 0  60 0  0 1 0 0  0
60 0  45 1  1 0.1  0 1 0 0  0
7 1  200 0  35 0  0 1 0 0  1
45 0  60 0  200 0  0 1 0 0  1
200 0.1  1 1  60 0.1  0 1 0 0  0
7 0  2 0  1 1  0 1 0 0  0
7 0  4 0  45 0  0 1 0 0  0
200 0  7 1  200 1  0 1 0 0  0
7 0  60 0  1 0  0 1 0 0  1
200 0  1 0  4 1  0 1 0 0  0
4 0  35 0.1  25 0.1  0 1 0 0  0
200 0  4 0  45 1  0 1 0 0  0
4 0  25 0  2 0  0 1 0 0  0
60 0  4 1  200 1  0 1 0 0  0
4 0  45 0  1 0  0 1 0 0  1
25 0.1  1 0  4 0  0 1 0 0  0
60 0  4 0  25 0  0 1 0 0  0
7 1  200 0  1 0  0 1 0 0  1
35 0  12 0.1  35 0.1  0 1 0 0  0
45 0.1  1 0.1  45 0  0 1 0 0  1
60 0.1  35 0  200 0.1  0 1 0 0  1
60 0  7 0.1  200 0  0 1 0 0  1
60 1  60 0  60 0  0 1 0 0  1
12 0  12 1  12 0  0 1 0 0  0
45 0  7 1  200 0  0 1 0 0  0
45 1  35 0  45 0  0 1 0 0  0
35 0  1 0  200 0  0 1 0 0  0
200 1  25 0  60 0  0 1 0 0  0
200 0  4 1  60 1  0 1 0 0  0
12 0.1  2 0  200 0  0 1 0 0  0
7 0.1  200 0.1  25 0  0 1 0 0  1
200 0.1  7 0  35 0  0 1 0 0  0
35 0  45 1  60 0  0 1 0 0  0
45 0  45 0  45 1  0 1 0 0  1
60 1  45 0  60 0  0 1 0 0  1
200 0  200 1  1 0  0 1 0 0  0
25 0  25 1  4 1  0 1 0 0  0
45 0  200 0  200 1  0 1 0 0  1
200 0  200 0  1 1  0 1 0 0  1
35 1  60 0  35 0  0 1 0 0  1
60 1  4 0  45 0  0 1 0 0  0
60 0  4 0  45 0  0 1 0 0  1
200 0  2 0  45 0  0 1 0 0  1
45 0  12 0  45 0.1  0 1 0 0  1
25 0.1  7 1  60 1  0 1 0 0  0
25 0  1 0  4 1  0 1 0 0  0
60 0  12 1  60 0  0 1 0 0  0
60 0  45 0  45 0  0 1 0 0  1
45 1  25 0  200 0.1  0 1 0 0  0
60 0.1  2 0.1  60 1  0 1 0 0  0
35 0  200 0.1  200 0  0 1 0 0  1
45 0.1  1 0  45 0  0 1 0 0  1
200 0  60 1  35 0  0 1 0 0  0
200 0  60 0  60 0  0 1 0 0  1
200 0  200 0  45 0  0 1 0 0  1
200 0  1 0  45 1  0 1 0 0  0
60 1  2 0  60 0.1  0 1 0 0  0
60 0  35 1  2 0  0 1 0 0  0
200 1  200 0  200 0  0 1 0 0  1
45 0.1  35 0.1  35 0  0 1 0 0  0
1 0  60 1  45 0  0 1 0 0  0
4 1  60 0  200 0  0 1 0 0  1
200 0  200 0  200 0  0 1 0 0  1
200 0  4 1  2 0  0 1 0 0  0
2 0  1 1  200 0.1  0 1 0 1  0
200 0  35 0  200 0  0 1 0 1  1
45 0  200 0  60 0.1  0 1 0 1  1
25 0  1 0  4 1  0 1 0 1  0
60 0  1 1  2 0  0 1 0 1  0
60 0  1 1  60 0  0 1 0 1  0
1 0  35 0  1 0  0 1 0 1  0
45 0  1 0  45 0  0 1 0 1  1
60 1  2 0  200 0  0 1 0 1  0
4 0  60 1  45 1  0 1 0 1  0
60 0  12 0  200 1  0 1 0 1  0
2 0  25 0.1  2 0  0 1 0 1  0
60 0.1  35 1  45 0  0 1 0 1  0
25 0  35 1  45 0  0 1 0 1  0
45 1  200 0  60 1  0 1 0 1  1
200 1  7 0  45 0  0 1 0 1  0
2 0  1 0.1  12 0  0 1 0 1  0
60 0.1  7 0  60 0.1  0 1 0 1  1
200 0.1  2 0  200 1  0 1 0 1  0
1 0.1  45 0  200 0  0 1 0 1  1
200 0  35 0  12 0  0 1 0 1  0
12 0  45 0  7 0  0 1 0 1  1
1 0  7 0  200 1  0 1 0 1  0
4 0  1 0  4 0  0 1 0 1  0
35 0.1  60 0  60 0  0 1 0 1  1
25 0  1 0.1  35 0  0 1 0 1  0
45 0  1 0  45 0.1  0 1 0 1  1
2 0  4 0.1  60 0  0 1 0 1  0
4 0  25 0  7 0  0 1 0 1  0
200 0  2 1  200 0  0 1 0 1  0
4 0  25 1  1 0  0 1 0 1  0
60 0  35 0  45 0  0 1 0 1  1
200 1  1 0  12 0.1  0 1 0 1  0
25 0  25 0  45 0.1  0 1 0 1  0
60 0  4 1  200 0  0 1 0 1  0
200 0  200 0  200 0  0 1 0 1  1
7 0  12 0  35 0  0 1 0 1  0
60 0  35 0  1 0  0 1 0 1  0
45 0  60 0.1  7 0  0 1 0 1  1
45 1  25 0.1  45 0  0 1 0 1  0
60 0  2 0  7 0  0 1 0 1  0
35 0  4 0.1  35 0  0 1 0 1  0
60 0  35 0  60 0.1  0 1 0 1  1
35 0  35 0.1  4 1  0 1 0 1  0
60 0  12 0  60 0.1  0 1 0 1  1
45 0  1 1  60 0  0 1 0 1  0
25 1  4 0.1  7 1  0 1 0 1  0
200 1  7 1  45 0  0 1 0 1  0
200 0  1 1  2 0  0 1 0 1  0
35 0.1  4 0.1  45 0  0 1 0 1  0
25 0.1  12 0.1  2 0  0 1 0 1  0
45 0  200 0.1  45 0  0 1 0 1  1
45 0  45 0  25 0  0 1 0 1  1
4 0  4 1  12 1  0 1 0 1  0
60 0  1 0  45 1  0 1 0 1  0
7 0  60 0  45 0  0 1 0 1  1
60 0  7 0  200 0.1  0 1 0 1  1
45 0  7 0.1  60 0  0 1 0 1  1
35 0.1  12 0.1  200 0  0 1 0 1  0
200 0.1  7 0.1  12 0  0 1 0 1  0
200 0  12 0  1 0  0 1 0 1  0
12 1  12 0.1  25 0  0 1 0 1  0
45 0.1  7 1  35 0  0 1 0 1  0
35 0  45 1  12 0  0 1 0 1  0
1 0  25 1  2 0  0 1 0 1  0
45 0  1 0  60 1  0 1 0 1  0
45 0  60 0  60 0  0 1 0 1  1
60 0  200 0.1  200 0  0 1 0 1  1
45 0.1  25 0  25 1  0 1 0 1  0
7 0.1  200 0  12 0  0 1 1 0  1
60 1  7 0  60 0.1  0 1 1 0  0
200 0  4 0  200 1  0 1 1 0  0
60 0  7 0  4 0.1  0 1 1 0  0
1 0.1  4 1  7 0  0 1 1 0  0
45 0  25 0  60 0  0 1 1 0  1
12 1  25 0.1  45 0  0 1 1 0  0
200 0  1 0.1  200 0  0 1 1 0  1
7 0.1  12 0  35 0  0 1 1 0  0
2 0.1  7 0.1  200 0.1  0 1 1 0  0
7 0.1  2 1  12 0  0 1 1 0  0
45 0  60 0  45 0  0 1 1 0  1
35 1  35 0  12 0  0 1 1 0  0
200 1  35 0  200 0  0 1 1 0  0
1 0  4 0.1  12 0  0 1 1 0  0
200 0  4 0  45 0  0 1 1 0  1
2 0.1  35 1  45 0  0 1 1 0  0
25 0  1 0  12 1  0 1 1 0  0
60 0.1  45 0  7 0.1  0 1 1 0  1
200 0  60 0.1  1 0  0 1 1 0  1
45 1  12 0  12 0.1  0 1 1 0  0
45 0.1  25 1  60 0  0 1 1 0  0
45 0  7 0.1  45 1  0 1 1 0  0
35 1  200 0  2 0  0 1 1 0  1
200 0  45 1  200 0  0 1 1 0  0
45 1  200 0  25 0  0 1 1 0  1
60 0  12 0.1  35 0  0 1 1 0  0
25 0.1  2 0  60 0  0 1 1 0  0
4 0  200 0.1  7 0.1  0 1 1 0  1
2 0  2 0  4 0  0 1 1 0  0
200 1  4 0  1 0  0 1 1 0  0
45 1  4 1  60 0.1  0 1 1 0  0
12 0  35 0  60 0  0 1 1 0  0
25 0  60 0  4 1  0 1 1 0  1
12 1  45 0  2 0.1  0 1 1 0  1
60 0  45 0  25 1  0 1 1 0  1
60 0  200 0  60 0  0 1 1 0  1
200 0.1  200 0  45 0  0 1 1 0  1
60 1  25 0  60 1  0 1 1 0  0
45 0  1 0  60 1  0 1 1 0  0
7 0  2 0  200 1  0 1 1 0  0
4 1  4 0  12 0  0 1 1 0  0
45 0.1  1 0  60 0  0 1 1 0  1
45 0  12 0  35 1  0 1 1 0  0
45 0  1 0  45 1  0 1 1 0  0
200 0  45 0  200 0  0 1 1 0  1
2 0.1  12 0.1  60 0.1  0 1 1 0  0
45 0.1  200 1  60 0  0 1 1 0  0
7 0  35 0  7 0.1  0 1 1 0  0
35 1  1 0  60 0  0 1 1 0  0
25 0.1  1 0  2 0  0 1 1 0  0
45 0  12 0.1  60 0  0 1 1 0  1
200 0  4 0  200 0  0 1 1 0  1
45 1  7 0  200 0  0 1 1 0  0
4 0  200 0.1  1 0.1  0 1 1 0  1
60 0.1  200 1  2 0  0 1 1 0  0
45 0  12 1  7 0  0 1 1 0  0
200 0  4 0  60 0  0 1 1 0  1
60 0  35 0  45 0  0 1 1 0  1
45 0  2 1  45 0.1  0 1 1 0  0
200 1  200 1  200 0  0 1 1 0  0
25 0.1  7 0  60 0  0 1 1 0  0
200 0.1  35 0  200 0  0 1 1 0  1
45 0  200 1  60 0.1  0 1 1 0  0
7 0  45 1  25 1  0 1 1 0  0
200 0  1 0.1  45 0  0 1 1 0  1
2 0  4 0  7 1  0 1 1 0  0
25 0.1  2 0  7 0  0 1 1 0  0
45 1  60 0  60 0  0 1 1 0  1
35 0  200 0  2 0  0 1 1 0  1
"""


def grow_tree(x: np.ndarray, y: np.ndarray, least: int = 1) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it),
    or the answer.  Splits take the lowest Gini impurity, the first if equal."""
    if y.all() or not y.any() or len(y) <= least:
        return bool(y.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            best = min(best, (impurity, f, threshold))
    if best[0] == np.inf:
        return bool(y.mean() >= 0.5)
    _, f, threshold = best
    low = x[:, f] <= threshold
    return f, threshold, grow_tree(x[low], y[low], least), grow_tree(x[~low], y[~low], least)


@functools.cache
def _tree() -> tuple | bool:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1] > 0)


def _is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        f, threshold, low, high = tree
        tree = low if row[f] <= threshold else high
    return tree


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    found = blocks(html)
    return "\n".join(b.text for b, row in zip(found, features(found)) if _is_main(_tree(), row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of its ``html``.

    White space in a block becomes one space.  A NULL page has an empty text.
    A column ``text`` that ``pages`` already has is replaced.
    """
    pages = pages.drop("text")
    names = [*pages.columns, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return pages.mapInArrow(run, StructType(pages.schema.fields + StructType.fromDDL("text string").fields))
