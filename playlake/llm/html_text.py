"""Main text of web pages by two passes of block rules.

A page is cut into text blocks.  The first pass labels a block by its length,
the share of its letters that are link text, and the share of its words that
are stop words.  The second gives short and doubtful blocks the label of
their nearest decided neighbours.  Elements that never hold the article, by
tag or by the words of their class, id or role, are left out beforehand; an
element named by such words that wraps the article is not.
"""

from __future__ import annotations

import re
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its not of on or she that the their they this to was were
which will with you
als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nicht
noch oder sich sie sind so und von vor war wie wird zu zum zur
au aux avec ce ces cette dans des du elle est et il ils je la le les leur lui mais ne nous ou par pas pour que qui sa
se ses son sont sur un une vous
al como con de del el ella en entre era esta este fue ha hay las lo los más me muy no para pero por sin sobre su sus
también una unos y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr
ul
""".split())
WIDE = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]")
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without article text.
LEFT_OUT_TAGS = frozenset("""
aside button canvas dialog footer head header iframe menu nav noscript object script select style svg template
textarea
""".split())
# Words in class, id or role, or as tag, that mark menus, notices, adverts, comments and the like.
LEFT_OUT_WORDS = frozenset("""
ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination
popup promo promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget
""".split())
READER_COMMENTS = re.compile(r"(^|\s)(comments?|disqus|replies|respond)(?![a-z])")
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# All that a page's head can hold; any other element ends it.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# Elements that cannot hold a main element: one that is still open lacks its end tag.
ENDED_BY_MAIN = frozenset("article aside footer header nav".split())
# An element that an open one of the same kind ends, if its own end tag is missing.
ENDED_BY_SAME = frozenset("p li dt dd tr td th option".split())


@dataclass
class Block:
    text: str
    letters: int
    link_letters: int
    in_article: bool
    heading: bool = False

    @property
    def linked(self) -> bool:
        """Whether it is mostly links, as entries of menus and of lists of other pages are."""
        return self.link_letters > self.letters / 2 and not (self.heading and self.in_article)


@dataclass
class Marked:
    """An element marked by its words, with the letters outside links that are
    in no marked element within it, and those of them in an article."""

    parent: int
    depth: int
    comments: bool = False
    holds_blocks: bool = False
    letters: int = 0
    article_letters: int = 0


class BlockParser(HTMLParser):
    """Collects a page's text blocks, character references decoded.  Marked
    elements are numbered in page order from 1; those in ``wrappers`` are not left out."""

    def __init__(self, wrappers: Set[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.marked = [Marked(0, 0)]  # the page itself
        self.inside = self.plain_articles = 0
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, left out by tag, marked, article
        self.never_text = self.left_out = self.articles = self.links = self.link_letters = 0
        self.pieces: list[str] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                letters = len(text) - text.count(" ")
                self.blocks.append(Block(text, letters, min(letters, self.link_letters), self.articles > 0,
                                         any(tag in HEADINGS for tag, *_ in self.open)))
            self.pieces, self.link_letters = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.leave()
        while tag == "main" and any(t in ENDED_BY_MAIN for t, *_ in self.open):
            self.leave()
        if tag in BLOCK_TAGS:
            self.end_block()
            self.marked[self.inside].holds_blocks = True
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        if tag in ENDED_BY_SAME and self.open and self.open[-1][0] == tag:
            self.leave()
        names = [v.lower() for k, v in attrs if v and k in ("class", "id", "role")]
        named = not LEFT_OUT_WORDS.isdisjoint([tag, *(w for name in names for w in re.split(r"[^a-z]+", name))])
        never, article = tag in LEFT_OUT_TAGS, tag in ARTICLE_TAGS
        marked = named and not never and not article and tag not in ("html", "body")
        if marked:
            self.marked.append(Marked(self.inside, self.marked[self.inside].depth + 1,
                                      any(READER_COMMENTS.search(name) for name in names)))
            self.inside = len(self.marked) - 1
            self.left_out += self.inside not in self.wrappers
        self.open.append((tag, never, marked, article and not named))
        self.never_text += never
        self.articles += article
        self.plain_articles += article and not named
        self.links += tag == "a"

    def leave(self) -> None:
        tag, never, marked, plain_article = self.open.pop()
        if marked:
            self.left_out -= self.inside not in self.wrappers
            self.inside = self.marked[self.inside].parent
        self.never_text -= never
        self.articles -= tag in ARTICLE_TAGS
        self.plain_articles -= plain_article
        self.links -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if any(tag == t for t, *_ in self.open):
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if self.never_text:
            return
        if not self.links:
            element, letters = self.marked[self.inside], len(data.strip())
            element.letters += letters
            element.article_letters += letters if self.plain_articles else 0
        if not self.left_out:
            self.pieces.append(data)
            if self.links:
                self.link_letters += len(data) - data.count(" ")


def find_wrappers(marked: list[Marked], most: float = 0.5, nearly_all: float = 0.9) -> set[int]:
    """Marked elements around the article: those with most of the page's text,
    or nearly all if they are a single block or named as readers' comments.  If no article or main
    element is outside the marked ones, those around the outermost such elements
    count too, unless there is more text outside."""
    letters = [element.letters for element in marked]
    for i in range(len(marked) - 1, 0, -1):
        letters[marked[i].parent] += letters[i]
    kept = {0}
    for i, element in enumerate(marked[1:], 1):
        share = most if element.holds_blocks and not element.comments else nearly_all
        if element.parent in kept and letters[i] > share * letters[0]:
            kept.add(i)
    articles = [i for i, element in enumerate(marked) if element.article_letters]
    if articles and kept.isdisjoint(articles):
        depth = min(marked[i].depth for i in articles)
        outermost = [i for i in articles if marked[i].depth == depth]
        if sum(marked[i].article_letters for i in outermost) > sum(marked[i].letters for i in kept):
            for i in outermost:
                while i not in kept:
                    kept.add(i)
                    i = marked[i].parent
    return kept - {0}


def page_blocks(html: str) -> list[Block]:
    def parse(wrappers: Set[int]) -> BlockParser:
        parser = BlockParser(wrappers)
        parser.feed(html)
        parser.close()
        parser.end_block()
        return parser

    parser = parse(frozenset())
    wrappers = find_wrappers(parser.marked)
    return parse(wrappers).blocks if wrappers else parser.blocks


def stop_word_share(text: str) -> float:
    words = [w.strip(".,;:!?\"'()").lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words) / len(words)


def text_length(text: str) -> int:
    """Characters, of which a Chinese, Japanese or Korean one counts as three."""
    return len(text) if text.isascii() else len(text) + 2 * len(WIDE.findall(text))


def first_pass(block: Block, stop_words: float | None, short: int = 70, few: float = 0.1, many: float = 0.2) -> bool | None:
    """True for article text, False for the rest, None if the block alone does
    not tell: short blocks, those with stop words in between and, inside an
    article, those with few of them or many links.  Without a share of ``stop_words`` its length and links decide."""
    if block.linked:
        return None if block.in_article else False
    if text_length(block.text) < short:
        return None
    if stop_words is None or stop_words >= many:
        return True
    return False if stop_words < few and not block.in_article else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label that their nearest decided neighbours on
    both sides agree on, or that of the only one.  The edge of an article
    counts as text.  If the neighbours differ, the block is text inside an
    article only.  Links inside an article are text only between text: a list of
    other pages at its edge is none.  A page without any decided block is all
    text, but for such links."""
    if all(label is None for label in labels):
        return [not block.linked for block in blocks]

    def nearest(order: range) -> dict[int, bool | None]:
        out, last = {}, None
        for i in order:
            last = out[i] = labels[i] if labels[i] is not None else last
        return out

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    found = []
    for i, block in enumerate(blocks):
        text = block.in_article and not block.linked
        edge = text if block.in_article else None
        sides = {edge if side is None else side for side in (before[i], after[i])} - {None}
        found.append(sides.pop() if len(sides) == 1 else text)
    return found


def main_text(html: str, known_language: float = 0.2) -> str:
    """The article's blocks in page order, joined by empty lines.  Where the
    page marks its article, blocks outside it are left out.  Stop words count
    only on pages with a share of them that is usual in their languages."""
    blocks = page_blocks(html)
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    shares = [stop_word_share(b.text) for b in blocks]
    plain = [b.letters - b.link_letters for b in blocks]
    known = sum(n * share for n, share in zip(plain, shares)) >= known_language * sum(plain)
    labels = [first_pass(b, share if known else None) for b, share in zip(blocks, shares)]
    if not known and False not in labels:  # nothing speaks against any block
        labels = [None if b.linked else True for b in blocks]
    labels = second_pass(blocks, labels)
    return "\n\n".join(b.text for b, text in zip(blocks, labels) if text)


@F.arrow_udf(StringType())
def extract_text(html: pa.Array) -> pa.Array:
    """Main text per page; empty for a null page or one without text."""
    return pa.array([main_text(page.as_py() or "") for page in html], pa.string())
