"""Extract the main text of web pages by two passes over their blocks.

The markup cuts a page into blocks. The first pass judges each block by the share of
stop words, its length and the share of its characters inside links; blocks too short
or too plain to tell stay open. In the second pass an open block takes the label of its
nearest decided neighbours, and counts as main text where they disagree only if it lies
inside the page's article. Where no block has enough stop words, open neighbours are judged
by their joint length. Elements that never hold article text (menus, forms, scripts
and the like) are left out before the first pass, also when their end tag is missing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of European languages.
STOP_WORDS = frozenset(
    """
    a and are as at be by for from in is it not of on or that the this to was which with
    als auf das dem den der des die ein eine im ist mit nicht sich und von zu
    au avec dans de des du elle en est et la le les par pas pour que qui sur un une
    al como con del el es las lo los no por se su una y
    che della di gli il non per sono ao da do dos em mais não os para uma aan een het niet op te van voor att det från för och på som til
    jest na nie się to w z że a je ve bir bu için ile
    и в во не на что он она с со как а то все это по но из у к от за для о был была его
    і та що до є και το του την της να με στο για
    """.split()
)
#: Elements whose whole content is left out.
LEFT_OUT = frozenset("aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split())
#: Elements that hold text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title noscript iframe template".split())
RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in RAW}
#: Elements that run on inside a block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class and id words of parts that are not article text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|"
    r"related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: A comment or a tag. A quote without a partner ends with its tag, so no part of a page is searched twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|"""
    r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>"[^"]*"|'[^']*'|[^'">]++)*+)(?:>|["'][^>]*(?:>|\Z)|\Z)""",
    re.DOTALL,
)
WORD = re.compile(r"\w+")

LONG, DENSE, LINKED = 70, 0.12, 0.4
GOOD, BAD, OPEN = 1, -1, 0
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Start tags that end an open paragraph or list item.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]),
}
#: Elements inside which those further out stay open.
SCOPES = {"p": frozenset("table td th button object".split()), "li": frozenset("ul ol menu".split())}


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    link_chars: int
    in_article: bool
    heading: bool
    within: int = -1  # the innermost open element with a boilerplate name

    def label(self) -> int:
        """First pass: main text, boilerplate or still open."""
        if self.link_chars > LINKED * len(self.text):
            return BAD
        if len(self.text) < LONG or self.heading:
            return OPEN
        words = WORD.findall(self.text.lower())
        dense = sum(w in STOP_WORDS for w in words) >= DENSE * max(1, len(words))
        return GOOD if dense else OPEN


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text outside elements that are left out.

    Every tag is looked at once, and an element is left once, so the time grows with the
    page's length also where tags, quotes or elements are never closed.
    """
    found: list[Block] = []
    text: list[str] = []
    links: list[int] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements, whether each is left out, and whether its name speaks against it
    open_names: Counter[str] = Counter()
    scopes: dict[str, list[str]] = {name: [] for name in ENDED_BY}
    hidden = article = linked = heading = 0
    around: list[int] = []  # for each named element the one around it, or -1
    named = -1
    around_article: int | None = None  # innermost named element around the page's first article

    def close_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, sum(links), article > 0, heading > 0, named))
        text.clear()
        links.clear()

    def close_element(name: str) -> None:
        nonlocal hidden, article, linked, heading, named
        last = ""
        while stack and last != name:
            last, was_hidden, was_named = stack.pop()
            open_names[last] -= 1
            hidden -= was_hidden
            article -= last in ("article", "main")
            linked -= last == "a"
            heading -= last in HEADINGS
            if was_named:
                named = around[named]
            for ended, scope in scopes.items():
                if last == ended or last in SCOPES[ended]:
                    scope.pop()

    at, last_end = 0, html.rfind(">")
    while True:
        tag = MARKUP.search(html, at)
        if tag and tag[2] and tag.start() > last_end:
            tag = None  # no tag ends after this place, so the rest is text
        if not hidden:
            piece = html[at : tag.start() if tag else len(html)]
            text.append(piece)
            if linked:
                links.append(len(" ".join(unescape(piece).split())))
        if not tag:
            close_block()
            return without_named(found, around, around_article)
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name not in INLINE and not hidden:
            close_block()
        if closing:
            if open_names[name]:
                close_element(name)
            continue
        for ended, by in ENDED_BY.items():
            if name in by and scopes[ended] and scopes[ended][-1] == ended:
                close_element(ended)
        if name in RAW:
            end = RAW_ENDS[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].rstrip().endswith("/"):
            is_named = any(BOILERPLATE_NAMES.search(a or b or c) for a, b, c in NAMED.findall(tag[3]))
            is_named = is_named and name not in ("html", "body", "article", "main")
            out = name in LEFT_OUT and not (name == "header" and article) or is_named and name in INLINE
            is_named = is_named and not out
            if is_named:
                around.append(named)
                named = len(around) - 1
            if name in ("article", "main") and around_article is None and not hidden:
                around_article = named
            stack.append((name, out, is_named))
            open_names[name] += 1
            for ended, scope in scopes.items():
                if name == ended or name in SCOPES[ended]:
                    scope.append(name)
            hidden += out
            article += name in ("article", "main")
            linked += name == "a"
            heading += name in HEADINGS


def without_named(blocks: list[Block], around: list[int], around_article: int | None) -> list[Block]:
    """Leave out elements with a boilerplate name, but none around the article or, without one, most of the text.

    ``around`` holds for each named element the one around it, which always comes before it.
    """
    kept = [False] * len(around)
    if around_article is None:
        total = sum(len(b.text) for b in blocks)
        chars = [0] * len(around)
        for block in blocks:
            if block.within >= 0:
                chars[block.within] += len(block.text)
        for element in range(len(around) - 1, -1, -1):
            if around[element] >= 0:
                chars[around[element]] += chars[element]
        kept = [2 * n > total for n in chars]
    else:
        while around_article >= 0:
            kept[around_article] = True
            around_article = around[around_article]
    for element, outer in enumerate(around):
        kept[element] = kept[element] and (outer < 0 or kept[outer])
    return [b for b in blocks if b.within < 0 or kept[b.within]]


def first_labels(blocks: list[Block]) -> list[int]:
    """Labels of the first pass. Where no block has enough stop words, neighbours that are open count by their joint length.

    A block of links inside the article stays open if it stands alone; several in a row are a menu.
    """
    labels = [b.label() for b in blocks]
    around = [OPEN, *labels, OPEN]
    labels = [
        OPEN if label == BAD and block.in_article and BAD not in (around[i], around[i + 2]) else label
        for i, (block, label) in enumerate(zip(blocks, labels, strict=True))
    ]
    if GOOD in labels:
        return labels
    start = 0
    for end in range(len(blocks) + 1):
        if end == len(blocks) or labels[end] == BAD:
            if sum(len(b.text) for b in blocks[start:end]) >= LONG:
                labels[start:end] = [GOOD] * (end - start)
            start = end + 1
    return labels


def nearest(blocks: list[Block], labels: list[int]) -> list[int]:
    """The last label decided before each block; inside the article only its own blocks count."""
    found, last, last_inside = [], OPEN, OPEN
    for block, label in zip(blocks, labels, strict=True):
        found.append(last_inside if block.in_article else last)
        last = label or last
        if block.in_article:
            last_inside = label or last_inside
    return found


def main_text(html: str) -> str:
    """The main text of one page; empty if it has none."""
    blocks = blocks_of(html)
    first = first_labels(blocks)
    before, after = nearest(blocks, first), nearest(blocks[::-1], first[::-1])[::-1]
    kept = []
    for block, label, a, b in zip(blocks, first, before, after, strict=True):
        near = a + b or (GOOD if block.in_article else BAD)
        if block.in_article and a != b:  # only a menu on both sides speaks against a part of the article
            near = GOOD
        if (label or near) > 0:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Blocks follow in page order with one space between them. A null or empty page has an
    empty text. Repeated rows are extracted each for itself; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch[2]]
            columns = [batch[0], batch[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
