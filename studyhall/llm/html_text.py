"""Main text of web pages by two passes of block rules.

The first pass decides blocks by their place on the page, link density, length
and density of stop words.  The second gives each undecided block, such as a
short one, the label of the nearest decided neighbour in its part of the page.
Lines of links are decided by their place only outside the article, and a long block
doesn't follow them, as it may be prose in a language without known stop words.

Both passes and the search for tags take time in proportion to the page, also if it is
broken: an unfinished tag reaches to the last ``>`` of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has he in is it not of on or that the this to was with you
    au avec ce dans de des du elle en est et il la le les mais ne par pas pour que qui sur un une
    auf aus das den der die ein eine er es für ich ist mit nicht sich sie und von zu
    al como con del el ella ellas ellos este la las lo los más no para pero por se su y
    """.split()
)
# Elements whose content is never text.
RAW = "script|style|noscript|template|svg|iframe|object|textarea|select|button|title|canvas"
# Elements that never hold the main text, and those that do.
ASIDE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
# Elements that stay within a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that name parts beside the main text.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|nav(?:bar|igation)?|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+(?:>.*?(?:</\1\s*>|\Z)|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S,
)
WORD = re.compile(r"[^\W\d_]+")

SHORT = 70
STOP_DENSITY = 0.15
LINK_DENSITY = 0.33


class Block:
    """Text between two block tags, with the part of the page it stands in."""

    def __init__(self, part: int, kind: str) -> None:
        self.pieces: list[str] = []
        self.linked = 0
        self.part, self.kind = part, kind
        self.text = ""

    @property
    def is_links(self) -> bool:
        return self.linked > LINK_DENSITY * len(self.text)

    def label(self) -> bool | None:
        """Main text or not; None if undecided."""
        if self.kind == "aside":
            return False
        if self.is_links:
            return None if self.kind == "main" else False
        words = WORD.findall(self.text.lower())
        if len(self.text) >= SHORT and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
            return True
        return None


class OpenPart:
    """An element that began a part of the page, and what to go back to at its end."""

    def __init__(self, name: str, part: int, kind: str, block: Block | None = None) -> None:
        self.name, self.part, self.kind = name, part, kind
        self.block = block  # of an element within a line: the block that goes on after it
        self.inner = 0  # block elements opened in it and not closed yet


def blocks(html: str) -> list[Block]:
    """Blocks of a page that have text, in order."""
    open_parts: list[OpenPart] = []
    names: Counter[str] = Counter()  # of the open parts
    part, parts, kind, links = 0, 0, "page", 0
    block, end = Block(0, "page"), 0
    found = [block]

    def add(raw: str) -> None:
        if raw:
            text = unescape(raw)
            block.pieces.append(text)
            if links:
                block.linked += len(text.strip())

    def close(depth: int) -> Block | None:
        """End the open part at ``depth`` and those in it."""
        nonlocal part, kind
        gone = open_parts[depth]
        part, kind = gone.part, gone.kind
        names.subtract(p.name for p in open_parts[depth:])
        del open_parts[depth:]
        return gone.block

    for mark in MARKUP.finditer(html, 0, html.rfind(">") + 1):
        add(html[end : mark.start()])
        end = mark.end()
        if not mark[3]:
            continue
        closing, name = mark[2], mark[3].lower()
        inline = name in INLINE
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            block.pieces.append(" ")
        if inline and (name in VOID or not names[name] and (closing or kind == "aside" or not mark[4])):
            continue
        named = "" if closing else " ".join(filter(None, (v for m in NAMES.findall(mark[4]) for v in m)))
        beside = name in ASIDE or (name == "header" and kind != "main") or (named and BESIDE.search(named) and name not in ("html", "body"))
        if inline and not closing and not beside and not names[name]:
            continue
        resumed = None
        if closing:
            if names[name]:
                resumed = close(next(i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i].name == name))
            elif open_parts and open_parts[-1].block and not open_parts[-1].inner:
                close(len(open_parts) - 1)  # the line ends, and with it what stands in it
            elif open_parts:
                open_parts[-1].inner -= 1
        elif name not in VOID and (beside or name in MAIN or names[name]):
            open_parts.append(OpenPart(name, part, kind, block if inline else None))
            names[name] += 1
            if beside or name in MAIN:
                parts += 1
                part, kind = parts, "aside" if beside or kind == "aside" else "main"
            elif inline:
                continue
        elif open_parts and name not in VOID:
            open_parts[-1].inner += 1
        if resumed:
            block = resumed
            continue
        block = Block(part, kind)
        found.append(block)
        if not inline:
            links = 0
    add(html[end:])
    for b in found:
        b.text = " ".join("".join(b.pieces).split())
    return [b for b in found if b.text]


def _nearest(all_blocks: list[Block], labels: list[bool | None], order: range, links: bool) -> list[int | None]:
    """For each block the decided one of its part that comes before it in ``order``; lines of links count only with ``links``."""
    last: dict[int, int] = {}
    found: list[int | None] = [None] * len(labels)
    for i in order:
        part = all_blocks[i].part
        found[i] = last.get(part)
        if labels[i] is not None and (links or labels[i] or not all_blocks[i].is_links):
            last[part] = i
    return found


def main_text(html: str) -> str:
    """Main text of a page: its blocks in order, one line each."""
    all_blocks = blocks(html)
    labels = [b.label() for b in all_blocks]
    onward = range(len(labels))
    near = {links: [_nearest(all_blocks, labels, order, links) for order in (onward, onward[::-1])] for links in (True, False)}
    anything = any(labels)
    out = []
    for i, (b, label) in enumerate(zip(all_blocks, labels)):
        if label is None:
            decided = [side[i] for side in near[len(b.text) < SHORT] if side[i] is not None]
            label = labels[min(decided, key=lambda j: (abs(j - i), j))] if decided else b.kind == "main" or not anything
        if label:
            out.append(b.text)
    return "\n".join(out)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with a column ``text`` that holds each page's main text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break.  Null pages, and pages without
    main text, get an empty text; nothing is cut from long ones.
    """

    @F.pandas_udf("string")
    def main_texts(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page or ""))

    return with_code(pages).withColumn(text, main_texts(F.col(html)))
