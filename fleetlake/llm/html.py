"""Extract the main text of web pages.

A page is cut into flat text blocks.  Each is described by its words and share of
linked words, those of the blocks beside it, and the kind of region it lies in.  A
decision tree fitted to a small labelled table tells text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

# A comment, a declaration, or a tag whose quoted values may hold ">".  Possessive, so that
# broken markup costs no more than its length.
TAG = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
)
HINT = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is not text of the page.
SKIPPED = frozenset("script style noscript template svg math iframe object canvas audio video head title textarea select option button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Regions around the text, by element and by words in class, id or role.
AROUND = frozenset("nav header footer aside menu dialog".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus footer header login menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the ones that hold articles of their own, such as readers' comments.
OTHER_ARTICLES = frozenset("comment comments disqus related replies respond".split())
TEXT_REGIONS = frozenset("article main".split())
# Region of what may lie around the text: words and links decide there.
DOUBTFUL = -0.5


@dataclass
class Block:
    """One block's text, its words, how many of them are linked, and its region.

    ``region`` is 1 inside the page's article, -1 inside something around it, DOUBTFUL
    inside what may be either, else 0.
    """

    text: str
    words: int
    linked: int
    region: float


def _region(name: str, attributes: str, outer: float) -> float:
    """The region of an element inside another; -2 is one around the text in which no article can open.

    A form, or a name like ``has-sidebar`` that only contains a telling word, proves
    nothing: it may wrap the whole page.
    """
    if outer < -1:
        return outer
    names = [re.findall(r"[a-z]+", n) for m in HINT.findall(attributes) for n in m.lower().strip("\"'").split()]
    hints = {w for n in names for w in n}
    if name in ("body", "html"):
        return 1 if "article" in hints else outer
    telling = {w for n in names if AROUND_WORDS.issuperset(n) for w in n}
    if telling or name in AROUND and not (name == "header" and outer > 0):
        return -2 if outer > 0 or telling & OTHER_ARTICLES else -1
    if name in TEXT_REGIONS:
        return 1
    if outer == -1:
        return outer
    if name == "form" or hints & AROUND_WORDS:
        return DOUBTFUL
    return 1 if "article" in hints else outer


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and crossed elements are tolerated."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, float]] = []  # elements that aren't inline, with their regions
    region, in_link, place = 0, False, 0

    def text(piece: str) -> None:
        if piece:
            parts.append(piece)
            if in_link:
                linked.append(piece)

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            out.append(Block(" ".join(words), len(words), min(len(words), len(html.unescape(" ".join(linked)).split())), max(region, -1)))
        parts.clear()
        linked.clear()

    while tag := TAG.search(page, place):
        text(page[place : tag.start()])
        place = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in SKIPPED:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, place)
                if end:
                    place = end.end()
                elif name in ("script", "style"):
                    place = len(page)
        elif name == "a":
            in_link = not tag[1]
        elif name not in INLINE:
            close()
            if name in VOID:
                continue
            if not tag[1]:
                if name == "p" and open_ and open_[-1][0] == "p":  # a paragraph ends where the next begins
                    open_.pop()
                open_.append((name, _region(name, tag[3], open_[-1][1] if open_ else 0)))
            elif any(name == o for o, _ in open_):
                while open_.pop()[0] != name:
                    pass
            region, in_link = open_[-1][1] if open_ else 0, False
    text(page[place:])
    close()
    return out


Features = tuple[float, ...]
FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after", "region")


def features(found: list[Block]) -> list[Features]:
    """Each block's features, in the order of FEATURES; beyond the page's ends there are no words."""
    own = [(float(b.words), b.linked / b.words) for b in found]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [(*own[k], *around[k], *around[k + 2], float(b.region)) for k, b in enumerate(found)]


# Labelled blocks, made up for training, with the features above: 1 is text to keep.
LABELLED = (
    # Articles in their own element: headings, long and very short paragraphs, a list of links.
    ((9, 0.0, 8, 0.0, 60, 0.0, 1), 1), ((60, 0.0, 9, 0.0, 2, 0.0, 1), 1), ((2, 0.0, 60, 0.0, 45, 0.1, 1), 1),
    ((45, 0.1, 2, 0.0, 1, 0.0, 1), 1), ((1, 0.0, 45, 0.1, 12, 0.0, 1), 1), ((12, 0.0, 1, 0.0, 10, 0.0, 1), 1),
    ((6, 1.0, 40, 0.0, 30, 0.0, 1), 1), ((1, 1.0, 3, 0.0, 0, 0.0, 1), 1), ((3, 0.0, 1, 1.0, 1, 1.0, 1), 1),
    ((2, 1.0, 2, 1.0, 2, 1.0, 1), 1), ((4, 0.0, 5, 1.0, 6, 1.0, 1), 1), ((20, 0.8, 3, 1.0, 4, 1.0, 1), 1),
    ((1, 0.0, 2, 1.0, 0, 0.0, 1), 1), ((7, 0.6, 1, 0.0, 9, 0.9, 1), 1), ((30, 0.9, 50, 0.9, 1, 1.0, 1), 1),
    ((5, 0.0, 0, 0.0, 3, 1.0, 1), 1), ((3, 0.4, 4, 0.6, 2, 0.7, 1), 1), ((15, 1.0, 1, 1.0, 1, 0.0, 1), 1),
    # Menus, notices, adverts, forms, footers and comments, whatever their length.
    ((1, 1.0, 0, 0.0, 1, 1.0, -1), 0), ((1, 1.0, 1, 1.0, 9, 0.0, -1), 0), ((8, 0.0, 1, 1.0, 9, 0.0, -1), 0),
    ((40, 0.0, 1, 1.0, 9, 0.0, -1), 0), ((120, 0.0, 60, 0.0, 3, 0.0, -1), 0), ((14, 0.1, 60, 0.0, 0, 0.0, -1), 0),
    ((25, 0.0, 30, 0.0, 22, 0.0, -1), 0), ((2, 0.0, 25, 0.0, 2, 0.5, -1), 0), ((70, 0.0, 2, 0.0, 80, 0.0, -1), 0),
    ((20, 0.0, 3, 1.0, 0, 0.0, -1), 0), ((35, 0.0, 2, 1.0, 50, 0.0, -1), 0), ((90, 0.05, 12, 0.9, 8, 0.0, -1), 0),
    ((6, 0.0, 2, 0.6, 2, 1.0, -1), 0), ((50, 0.0, 0, 0.0, 0, 0.0, -1), 0), ((28, 0.1, 45, 0.0, 33, 0.0, -1), 0),
    ((10, 0.5, 80, 0.0, 60, 0.1, -1), 0), ((1, 0.0, 90, 0.0, 1, 0.0, -1), 0), ((150, 0.0, 4, 0.0, 2, 1.0, -1), 0),
    # Forms and wrappers that may hold the whole page or only fields and buttons: words and links decide.
    ((60, 0.0, 1, 0.0, 45, 0.0, DOUBTFUL), 1), ((45, 0.1, 60, 0.0, 50, 0.0, DOUBTFUL), 1), ((25, 0.0, 45, 0.0, 1, 1.0, DOUBTFUL), 1),
    ((90, 0.02, 0, 0.0, 0, 0.0, DOUBTFUL), 1), ((15, 0.0, 30, 0.0, 20, 0.0, DOUBTFUL), 1), ((35, 0.0, 0, 0.0, 60, 0.0, DOUBTFUL), 1),
    ((1, 0.0, 16, 0.0, 1, 0.0, DOUBTFUL), 0), ((2, 0.0, 2, 0.0, 1, 0.0, DOUBTFUL), 0), ((8, 0.0, 2, 1.0, 3, 0.0, DOUBTFUL), 0),
    ((1, 1.0, 40, 0.0, 1, 1.0, DOUBTFUL), 0), ((30, 0.9, 2, 1.0, 5, 1.0, DOUBTFUL), 0), ((14, 0.8, 50, 0.0, 9, 1.0, DOUBTFUL), 0),
    # Pages without such elements: words and links decide.
    ((40, 0.0, 6, 0.0, 55, 0.0, 0), 1), ((55, 0.02, 40, 0.0, 30, 0.0, 0), 1), ((30, 0.1, 55, 0.02, 3, 1.0, 0), 1),
    ((8, 0.0, 2, 1.0, 40, 0.0, 0), 1), ((5, 0.0, 50, 0.0, 45, 0.0, 0), 1), ((12, 0.0, 38, 0.0, 41, 0.1, 0), 1),
    ((24, 0.2, 3, 1.0, 60, 0.0, 0), 1), ((90, 0.05, 0, 0.0, 0, 0.0, 0), 1), ((18, 0.0, 0, 0.0, 0, 0.0, 0), 1),
    # Headings and short lines there belong to the text beside them, and a short page is all text.
    ((4, 0.0, 0, 0.0, 30, 0.0, 0), 1), ((1, 0.0, 40, 0.0, 30, 0.0, 0), 1), ((1, 0.0, 8, 0.0, 12, 0.0, 0), 1),
    ((3, 0.0, 5, 0.0, 4, 0.0, 0), 1), ((2, 0.0, 30, 0.0, 0, 0.0, 0), 1), ((1, 0.0, 0, 0.0, 0, 0.0, 0), 1),
    ((5, 0.0, 0, 0.0, 3, 0.0, 0), 1), ((3, 0.0, 5, 0.0, 0, 0.0, 0), 1), ((3, 0.0, 2, 1.0, 5, 0.0, 0), 1),
    ((6, 0.0, 40, 0.0, 3, 1.0, 0), 1), ((2, 0.0, 1, 1.0, 60, 0.1, 0), 1), ((9, 0.4, 40, 0.0, 35, 0.0, 0), 1),
    ((6, 0.0, 1, 1.0, 2, 0.0, 0), 1), ((2, 0.0, 6, 0.0, 1, 1.0, 0), 1), ((1, 0.0, 25, 0.1, 2, 1.0, 0), 1),
    # Lone words among menus, and the menus.
    ((1, 0.0, 1, 1.0, 1, 1.0, 0), 0), ((2, 0.0, 3, 1.0, 1, 1.0, 0), 0), ((5, 0.0, 1, 1.0, 4, 0.9, 0), 0),
    ((3, 0.0, 1, 1.0, 0, 0.0, 0), 0), ((1, 1.0, 8, 0.0, 1, 1.0, 0), 0), ((2, 1.0, 1, 1.0, 30, 0.0, 0), 0),
    ((1, 1.0, 0, 0.0, 2, 1.0, 0), 0), ((2, 1.0, 1, 1.0, 1, 1.0, 0), 0), ((3, 1.0, 30, 0.1, 4, 1.0, 0), 0),
    ((14, 0.9, 2, 1.0, 40, 0.0, 0), 0), ((35, 0.8, 20, 0.9, 9, 1.0, 0), 0), ((20, 0.7, 60, 0.0, 12, 1.0, 0), 0),
    ((4, 0.0, 3, 1.0, 2, 1.0, 0), 0), ((7, 0.0, 4, 1.0, 0, 0.0, 0), 0), ((3, 0.0, 2, 1.0, 5, 0.5, 0), 0),
)

Tree = int | tuple[int, float, "Tree", "Tree"]


def grow(rows: list[tuple[Features, int]], depth: int = 8) -> Tree:
    """A decision tree that splits off the purest halves first; ties keep the text."""
    kept = sum(label for _, label in rows)
    if not depth or kept in (0, len(rows)):
        return int(2 * kept >= len(rows))

    def impurity(part: list[tuple[Features, int]]) -> float:
        share = sum(label for _, label in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for place in range(len(FEATURES)):
        values = sorted({f[place] for f, _ in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            halves = [r for r in rows if r[0][place] <= cut], [r for r in rows if r[0][place] > cut]
            mixed = impurity(halves[0]) + impurity(halves[1])
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, place, cut, halves
    if best is None:
        return int(2 * kept >= len(rows))
    return best[1], best[2], grow(best[3][0], depth - 1), grow(best[3][1], depth - 1)


def is_text(tree: Tree, row: Features) -> bool:
    """Follow the tree to its verdict."""
    while not isinstance(tree, int):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return bool(tree)


def main_text(page: str, tree: Tree) -> str:
    """The text blocks that the tree keeps, joined by spaces."""
    found = blocks(page)
    return " ".join(b.text for b, row in zip(found, features(found)) if is_text(tree, row))


def extract_text(
    pages: DataFrame, labelled: tuple[tuple[Features, int], ...] = LABELLED, key: str = "page_id", url: str = "url", source: str = "html"
) -> DataFrame:
    """Each page's main ``text`` and its length ``n_chars`` in code points.

    Scripts, styles, markup and everything around the text go; character references
    are decoded, and white space within a block becomes one space.  A null or empty
    page, and one without text, gives an empty text.
    """
    tree = grow(list(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [main_text(page or "", tree) for page in part.column(2).to_pylist()]
                counts = pa.array([len(t) for t in texts], pa.int64())
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), counts], [key, url, "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, url, source).mapInArrow(run, f"`{key}` {kind}, `{url}` string, text string, n_chars long")
