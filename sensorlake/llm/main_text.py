"""The main text of web pages, from flat text blocks and a small decision tree.

A page becomes a list of text blocks without hierarchy. Each block is described by
its number of words and its link density, those of the blocks before and after it,
and whether it lies in a part of the page that is named as content or as something
else. A decision tree trained on the labelled blocks below tells text from the rest.

Names mislead where they stand on an element around the text itself, such as
``content-sidebar-wrap`` or a form around the whole page. Such wrappers are found by
the text they hold and read as unnamed, so words and links decide in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

#: Blocks labelled by hand: part of the page (1 named as content, -1 as something
#: else, 0 unnamed), words, link density, words and link density of the block
#: before and of the block after, and whether the block is main text.
LABELLED = [
    (1, 9, 0.0, 6, 0.0, 80, 0.0, 1), (1, 1, 0.0, 60, 0.0, 75, 0.0, 1), (1, 120, 0.02, 9, 0.0, 40, 0.0, 1),
    (1, 40, 0.1, 120, 0.0, 1, 0.0, 1), (1, 3, 0.0, 0, 0.0, 12, 0.0, 1), (1, 300, 0.0, 1, 1.0, 8, 0.2, 1),
    (1, 15, 0.3, 3, 0.0, 0, 0.0, 1), (1, 2, 1.0, 30, 0.0, 44, 0.0, 1), (1, 1, 0.0, 1, 0.0, 1, 0.0, 1),
    (1, 30, 0.0, 12, 0.0, 2, 1.0, 1), (1, 90, 0.0, 40, 0.0, 1, 1.0, 1), (1, 4, 0.0, 9, 0.0, 3, 1.0, 1), (1, 8, 0.9, 20, 0.0, 6, 0.8, 1),
    (1, 5, 0.0, 2, 1.0, 4, 0.0, 1), (1, 48, 0.0, 2, 0.0, 1, 0.0, 1), (1, 11, 0.0, 14, 0.0, 9, 0.0, 1), (1, 1, 0.0, 48, 0.0, 3, 0.0, 1),
    (1, 6, 0.8, 11, 0.0, 7, 0.0, 1), (1, 220, 0.0, 180, 0.0, 260, 0.0, 1), (1, 3, 0.0, 5, 1.0, 6, 1.0, 1), (1, 75, 0.4, 4, 0.0, 2, 0.0, 1),
    (-1, 48, 0.0, 2, 0.0, 6, 0.0, 0), (-1, 110, 0.05, 40, 0.0, 80, 0.0, 0), (-1, 260, 0.0, 220, 0.0, 180, 0.0, 0), (-1, 25, 0.0, 70, 0.0, 35, 0.1, 0),
    (-1, 7, 0.0, 60, 0.0, 75, 0.0, 0), (-1, 60, 0.0, 9, 0.0, 50, 0.0, 0), (-1, 35, 0.2, 0, 0.0, 0, 0.0, 0), (-1, 14, 0.0, 33, 0.0, 28, 0.0, 0),
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 9, 0.0, 1, 1.0, 10, 0.0, 0), (-1, 12, 0.0, 90, 0.0, 0, 0.0, 0),
    (-1, 70, 0.0, 5, 0.0, 60, 0.0, 0), (-1, 30, 0.1, 12, 0.0, 33, 0.0, 0), (-1, 4, 0.5, 0, 0.0, 2, 1.0, 0),
    (-1, 150, 0.0, 6, 0.0, 3, 0.0, 0), (-1, 20, 0.0, 200, 0.0, 25, 0.0, 0), (-1, 2, 0.0, 2, 0.0, 6, 0.0, 0),
    (0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 1.0, 1, 1.0, 80, 0.0, 0), (0, 2, 1.0, 0, 0.0, 60, 0.0, 0),
    (0, 50, 0.0, 1, 1.0, 50, 0.0, 1), (0, 30, 0.0, 1, 1.0, 2, 1.0, 1), (0, 45, 0.0, 3, 1.0, 0, 0.0, 1), (0, 24, 0.1, 6, 0.9, 30, 0.0, 1),
    (0, 25, 0.9, 50, 0.0, 50, 0.0, 0), (0, 1, 1.0, 50, 0.0, 1, 1.0, 0), (0, 60, 0.8, 0, 0.0, 0, 0.0, 0), (0, 12, 1.0, 40, 0.0, 0, 0.0, 0),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 3, 1.0, 2, 1.0, 70, 0.0, 0), (0, 4, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 18, 0.9, 20, 0.8, 15, 0.9, 0), (0, 40, 0.7, 10, 0.5, 60, 0.0, 0), (0, 6, 0.0, 5, 0.0, 4, 0.0, 0),
    (0, 5, 0.2, 0, 0.0, 3, 1.0, 0), (0, 8, 0.0, 6, 0.5, 0, 0.0, 0), (0, 3, 0.0, 1, 1.0, 2, 0.0, 0),
    (0, 60, 0.0, 8, 0.0, 55, 0.0, 1), (0, 35, 0.1, 70, 0.0, 22, 0.0, 1), (0, 110, 0.05, 2, 1.0, 3, 1.0, 1),
    (0, 22, 0.0, 45, 0.0, 80, 0.1, 1), (0, 7, 0.0, 60, 0.0, 70, 0.0, 1), (0, 4, 0.0, 50, 0.0, 38, 0.0, 1),
    (0, 9, 0.0, 3, 0.0, 65, 0.0, 1), (0, 28, 0.0, 5, 0.0, 6, 0.0, 1), (0, 50, 0.2, 0, 0.0, 0, 0.0, 1),
]

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style noscript template head title textarea select option button iframe object svg math canvas".split())
CONTENT = frozenset("article main".split())
OTHER = frozenset("nav footer aside menu dialog".split())
FORM = "<form>"
#: Least words and most link density of a block of running text.
RUNNING_WORDS, RUNNING_LINKS = 20, 0.3
#: Words in class, id and role that name a part of a page which is not its text.
OTHER_NAMES = re.compile(
    r"(?i)(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|discussion|footer|login|menu|modal|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|"
    r"subscribe|toolbar|widgets?)(?![a-z])")


#: Where a tag, comment or declaration starts, and a whole one, quotes ignored.
MARKUP = re.compile(r"<[a-zA-Z/!?]")
WHOLE_MARKUP = re.compile(r"<[a-zA-Z/!?][^>]*>")
UNQUOTED = str.maketrans("\"'", "  ")


class Place(NamedTuple):
    """Where a block lies: part of the page (-2 where a tag says that it is not text), and whether it is unseen.

    ``names`` are those of the nearest element named as something else, ``around`` the
    place of that element, ``depth`` the number of such elements, and ``article`` the
    number of the main or article element between it and the block, if any.
    ``inside`` tells whether such elements lie in a main or article element themselves.
    """

    part: int = 0
    unseen: bool = False
    names: frozenset[str] = frozenset()
    around: Place | None = None
    depth: int = 0
    article: int = 0
    inside: bool = False


class Blocks(HTMLParser):
    """Text blocks of one page as ``[text, words, linked words, part]``; elements named in ``wrappers`` count as unnamed."""

    def __init__(self, wrappers: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.blocks, self.places, self.text, self.linked = [], [], [], 0
        self.open: list[tuple[str, Place]] = []
        self.count = Counter()
        self.articles = 0

    def _place(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def _flush(self) -> None:
        words = "".join(self.text).split()
        if words:
            place = self._place()
            self.blocks.append((" ".join(words), len(words), min(1.0, self.linked / len(words)), max(-1, place.part)))
            self.places.append(place)
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag != "br":
            self._flush()
        if tag in VOID:
            return
        place = self._place()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        names = {n for n in named.split() if OTHER_NAMES.search(n)} if tag != "body" and OTHER_NAMES.search(named) else set()
        if tag == "form":
            names.add(FORM)
        if place.part == -2 or tag in OTHER or tag == "header" and place.part == 0:
            place = place._replace(part=-2)
        elif names - self.wrappers:
            place = Place(-1, place.unseen, frozenset(names), place, place.depth + 1, inside=place.inside or place.part == 1)
        elif names:
            place = place._replace(part=min(0, place.part))
        elif tag in CONTENT and place.part == -1:
            self.articles += 1
            place = place._replace(article=self.articles)
        elif tag in CONTENT:
            place = place._replace(part=1)
        self.open.append((tag, place._replace(unseen=True) if tag in UNSEEN else place))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._flush()
        if self.count[tag]:
            while True:
                top, _ = self.open.pop()
                self.count[top] -= 1
                if top == tag:
                    break

    def handle_data(self, data):
        if not self._place().unseen:
            self.text.append(data)
            if self.count["a"]:
                self.linked += len(data.split())

    def parse_html_declaration(self, i):
        """Sections such as ``<![if IE]>`` are comments to a browser, whatever their keyword."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def finish(self) -> list[tuple]:
        """All blocks. Markup that has no end takes the rest of the page, as in a browser; if only a
        quote was left open, its tag ends at the next ``>``. Either way the page is read twice at most."""
        for again in (True, False):
            rest = self.rawdata
            if not MARKUP.match(rest):
                break
            self.rawdata = ""
            if again and not rest.startswith("<!--"):
                end = rest.rfind(">") + 1
                unfinished = MARKUP.search(rest, end)
                self.feed(WHOLE_MARKUP.sub(lambda m: m[0].translate(UNQUOTED), rest[:end])
                          + rest[end:unfinished.start() if unfinished else None])
        self.close()
        self._flush()
        return self.blocks

    def misleading(self) -> frozenset[str]:
        """Names of the elements around the page's text, where it lies in parts named as something else.

        These are the elements around a main or article element with more text than
        all such elements outside named parts. Without one, they are those around the
        running text if there is none elsewhere, or less of it than in a form.
        """
        own, elsewhere, articles, running = 0, 0, Counter(), Counter()
        for (_, words, links, part), place in zip(self.blocks, self.places):
            plain, long = words * (1 - links), words >= RUNNING_WORDS and links <= RUNNING_LINKS
            own += plain * (part == 1)
            elsewhere += plain * (long and part >= 0)
            if place.part == -1 and place.article:
                articles[place.article] += plain
            if place.part == -1 and long:
                running[id(place.around), place.names] += plain
        places = {p.article: p for p in self.places if p.part == -1}
        found = max(articles, key=articles.get, default=None)
        if found and articles[found] > own:
            return _names(places[found])
        held = {(id(p.around), p.names): p for p in self.places if p.part == -1}
        outer = [k for k in running if (not elsewhere or held[k].names == {FORM} and held[k].depth == 1 and running[k] > elsewhere)
                 and (not own or held[k].inside)]
        return _names(held[min(outer, key=lambda k: (held[k].depth, -running[k]))]) if outer else frozenset()


def _names(place: Place) -> frozenset[str]:
    found = set()
    while place and place.names:
        found |= place.names
        place = place.around
    return frozenset(found)


def grow_tree(rows: list[tuple]):
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to it, tree beyond it)."""
    labels = [r[-1] for r in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(part):
        bad = sum(r[-1] for r in part)
        return 2 * bad * (len(part) - bad) / len(part)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            parts = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            cost = sum(map(impurity, parts))
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, limit, parts
    if best is None:
        return int(2 * sum(labels) > len(labels))
    return best[1], best[2], *map(grow_tree, best[3])


def is_text(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2 if features[tree[0]] <= tree[1] else 3]
    return bool(tree)


def main_text(html: str | None, tree) -> str:
    """The text blocks that the tree keeps, in page order, joined by single spaces."""
    page = Blocks()
    page.feed(html or "")
    blocks = page.finish()
    if wrappers := page.misleading():
        page = Blocks(wrappers)
        page.feed(html)
        blocks = page.finish()
    around = [("", 0, 0.0, 0), *blocks, ("", 0, 0.0, 0)]
    return " ".join(text for (_, *before, _), (text, words, links, part), (_, *after, _) in zip(around, blocks, around[2:])
                    if is_text(tree, (part, words, links, *before, *after)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; text is empty where a page has none.

    Null html counts as empty, markup left open ends with the page, repeated rows
    are repeated, and other columns are not read.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = grow_tree(LABELLED)
        for batch in batches:
            text = [main_text(html, tree) for html in batch.html]
            yield batch[["page_id", "url"]].astype({"page_id": "Int64"}).assign(text=text, n_chars=[len(t) for t in text])

    rows = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
