"""Main text of web pages by the text ratio of their tag paths.

Every text block of a page has a path of open tags from the root down. Blocks
on the paths of an article are long and full of punctuation; those of menus,
adverts and footers are short. Text length and punctuation are summed for each
path, divided by the number of its blocks, smoothed over the blocks in page
order and multiplied. Paths above a share of the page's spread hold the
article, and the element that holds most of their text gives it its bounds, so
that short paragraphs and headings beside long ones are kept.

Elements that never hold article text are left out beforehand: scripts, styles,
forms, navigation, page headers and footers, asides, and hidden blocks or those
whose class, id or role says so (adverts, notices, comments and so on). Hidden
or named blocks, forms and headers stay if they hold most of the page's text;
reader comments, which can be longer than the article, only if they hold its
title too.

Every element knows the one around it, so the work grows with the length of a
page, however deep its elements lie in each other.

Defined results: a null or empty page, or one without text, gives an empty
text. Broken markup is read as browsers do: unclosed elements end with their
parent, stray end tags are ignored, a cut-off tag at the end is dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
                   r"|</?[A-Za-z][^<>]*\Z|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

RAW = frozenset("script style noscript template textarea title iframe object svg math select".split())
ASIDE = frozenset("head nav footer aside button menu".split()) | RAW
#: Left out like the above, but some pages wrap everything in one.
WRAPPERS = frozenset(["form", "dialog"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: A new element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOT_IN_PARAGRAPH = frozenset("p div article section main header footer nav aside ul ol dl table pre form h1 h2 h3 h4 h5 h6 blockquote hr figure".split())
SCOPES = frozenset("html body div article section main ul ol dl table td th blockquote".split())
#: Reader comments.
DISCUSSION = frozenset("comment comments disqus replies respond".split())
#: Classes, ids and roles that mark what does not belong to an article, alone or at either end as in ``cookie-notice`` and ``ad-slot``.
NOISE = DISCUSSION | frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav "
                               "navbar navigation newsletter notice notices pagination popup promo promotion related share sharing sidebar "
                               "social sponsor sponsored subscribe widget toolbar contentinfo complementary search".split())
#: Names such as ``has-sidebar`` speak of something beside the element.
BESIDE = frozenset("has no with without".split())
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
PUNCTUATION = re.compile(r"[,.;:!?、。，]")
THRESHOLD = 0.1
#: Share of the article's usual block length that the blocks of a content path have at least.
OWN_LENGTH = 0.5
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])


def _attributes(written: str) -> dict[str, str]:
    """Values by lower-case name; the first of a repeated attribute counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), "".join(values))
    return found


def _noise(attributes: dict[str, str]) -> frozenset[str]:
    """What marks an element as something other than an article: the noise words of its names, or that it is hidden."""
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or HIDDEN_STYLE.search(attributes.get("style", "")):
        return frozenset(["hidden"])
    found: set[str] = set()
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split():
        words = re.findall(r"[^\W\d_]+", CAMEL.sub(" ", name).lower())
        if words and BESIDE.isdisjoint(words):
            found |= NOISE & {words[0], words[-1]}
    return frozenset(found)


class _OpenTags:
    """The open tags of a page, with the places of each name, so that the tag that an end tag or a new one ends is found at once."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, int, int, bool]] = []  # name, element, noise around it, whether its text is left out
        self.places: dict[str, list[int]] = defaultdict(list)

    @staticmethod
    def _kinds(name: str) -> list[str]:
        return [name] + ["/block"] * (name not in INLINE) + ["/scope"] * (name in SCOPES)

    def last(self, name: str) -> int:
        return self.places[name][-1] if self.places.get(name) else -1

    def open(self, name: str, element: int, noise: int, left_out: bool) -> None:
        for kind in self._kinds(name):
            self.places[kind].append(len(self.tags))
        self.tags.append((name, element, noise, left_out))

    def cut(self, place: int) -> None:
        while len(self.tags) > place:
            for kind in self._kinds(self.tags.pop()[0]):
                self.places[kind].pop()

    def end(self, name: str) -> None:
        """An end tag; that of an inline element reaches no further than the block it stands in."""
        place = self.last(name)
        if place >= 0 and (name not in INLINE or place > self.last("/block")):
            self.cut(place)

    def make_room(self, name: str) -> None:
        """End the element that a new one of this name cannot stand in."""
        place = max(map(self.last, CLOSES.get(name, ())), default=-1)
        if name in NOT_IN_PARAGRAPH:
            place = max(place, self.last("p"))
        if place >= 0 and place >= self.last("/scope"):
            self.cut(place)


@dataclass
class Page:
    """Elements by number, each behind the one around it, and text blocks in page order. Element 0 is the page."""

    around: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])  # number of the element's tag path
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and text


@dataclass
class _Noise:
    """Elements that look like noise, each behind the one around it. Number 0 stands for none."""

    around: list[int] = field(default_factory=lambda: [0])
    discussion: list[bool] = field(default_factory=lambda: [False])
    titled: list[bool] = field(default_factory=lambda: [False])

    def add(self, around: int, words: frozenset[str]) -> int:
        self.around.append(around)
        self.discussion.append(not DISCUSSION.isdisjoint(words))
        self.titled.append(False)
        return len(self.around) - 1

    def kept(self, found: list[tuple[int, list[tuple[int, str]]]]) -> list[bool]:
        """By number, whether text in it belongs to the page nevertheless.

        An element that holds most of the page's text is no noise, whatever it
        is called, unless it holds comments without the title. A single block,
        as an advert beside a very short article, is only kept if there is no
        other text.
        """
        count = len(self.around)
        held, first, last, titled = [0] * count, [len(found)] * count, [-1] * count, self.titled.copy()
        for i, (_, texts) in enumerate(found):
            for noise, text in texts:
                held[noise] += sum(map(len, text.split()))
                first[noise], last[noise] = min(first[noise], i), i
        for k in range(count - 1, 0, -1):
            up = self.around[k]
            held[up] += held[k]
            first[up], last[up], titled[up] = min(first[up], first[k]), max(last[up], last[k]), titled[up] or titled[k]
        kept = [True] * count
        for k in range(1, count):
            most = 2 * held[k] > held[0] and first[k] < last[k] and (titled[k] or not self.discussion[k])
            kept[k] = kept[self.around[k]] and (held[k] == held[0] or most)
        return kept


def read_page(html: str) -> Page:
    """The elements and text blocks of a page, without those in noise."""
    page, marks, tags = Page(), _Noise(), _OpenTags()
    numbers: dict[tuple[int, str], int] = {}  # of tag paths, by the path around and the last tag with its classes
    found: list[tuple[int, list[tuple[int, str]]]] = []
    text: list[tuple[int, str]] = []
    raw = ""

    def end_block() -> None:
        if any(not t.isspace() for _, t in text):
            found.append((tags.tags[-1][1] if tags.tags else 0, text.copy()))
        text.clear()

    for token in TOKEN.finditer(html):
        cdata, slash, name, attributes, words = token.groups()
        if raw and not (slash and name.lower() == raw):
            continue
        if words or cdata:
            _, _, noise, left_out = tags.tags[-1] if tags.tags else ("", 0, 0, False)
            if not left_out:
                text.append((noise, unescape(words) if words else cdata))
            continue
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if slash:
            raw = ""
            tags.end(name)
            continue
        if name in VOID:
            continue
        tags.make_room(name)
        _, element, noise, left_out = tags.tags[-1] if tags.tags else ("", 0, 0, False)
        values = _attributes(attributes) if attributes else {}
        words = _noise(values) if values and name not in ("html", "body", "article", "main") else frozenset()
        if words or name in WRAPPERS or name == "header" and tags.last("article") == tags.last("main") == -1:
            noise = marks.add(noise, words)
        if name == "h1":
            marks.titled[noise] = True
        if name not in INLINE:
            path = page.paths[element], f"{name}.{values.get('class', '')}"
            page.around.append(element)
            page.names.append(name)
            page.paths.append(numbers.setdefault(path, len(numbers) + 1))
            element = len(page.around) - 1
        tags.open(name, element, noise, left_out or name in ASIDE)
        if name in RAW and not attributes.endswith("/"):
            raw = name
    end_block()
    kept = marks.kept(found)
    joined = ((element, " ".join("".join(t for noise, t in texts if kept[noise]).split())) for element, texts in found)
    page.blocks = [block for block in joined if block[1]]
    return page


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by spaces."""
    page = read_page(html or "")
    if not page.blocks:
        return ""
    paths = [page.paths[element] for element, _ in page.blocks]
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, (_, text) in zip(paths, page.blocks):
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1

    def smooth(values: list[float]) -> np.ndarray:
        return np.convolve(np.pad(values, 2, mode="edge"), SMOOTHING, mode="valid")

    ratio = smooth([length[p] / count[p] for p in paths]) * (1 + smooth([marks[p] / count[p] for p in paths]))
    by_path = defaultdict(float)
    for path, r in zip(paths, ratio):
        by_path[path] = max(by_path[path], r)
    cut = THRESHOLD * (max(by_path.values()) + np.std(list(by_path.values())))
    # Smoothing lifts what stands beside the article, so a path also needs long blocks of its own.
    typical = max((length[p], length[p] / count[p]) for p, r in by_path.items() if r >= cut)[1]
    content = {p for p, r in by_path.items() if r >= cut and length[p] / count[p] >= OWN_LENGTH * typical}
    return " ".join(page.blocks[i][1] for i in _with_surroundings(page, content))


def _with_surroundings(page: Page, content: set[int]) -> list[int]:
    """Places of the blocks on content paths and of those that belong to them, such as headings and short paragraphs."""
    around, count = page.around, len(page.around)
    bounds, articles = [0] * count, [0] * count  # the nearest article or main element, and the nearest article
    for k in range(1, count):
        bounds[k] = k if page.names[k] in ("article", "main") else bounds[around[k]]
        articles[k] = k if page.names[k] == "article" else articles[around[k]]

    on_path = [page.paths[element] in content for element, _ in page.blocks]
    homes = {bounds[element] for (element, _), chosen in zip(page.blocks, on_path) if chosen}
    # Content outside article and main elements is bounded by the smallest element around most of it.
    loose = [(around[element] or element, len(text)) for (element, text), chosen in zip(page.blocks, on_path) if chosen and not bounds[element]]
    held = [0] * count
    for element, size in loose:
        held[element] += size
    for k in range(count - 1, 0, -1):
        held[around[k]] += held[k]
    bound = max((k for k in range(1, count) if 2 * held[k] > held[0]), default=0)
    above, k = set(), around[bound]
    while k:
        above.add(k)
        k = around[k]
    homes |= {bound} | {element for element, _ in loose if element not in above}
    homes.discard(0)

    within, of_article = [False] * count, [False] * count
    for k in range(1, count):
        within[k] = k in homes or within[around[k]]
        of_article[k] = k in homes and page.names[k] == "article" or of_article[around[k]]
    # An article without content is a teaser, wherever it stands.
    return [i for i, (element, _) in enumerate(page.blocks) if on_path[i] or (of_article if articles[element] else within)[element]]


def extract(html: Column) -> Column:
    """The main text of a page's markup."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return texts(html)
