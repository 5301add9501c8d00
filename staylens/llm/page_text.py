"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their element trees are aligned with
simple tree matching into a common tree, whose text slots show what the template
is: a slot with the same text on all pages of the host is part of it, a slot whose
text varies holds content. Pages are aligned in groups, and what the groups found is
added up by host. Elements that say what they are (menus, adverts, forms, comments
and the like) are left out unless they hold most of what varies on the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import groupby, islice
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.url_filter import url_host

#: Pages of a host that are aligned with each other.
PAGES_PER_GROUP = 16
#: Hosts whose numbers of groups and template slots are broadcast at most (under 1 kB each).
BROADCAST_HOSTS = 100_000
#: Open elements whose names lead to a slot at most; deeper ones count as the last of these.
DEEPEST = 200

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote opens a value right after "=" only, and closes it before a space or the tag's end.
    r"|<(/?)([a-z][a-z0-9-]*)((?:=\s*\"[^\"]*\"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WHITE = re.compile(r"[ \t\n\f\r\v\xa0]+")

SECTIONS = frozenset("html body div section article main nav header footer aside form head dialog menu".split())
MAIN = frozenset(("article", "main"))
SIDE = frozenset("nav footer aside dialog menu".split())
#: Sections that hold no article: one that starts in them means that their end tag is missing.
NO_ARTICLE = frozenset("head nav header footer menu".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of their kind, up to the list, table or row around it.
KINDS = {tag: kind for kind in (HEADINGS, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot"}) for tag in kind}
AROUND = {"td": "tr", "th": "tr"}
#: Words of a class, id or role that name something other than the article.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
    "alert popup modal overlay newsletter subscribe subscription menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "aside footer header masthead comment comments disqus replies share sharing social related recommended search login "
    "contentinfo complementary".split())
HEADER_NAMES = frozenset(("header", "masthead"))


class Hint:
    """An element that may not belong to the article. It is left out unless it holds
    more than ``most`` of the page's text. A ``header`` says nothing about headings."""

    __slots__ = ("header", "most")

    def __init__(self, header: bool, most: float) -> None:
        self.header, self.most = header, most


class Section:
    """A section of a page: its label and, in order, its sections and text slots."""

    __slots__ = ("label", "parts", "shape")

    def __init__(self, label: str) -> None:
        self.label, self.parts, self.shape = label, [], -1


class Slot:
    """Text in a section, labelled by the elements that lead to it. In a common tree,
    ``pages`` counts the pages that have the slot, and ``low`` and ``high`` are the
    smallest and largest hash of its texts."""

    __slots__ = ("blocks", "high", "hints", "label", "low", "main", "pages", "shape", "slot")
    parts: tuple = ()

    def __init__(self, label: str, main: bool = False, hints: tuple[Hint, ...] = ()) -> None:
        self.label, self.main, self.hints, self.blocks, self.slot = label, main, hints, [], self
        self.pages, self.low, self.high, self.shape = 0, 1 << 63, -1 << 63, -1

    @property
    def heading(self) -> bool:
        return self.label.rstrip("/").rpartition("/")[2].partition(" ")[0] in HEADINGS


class Open:
    """An open element: the section it lies in, and what slots in it are labelled and marked with."""

    __slots__ = ("hints", "main", "path", "section", "tag")

    def __init__(self, tag: str, section: Section | None, path: str, main: bool, hints: tuple[Hint, ...]) -> None:
        self.tag, self.section, self.path, self.main, self.hints = tag, section, path, main, hints


def element_hint(tag: str, names: str, main: bool) -> Hint | None:
    """What an element's tag and names say against its being part of the article."""
    if tag in MAIN or tag in ("html", "body"):
        return None
    found = [SIDE_NAMES.intersection(re.split(r"[^a-z]+", name)) for name in names.split()]
    words = set().union(*found)
    if tag == "header":
        words.add(tag)
    if main:
        words -= HEADER_NAMES
    if tag not in SIDE and tag != "form" and not words:
        return None
    # Names like has-sidebar and forms often go around the article; a plain "sidebar" doesn't.
    plain = tag in SIDE or bool(names) and all(name in SIDE_NAMES for name in names.split())
    return Hint(tag not in SIDE and tag != "form" and words <= HEADER_NAMES, 0.75 if plain else 0.5)


def parse_page(html: str) -> Section:
    """The sections and text slots of a page, without its head."""
    root = Section("page")
    opened = [Open("", root, "", False, ())]
    pieces: list[str] = []

    def end_block() -> None:
        top = opened[-1]
        text = _WHITE.sub(" ", unescape("".join(pieces))).strip(" ")
        pieces.clear()
        if text and top.section is not None:
            slot = Slot(top.path, top.main, top.hints)
            slot.blocks.append(text)
            top.section.parts.append(slot)

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            pieces.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if found[2]:
            _close(opened, (tag,), None if tag in SECTIONS else SECTIONS)
            continue
        if opened[-1].tag == "p":
            opened.pop()
        if tag in KINDS:
            _close(opened, KINDS[tag], SECTIONS | {"ul", "ol", "dl", "table", AROUND.get(tag, "table")})
        if tag in MAIN or tag == "body":
            inside = next((i for i, element in enumerate(opened) if element.tag in NO_ARTICLE and not element.main), 0)
            if inside:
                del opened[inside:]
        top = opened[-1]
        names = " ".join(name.strip("\"'").lower() for name in _NAMED.findall(found[4])) if found[4] else ""
        label = f"{tag} {re.sub(r'[0-9]+', '', names)}"
        main, hints = top.main or tag in MAIN, top.hints
        if tag in HEADINGS:
            hints = tuple(hint for hint in hints if not hint.header)
        if names or tag in SECTIONS:
            hint = element_hint(tag, names, main)
            hints = (*hints, hint) if hint else hints
        if len(opened) > DEEPEST:
            opened.append(Open(tag, top.section, top.path, main, hints))
        elif tag in SECTIONS:
            section = None
            if top.section is not None and tag != "head":
                section = Section(top.path + label)
                top.section.parts.append(section)
            opened.append(Open(tag, section, "", main, hints))
        else:
            opened.append(Open(tag, top.section, f"{top.path}{label}/", main, hints))
    pieces.append(html[at:])
    end_block()
    _join_runs(root)
    return root


def _close(opened: list[Open], tags: Iterable[str], within: Iterable[str] | None) -> None:
    """End the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
    for i in range(len(opened) - 1, 0, -1):
        if opened[i].tag in tags:
            del opened[i:]
            return
        if within is not None and opened[i].tag in within:
            return


def _join_runs(section: Section) -> None:
    """Make each run of like blocks one slot, so that pages with more or fewer
    paragraphs have the same slots."""
    parts = []
    for part in section.parts:
        last = parts[-1] if parts else None
        if isinstance(part, Section):
            _join_runs(part)
        elif isinstance(last, Slot) and (last.label, last.hints) == (part.label, part.hints):
            last.blocks += part.blocks
            continue
        parts.append(part)
    section.parts = parts


class Shapes:
    """Trees of labels, each distinct one with a number, for simple tree matching.

    That finds the most nodes of two trees that can be paired with labels equal and order
    and ancestry kept. Two shapes are weighed once, however many parts have them.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.trees: list[tuple[str, tuple[int, ...], int]] = []
        self.weights: dict[tuple[int, int], int] = {}

    def mark(self, part: Section | Slot) -> int:
        """Number the shapes of a part and of all parts in it."""
        tree = part.label, tuple(map(self.mark, part.parts))
        if tree not in self.numbers:
            self.numbers[tree] = len(self.trees)
            self.trees.append((*tree, 1 + sum(self.trees[inner][2] for inner in tree[1])))
        part.shape = self.numbers[tree]
        return part.shape

    def weigh(self, a: int, b: int) -> int:
        """How many nodes of two shapes can be paired."""
        (label, parts, size), (other, other_parts, _) = self.trees[a], self.trees[b]
        if a == b or label != other:
            return size if a == b else 0
        if (a, b) not in self.weights:
            same = _same_start(parts, other_parts)
            parts, rest = parts[same:], other_parts[same:]
            best = np.zeros(len(rest) + 1, np.int64)
            if parts and rest:
                add = self._adder(rest)
                for part in parts:
                    best = add(best, part)
            self.weights[a, b] = 1 + sum(self.trees[inner][2] for inner in other_parts[:same]) + int(best[-1])
        return self.weights[a, b]

    def _adder(self, others: tuple[int, ...]) -> Callable[[np.ndarray, int], np.ndarray]:
        """What adds a part to the most nodes that can be paired with each number of first ``others``."""
        kinds, at = np.unique(others, return_inverse=True)
        weights = {}

        def add(best: np.ndarray, part: int) -> np.ndarray:
            if part not in weights:
                weights[part] = np.array([self.weigh(part, kind) for kind in kinds.tolist()])
            after = np.zeros_like(best)
            np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights[part][at]), out=after[1:])
            return after

        return add

    def match(self, parts: tuple[int, ...], others: tuple[int, ...]) -> list[tuple[int, int]]:
        """The places of the parts that are paired so that most nodes are.

        Of the table of best sums only every so many rows are kept, and those between are
        made again on the way back, so long lists need little memory.
        """
        same = _same_start(parts, others)
        i, j = len(parts) - same, len(others) - same
        pairs = []
        if i and j:
            add, every, best, kept = self._adder(others[same:]), isqrt(i) + 1, np.zeros(j + 1, np.int64), []
            for at, part in enumerate(parts[same:]):
                if at % every == 0:
                    kept.append(best)
                best = add(best, part)
            while i and j:
                first = (i - 1) // every * every
                rows = [kept[first // every]]
                for part in parts[same + first:same + i]:
                    rows.append(add(rows[-1], part))
                while i > first and j:
                    if rows[i - first][j] == rows[i - first - 1][j]:
                        i -= 1
                    elif rows[i - first][j] == rows[i - first][j - 1]:
                        j -= 1
                    else:
                        i, j = i - 1, j - 1
                        pairs.append((same + i, same + j))
        return [(at, at) for at in range(same)] + pairs[::-1]


def _same_start(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """How many first parts are alike. Nothing suits them better than each other."""
    return next((at for at, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def align(common: Section | Slot, page: Section | Slot, shapes: Shapes) -> None:
    """Merge a page's tree into the common tree, so that each slot of the page
    leads to its common slot. Parts without a partner are added in their place.
    The parts of both trees have their ``shapes`` marked."""
    if isinstance(page, Slot):
        page.slot = common
        text = _hash("\n".join(page.blocks))
        common.pages, common.low, common.high = common.pages + 1, min(common.low, text), max(common.high, text)
        return
    matched = shapes.match(*(tuple(part.shape for part in tree.parts) for tree in (common, page)))
    partner = {j: common.parts[i] for i, j in matched}
    place = 0
    for j, part in enumerate(page.parts):
        if j not in partner:
            partner[j] = type(part)(part.label)
            common.parts.insert(place, partner[j])
        place = common.parts.index(partner[j], place) + 1
        align(partner[j], part, shapes)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def slots(part: Section | Slot) -> Iterator[Slot]:
    if isinstance(part, Slot):
        yield part
    for inner in part.parts:
        yield from slots(inner)


def places(part: Section | Slot, labels: str = "", numbers: str = "") -> Iterator[tuple[Slot, int, int]]:
    """The slots of a common tree, each with a hash of the labels that lead to it, and
    with one that also counts, at each step, the parts of the same label before it."""
    if isinstance(part, Slot):
        yield part, _hash(labels), _hash(f"{labels}\n{numbers}")
    before = Counter()
    for inner in part.parts:
        yield from places(inner, f"{labels}\n{inner.label}", f"{numbers} {before[inner.label]}")
        before[inner.label] += 1


def template_places(figures: Iterable[tuple[int, int, int, int, int]]) -> list[int]:
    """The places that are template, from each one's ``labels``, ``place``, ``pages``, ``low`` and ``high``.

    That is a place where several pages have text, all the same. Of places with the same
    labels but different texts, it must be one that most pages have: only a few copies
    of one long page may reach the last of its sections.
    """
    alike = defaultdict(list)
    for labels, *figure in figures:
        alike[labels].append(figure)
    found = []
    for group in alike.values():
        same = min(low for _, _, low, _ in group) == max(high for *_, high in group)
        usual = max(pages for _, pages, _, _ in group)
        found += [place for place, pages, low, high in group if pages > 1 and low == high and (same or 2 * pages > usual)]
    return found


def align_pages(pages: list[str | None]) -> tuple[list[Section], Section]:
    """The trees of pages that share a template, and their common tree."""
    trees = [parse_page(html or "") for html in pages]
    common, shapes = Section("page"), Shapes()
    for tree in trees:
        shapes.mark(common)
        shapes.mark(tree)
        align(common, tree, shapes)
    return trees, common


def slot_figures(common: Section) -> list[tuple[int, int, int, int, int]]:
    return [(labels, place, slot.pages, slot.low, slot.high) for slot, labels, place in places(common)]


def article_slots(own: list[Slot], template: set[Slot]) -> list[Slot]:
    """The slots of a page that are its main text.

    These are the slots that aren't template, without elements that a hint speaks
    against. If nothing is left, the page is a copy of all others: then the slots of its
    article or main element are its text, or else all that no hint speaks against.
    """
    size = {slot: sum(map(len, slot.blocks)) for slot in own}
    held = Counter()
    for slot in own:
        if slot.main or slot.slot not in template:
            held.update(dict.fromkeys((None, *slot.hints), size[slot]))
    likely = [slot for slot in own if all(held[hint] > hint.most * held[None] for hint in slot.hints)]
    # A heading that all articles share still belongs to the text that varies below it.
    shared = {
        slot for slot, below in zip(likely, likely[1:])
        if slot.main and slot.slot in template and slot.heading and not below.heading and below.slot not in template}
    return (
        [slot for slot in likely if slot.slot not in template or slot in shared]
        or [slot for slot in likely if slot.main] or likely or own)


def extract_texts(pages: list[str | None], template: Iterable[int] | None = None) -> list[str]:
    """Main texts of pages that share a template, whose places are ``template`` or,
    without it, those that these pages show."""
    trees, common = align_pages(pages)
    known = set(template_places(slot_figures(common)) if template is None else template)
    constant = {slot for slot, _, place in places(common) if place in known}
    return ["\n".join(block for slot in article_slots(list(slots(tree)), constant) for block in slot.blocks) for tree in trees]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Blocks follow in page order, one on a line, with white space inside them as one
    space. A null or empty page has an empty text. Repeated rows each give a row.

    Pages are dealt into groups of about ``PAGES_PER_GROUP`` by host and a hash of
    their id, so a host of any size is spread over many tasks, each of which holds
    one group at a time. The groups are read twice: for the figures of their slots,
    which are added up by host and show its template, and for the texts.
    """
    hosted = pages.select("page_id", "url", "html").withColumn("host", url_host(F.col("url")))
    sizes = hosted.groupBy("host").agg(F.ceil(F.count("*") / PAGES_PER_GROUP).alias("groups"))
    few_hosts = sizes.count() <= BROADCAST_HOSTS  # else the pages are shuffled once more, by host
    dealt = hosted.join(F.broadcast(sizes) if few_hosts else sizes, "host").withColumn(
        "part", F.pmod(F.xxhash64("page_id"), F.col("groups")))
    dealt = dealt.select("host", "part", "page_id", "url", "html").repartition("host", "part")

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, members in groupby(rows, key=lambda row: (row.host, row.part)):
            while group := list(islice(members, 2 * PAGES_PER_GROUP)):
                yield group

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches):
            figures = slot_figures(align_pages([row.html for row in group])[1])
            yield pd.DataFrame(figures, columns=["labels", "place", "pages", "low", "high"]).assign(host=group[0].host)

    def find_template(figures: pd.DataFrame) -> pd.DataFrame:
        rows = figures[["labels", "place", "pages", "low", "high"]].itertuples(index=False, name=None)
        return pd.DataFrame({"host": figures["host"].iloc[:1], "template": [template_places(rows)]})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches):
            template = group[0].template
            yield pd.DataFrame({
                "page_id": [row.page_id for row in group], "url": [row.url for row in group],
                "text": extract_texts([row.html for row in group], () if template is None else template),
            })

    order = ("host", "part", "page_id", "url", "html")
    templates = (
        dealt.sortWithinPartitions(*order)
        .mapInPandas(measure, "labels long, place long, pages long, low long, high long, host string")
        .groupBy("host", "labels", "place").agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("host").applyInPandas(find_template, "host string, template array<long>")
    )
    if few_hosts:
        judged = dealt.join(F.broadcast(templates), "host", "left")
    else:  # by group, as the pages already lie
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part")
        judged = dealt.join(templates.join(sizes, "host").select("host", parts, "template"), ["host", "part"], "left")
    return judged.sortWithinPartitions(*order).mapInPandas(extract, "page_id long, url string, text string")
