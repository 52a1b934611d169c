"""Main text of web pages, by gradient-boosted trees over the elements of a page.

Every block element gets a probability that it holds main text, from its tag,
its attributes' words, its depth, how dense its text and links are, and how it
compares with its siblings. The decisions for a page are then taken together: an
element can only be kept inside a kept one, and the set of elements with the
largest total log-odds under that rule wins.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.boosting import Trees, fit_trees
from riskframe.llm.page_layouts import training_pages

#: Elements that start a new block of text, by the kind that the trees see.
KINDS = {
    0: ["html", "body", "div", "section", "center", "details", "summary", "hr", "address", "hgroup", "search"],
    1: ["article", "main"],
    2: ["p", "pre", "blockquote", "figure", "figcaption"],
    3: ["h1", "h2", "h3", "h4", "h5", "h6"],
    4: ["ul", "ol", "li", "dl", "dt", "dd"],
    5: ["table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"],
    6: ["nav", "menu"],
    7: ["header"],
    8: ["footer"],
    9: ["aside", "dialog"],
    10: ["form", "fieldset", "select", "option", "optgroup", "button", "legend", "label"],
    11: ["head"],
}
BLOCKS = {tag: kind for kind, tags in KINDS.items() for tag in tags}
#: Elements whose content is no text of the page, read up to their end tag.
OPAQUE = ["script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "math", "object", "canvas"]
#: An open element that a new one of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "select", "menu"}
NO_CONTENT = {"hr"}
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"
                  r"([^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>|<(?=/?[a-zA-Z])", re.S)
#: The same without regard to quotes, for the rest of a page after a tag whose quotes never close. Each tag then
#: ends at the next ">", or with the page, so that broken pages take linear time too.
_PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_CLOSE = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in OPAQUE}
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MAIN = re.compile(r"""\sdata-main="([01])\"""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Page(NamedTuple):
    """Block elements in page order, and the text blocks with the element that holds each."""

    parent: list[int]
    kind: list[int]
    depth: list[int]
    names: list[tuple[str, ...]]
    main: list[int]
    owner: list[int]
    text: list[str]
    linked: list[int]


@lru_cache(maxsize=4096)
def _attribute_words(attributes: str) -> tuple[str, ...]:
    return tuple(word.lower() for match in _NAMED.findall(attributes) for word in _WORD.findall(match))


def parse_page(source: str) -> Page:
    """Read a page as browsers do: comments, scripts and styles are skipped, and missing end tags are implied.

    A tag that the page's end cuts off is no text. Time is linear in the page's length, whatever is broken in it.
    """
    page = Page([-1], [0], [0], [()], [-1], [], [], [])
    stack, tags = [0], [""]
    run: list[str] = []
    linked = in_link = at = 0

    def close_block() -> None:
        nonlocal linked
        if run:
            text = _SPACE.sub(" ", html.unescape("".join(run))).strip()
            if text:
                page.owner.append(stack[-1])
                page.text.append(text)
                page.linked.append(min(linked, len(text)))
            run.clear()
        linked = 0

    find = _TAG.search
    while match := find(source, at):
        if match[0] == "<":
            find = _PLAIN_TAG.search
            match = find(source, match.start())
        if match.start() > at:
            run.append(source[at:match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in _CLOSE:
            if not match[1] and not match[3].endswith("/"):
                at = _CLOSE[tag].search(source, at).end()
        elif tag == "a":
            in_link = 0 if match[1] else 1
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS or "-" in tag:
            close_block()
            if match[1]:
                if tag in tags:
                    while tags.pop() != tag:
                        stack.pop()
                    stack.pop()
                in_link = 0
                continue
            while tags[-1] == "p" or tags[-1] in ("h1", "h2", "h3", "h4", "h5", "h6") and tag in BLOCKS and BLOCKS[tag] == 3:
                tags.pop()
                stack.pop()
            if tag in SIBLINGS:
                for place in range(len(tags) - 1, 0, -1):
                    if tags[place] in SIBLINGS[tag]:
                        del tags[place:], stack[place:]
                        break
                    if tags[place] in LISTS:
                        break
            if tag in NO_CONTENT:
                continue
            label = _MAIN.search(match[3]) if "data-main" in match[3] else None
            if len(stack) > DEEPEST:
                stack.pop()
                tags.pop()
            page.parent.append(stack[-1])
            page.kind.append(BLOCKS.get(tag, 0))
            page.depth.append(len(stack))
            page.names.append(_attribute_words(match[3]) if "=" in match[3] else ())
            page.main.append(int(label[1]) if label else -1)
            stack.append(len(page.parent) - 1)
            tags.append(tag)
    if at < len(source):
        run.append(source[at:])
    close_block()
    return page


def element_features(pages: list[Page], name_scores: dict[str, float]) -> np.ndarray:
    """One row per block element of all pages."""
    sizes = np.array([len(page.parent) for page in pages])
    first = np.concatenate([[0], np.cumsum(sizes)])
    parent = np.concatenate([np.array(page.parent) + start for page, start in zip(pages, first.tolist())])
    roots = first[:-1]
    parent[roots] = roots
    kind = np.concatenate([page.kind for page in pages]).astype(np.int64)
    depth = np.concatenate([page.depth for page in pages]).astype(float)
    score = np.zeros((2, len(parent)))
    at = 0
    for page in pages:
        for names in page.names:
            if names:
                values = [name_scores.get(name, 0.0) for name in names]
                score[:, at] = min(0.0, *values), max(0.0, *values)
            at += 1
    owner = np.concatenate([np.array(page.owner, dtype=np.int64) + start for page, start in zip(pages, first.tolist())])
    length = np.array([len(text) for page in pages for text in page.text], dtype=float)
    linked = np.array([count for page in pages for count in page.linked], dtype=float)
    own = np.bincount(owner, length, len(parent))
    text, links, elements = own.copy(), np.bincount(owner, linked, len(parent)), np.ones(len(parent))
    outer = np.stack([score[0], score[1], -1.0 * np.isin(kind, (6, 7, 8, 9, 10, 11)), 1.0 * (kind == 1)])
    levels = [np.flatnonzero(depth == level) for level in range(1, int(depth.max()) + 1)]
    for level in levels:
        outer[:, level] = np.concatenate([np.minimum(outer[::2, level], outer[::2, parent[level]]),
                                          np.maximum(outer[1::2, level], outer[1::2, parent[level]])])[[0, 2, 1, 3]]
    for level in reversed(levels):
        for sums in (text, links, elements):
            np.add.at(sums, parent[level], sums[level])
    children = np.bincount(parent, minlength=len(parent))
    siblings = children[parent]
    page_text = np.repeat(text[roots], sizes)
    return np.stack([
        kind, depth, score[0], score[1], *outer, np.log1p(text), np.log1p(own), links / np.maximum(text, 1),
        np.log1p(text / elements), text / np.maximum(text[parent], 1), text / np.maximum(page_text, 1),
        siblings, children, np.log1p(text[parent] / np.maximum(siblings, 1)),
        *[kind == k for k in (1, 2, 3, 6, 7, 8, 9, 10)]], axis=1).astype(np.float32)


def choose(page: Page, odds: list[float]) -> list[bool]:
    """The elements to keep: the best total of log-odds in which every kept element's parent is kept."""
    total = list(odds)
    for node in range(len(total) - 1, 0, -1):
        if total[node] > 0:
            total[page.parent[node]] += total[node]
    kept = [True] * len(total)
    for node in range(1, len(total)):
        kept[node] = total[node] > 0 and kept[page.parent[node]]
    return kept


class PageModel(NamedTuple):
    """Trees and the scores of attribute words."""

    trees: Trees
    name_scores: dict[str, float]

    def main_texts(self, sources: list[str]) -> list[str]:
        """The main text of each page."""
        pages = [parse_page(source) for source in sources]
        if not pages:
            return []
        chance = np.clip(self.trees.probability(element_features(pages, self.name_scores)), 1e-6, 1 - 1e-6)
        odds = np.log(chance / (1 - chance)).tolist()
        out, first = [], 0
        for page in pages:
            kept = choose(page, odds[first:first + len(page.parent)])
            first += len(page.parent)
            out.append("\n".join(text for owner, text in zip(page.owner, page.text) if kept[owner]))
        return out


def _labels(page: Page) -> list[int]:
    """1 for elements inside main text or around it."""
    labels = [0] * len(page.parent)
    inside = list(page.main)
    for node in range(1, len(labels)):
        if inside[node] < 0:
            inside[node] = inside[page.parent[node]]
        if inside[node] == 1:
            labels[node] = 1
            up = page.parent[node]
            while not labels[up]:
                labels[up] = 1
                up = page.parent[up] if up else 0
    labels[0] = 1
    return labels


def fit_page_model(layouts: int = 1200) -> PageModel:
    """Learn from generated page layouts; a word's score is its log-odds to name main text."""
    pages = [parse_page(source) for source in training_pages(layouts)]
    labels = [_labels(page) for page in pages]
    counts = (Counter(), Counter())
    for page, marks in zip(pages, labels):
        for names, own, mark in zip(page.names, page.main, marks):
            if own >= 0 or not mark or names:
                counts[mark].update(set(names))
    names = {name: float(np.log((counts[1][name] + 1) / (counts[0][name] + 1))) for name in counts[0] | counts[1]}
    return PageModel(fit_trees(element_features(pages, names), np.concatenate(labels).astype(float), trees=40, depth=5),
                     names)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    text has one line per block: character references are decoded, white space
    is one space, and blocks keep the page's order. A page without main text, and
    a null or empty one, has an empty text. n_chars counts code points.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = model.main_texts([source or "" for source in part.column("html").to_pylist()])
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                       pa.array([len(text) for text in texts], pa.int64())],
                                      ["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
