"""Annotated web pages for training the main-text extractor.

The pages are generated from rules: common ways to mark up an article, and the
menus, notices, adverts and comments around and inside it. Their words are made
up. Each element that belongs to neither carries no annotation of its own; an
element with ``data-main`` starts a part that is main text (1) or not (0).
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page, by what the part holds.
ARTICLE_NAMES = ["article", "content", "post", "entry", "story", "body", "text", "main", "single", "prose"]
OTHER_NAMES = {
    "nav": ["nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toolbar", "pagination", "toc"],
    "header": ["header", "masthead", "topbar", "branding", "logo", "site"],
    "footer": ["footer", "copyright", "legal", "colophon", "imprint", "bottom"],
    "aside": ["sidebar", "aside", "widget", "related", "trending", "popular", "recommended", "teaser", "more"],
    "notice": ["cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe",
               "paywall", "signup", "warning", "dialog"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "adsense"],
    "comments": ["comment", "comments", "reply", "replies", "discussion", "disqus", "respond", "thread", "reviews"],
    "share": ["share", "social", "sharing", "follow", "likes", "buttons"],
    "form": ["form", "search", "login", "contact", "poll", "survey"],
}
NEUTRAL_NAMES = ["wrap", "wrapper", "container", "row", "col", "inner", "box", "page", "layout", "grid", "block", "section"]
TAGS = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
        "aside": ["aside", "div", "section"], "notice": ["div", "section", "aside"], "advert": ["div", "aside", "p"],
        "comments": ["section", "div", "ol"], "share": ["div", "ul"], "form": ["form", "div"]}


def _words(draw: random.Random, low: int, high: int) -> str:
    return " ".join("x" * draw.choice((2, 2, 3, 4, 5, 7, 9)) for _ in range(draw.randint(low, high))) + "."


def _attributes(draw: random.Random, names: list[str], chance: float) -> str:
    if draw.random() > chance:
        return ""
    chosen = [draw.choice(names)] + draw.choices(NEUTRAL_NAMES, k=draw.choice((0, 0, 1)))
    return f' {draw.choice(("class", "class", "id"))}="{draw.choice(("-", " ")).join(chosen)}"'


def _other(draw: random.Random, kind: str) -> str:
    tag = draw.choice(TAGS[kind])
    named = 0.5 if tag in ("nav", "header", "footer", "aside", "form") else 1.0
    if kind in ("nav", "share") or kind in ("aside", "footer") and draw.random() < 0.4:
        item = "li" if tag == "ul" or draw.random() < 0.5 else "div"
        inside = "".join(f'<{item}><a href="#">{_words(draw, 1, 4)}</a></{item}>' for _ in range(draw.randint(2, 9)))
        if item == "li" and tag != "ul":
            inside = f"<ul>{inside}</ul>"
    elif kind in ("comments", "aside", "notice"):
        part = "li" if tag == "ol" else draw.choice(("p", "div"))
        inside = "".join(f"<{part}>{_words(draw, 2, 60)}</{part}>" for _ in range(draw.randint(1, 8)))
    else:
        inside = _words(draw, 2, 40)
    return f'<{tag} data-main="0"{_attributes(draw, OTHER_NAMES[kind], named)}>{inside}</{tag}>'


def _article(draw: random.Random) -> str:
    parts = [f"<h1>{_words(draw, 2, 12)}</h1>"] if draw.random() < 0.85 else []
    for _ in range(draw.choice((0, 1, 1, 2, 4, 8, 16)) + (not parts)):
        kind = draw.random()
        if kind < 0.75:
            parts.append(f"<p>{_words(draw, 1, 120)}</p>")
        elif kind < 0.83:
            parts.append(f"<h2>{_words(draw, 1, 8)}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{_words(draw, 1, 20)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{_words(draw, 5, 50)}</blockquote>")
        else:
            parts.append("<table>" + f"<tr><td>{_words(draw, 1, 4)}</td><td>{_words(draw, 1, 4)}</td></tr>" * 3 + "</table>")
    for kind in ("advert", "share", "comments", "aside", "notice"):
        if draw.random() < 0.15:
            parts.insert(len(parts) if kind == "comments" else draw.randint(0, len(parts)), _other(draw, kind))
    tag = draw.choice(("article", "article", "main", "div", "div", "section"))
    named = _attributes(draw, ARTICLE_NAMES, 0.4 if tag in ("article", "main") else 1.0)
    return f'<{tag} data-main="1"{named}>{"".join(parts)}</{tag}>'


def training_pages(count: int, seed: int = 5) -> list[str]:
    """Pages of ``count`` different layouts; the same seed gives the same pages."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_other(draw, kind) for kind in ("nav", "header", "notice", "advert", "form", "aside", "share")
                  if draw.random() < 0.4]
        after = [_other(draw, kind) for kind in ("comments", "aside", "advert", "share", "form", "notice", "footer")
                 if draw.random() < 0.4]
        draw.shuffle(before)
        inside = "".join([*before, _article(draw), *after])
        for _ in range(draw.choice((0, 0, 1, 2))):
            inside = f"<div{_attributes(draw, NEUTRAL_NAMES, 0.8)}>{inside}</div>"
        pages.append(f"<html><head><title>x</title></head><body>{inside}</body></html>")
    return pages
