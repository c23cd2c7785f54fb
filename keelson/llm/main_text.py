"""The main text of web pages, found by scoring the page's tree.

Elements that never hold the article (menus, headers, footers, sidebars,
notices, adverts, forms, comments, scripts, styles) are left out by tag, role,
class or id.  Every remaining block of text earns points for its length and
commas, less the share of its text inside links.  Points go to the block's
element and, in falling parts, to the elements around it.  The element with
the most points is the article; siblings of it that score well or are plain
paragraphs belong to it too.

Blocks come in page order, joined by an empty line, with white space inside a
block turned into one space and character references decoded.  A null or empty
page, or one without text, gives an empty string; markup may be broken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(
    # a quote opens a value only behind an equals sign
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.DOTALL
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "noembed", "noframes", "xmp"}
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video", "map", "fieldset"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "param", "source", "track"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | LEFT_OUT | {
    "html", "body", "main", "article", "section", "div", "p", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td",
    "th", "caption", "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "center", "hr",
}
#: An element that starts ends an open element of these, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
P_SCOPE = {"html", "table", "td", "th", "caption", "button", "object", "template"}

#: Words in a class, id or role that mark parts beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent cookie cookies"
    " disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion"
    " recommended related replies reply respond search share sharing sidebar skyscraper social sponsor sponsored subscribe toolbar widget widgets"
    " contentinfo alert signup login".split()
)
#: Words behind these that say what is listed, as in "related posts".
LISTED = set("articles content items links news posts products reading stories topics".split())
#: Words for the shape or place of a part, which say nothing about what it holds.
SHAPES = set(
    "area bar block bottom box button buttons col column container group icons inner item left links list main module outer panel"
    " primary right row secondary section slot top unit wrap wrapper".split()
)
#: Words that show that a name describes the layout around the article.
AROUND = {"has", "with", "without", "no", "layout"}


@dataclass
class Element:
    tag: str
    parent: int
    left_out: bool
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    children: list[int] = field(default_factory=list)


def _names_part_beside(name: str) -> bool:
    """Whether a class, id or role says that its element is not the article: by its last word, shapes aside.

    So "main-menu" and "ad-container" do, "share-prices" and "has-sidebar" don't.
    """
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w]
    if AROUND & set(words) or words[:2] == ["content", "sidebar"]:
        return False
    if len(words) > 1 and words[-1] in LISTED and words[-2] in BESIDE:
        return True
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return bool(words) and words[-1] in BESIDE


def _beside(tag: str, attributes: str) -> bool:
    if tag in LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    found = [(kind.lower(), name) for kind, a, b, c in NAMES.findall(attributes) for name in (a or b or c).split()]
    if tag == "article":
        return any({"comment", "comments", "reply"} & set(re.split(r"[^a-z]+", name.lower())) for kind, name in found if kind != "role")
    if HIDDEN.search(attributes):
        return True
    # a heading's id is made from its text
    return any(_names_part_beside(name) for kind, name in found if kind != "id" or tag not in HEADINGS)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, and its blocks of text as (element, text) in page order."""
    elements, stack, blocks = [Element("", -1, False)], [0], []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    link_chars = 0

    def end_block() -> None:
        nonlocal link_chars
        if parts:
            holder = next(i for i in reversed(stack) if elements[i].tag in BLOCKS or i == 0)
            if (text := " ".join(html.unescape("".join(parts)).split())) and not elements[stack[-1]].left_out:
                blocks.append((holder, text))
                elements[holder].chars += len(text)
                elements[holder].link_chars += min(link_chars, len(text))
            parts.clear()
        link_chars = 0

    def close(at: int) -> None:
        open_tags.subtract(elements[i].tag for i in stack[at:])
        del stack[at:]

    def close_open(tags: set[str], scope: set[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for at in range(len(stack) - 1, 0, -1):
            tag = elements[stack[at]].tag
            if tag in tags:
                return close(at)
            if tag in scope:
                return

    def add(text: str) -> None:
        nonlocal link_chars
        if text and not elements[stack[-1]].left_out:
            parts.append(text)
            link_chars += len(text.strip()) * (open_tags["a"] > 0)

    at = 0
    while found := TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        ending, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCKS:
            end_block()
        if ending:
            if open_tags[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            close_open({"p"}, P_SCOPE)
        if tag in ENDS:
            close_open(*ENDS[tag])
        if tag == "body":
            close_open({"head"}, {"html"})
        if attributes.endswith("/") and tag not in BLOCKS:
            continue
        elements.append(Element(tag, stack[-1], elements[stack[-1]].left_out or _beside(tag, attributes)))
        elements[stack[-1]].children.append(len(elements) - 1)
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    add(re.sub(r"<[a-zA-Z/!?][^>]*\Z", "", page[at:]))  # a tag that the page's end cuts off
    end_block()
    return elements, blocks


def main_text(page: str | None) -> str:
    """The article of one page."""
    elements, blocks = parse(page or "")
    if not blocks:
        return ""
    for holder, text in blocks:
        own = elements[holder]
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - own.link_chars / own.chars)
        at = own.parent if own.tag in HEADINGS | {"p", "li", "td", "pre", "blockquote", "dd", "dt"} and own.parent >= 0 else holder
        level = 1.0
        while at >= 0 and level > 1e-12:
            elements[at].points += points * level
            at, level = elements[at].parent, level / 2
    for own in reversed(elements[1:]):  # parents stand before their children
        elements[own.parent].chars += own.chars
        elements[own.parent].link_chars += own.link_chars
    density = [e.link_chars / e.chars if e.chars else 0.0 for e in elements]
    scores = [e.points * (1 - d) * (3 if e.tag in ("article", "main") else 1) for e, d in zip(elements, density)]
    best = max(range(len(elements)), key=lambda i: (scores[i], -i))
    kept = {best}
    if elements[best].parent >= 0 and elements[best].tag not in ("article", "main", "body"):
        for i in elements[elements[best].parent].children:
            plain = elements[i].tag in HEADINGS | {"p", "blockquote", "pre", "figure", "table", "ul", "ol"} and density[i] < 0.3
            if plain or elements[i].tag in ("div", "section") and density[i] < 0.3:
                kept.add(i)
    inside = [False] * len(elements)
    for i, e in enumerate(elements):
        inside[i] = i in kept or e.parent >= 0 and inside[e.parent]
    return "\n\n".join(text for holder, text in blocks if inside[holder])


def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype(object)


def extract(page: Column) -> Column:
    """The main text of every page of a column of html."""
    return F.pandas_udf(_extract, "string")(page)
