"""Extracting the main text of web pages by tag-path ratios.

Text is gathered per path of block elements from the root.  Paths that hold long, punctuated text per visit are
content; short, unpunctuated ones are menus and notices.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.partitions import spread
from censolake.llm.common import arrow_map

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

# Elements whose content is never shown as text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "noframes", "xmp"}
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow inside a line of text and never decide where it belongs.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
             "small span strike strong sub sup time tt u var wbr".split())
# Elements and words in classes, ids and roles that mark parts around the article.
AROUND = set("nav footer aside form button select dialog menu".split())
AROUND_WORD = re.compile(r"(?i)^(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|footer|sidebar|side|aside|widgets?|"
                         r"cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|"
                         r"social|related|recommended|comments?|commentlist|disqus|replies|contentinfo|complementary|navigation|pagination|pager)$")
HEAD_WORD = re.compile(r"(?i)^(header|masthead|topbar)$")
# Words that say nothing about a part by themselves, as in "comment-list".  Any other word makes a name an ordinary one, as in "side-effects".
PLAIN_WORD = re.compile(r"(?i)^(\d*|articles?|area|bar|block|bottom|box|buttons?|container|count|form|group|inner|items?|left|links?|list|main|outer|panel|"
                        r"posts?|right|row|section|site|slot|top|unit|wrap|wrapper)$")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}
# An element of these ends an open one of the same kind that stands in the same parent.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
# Part of the best path's ratio that a path needs, and of the longest run of text that an article element needs.
LEAST_RATIO = 0.25
# Part of its ratio that a path around the article keeps.
AROUND_PART = 0.05
# Part of the content that an element must hold to count as its frame.
FRAME_PART = 0.9


def _named(names: list[str], word: re.Pattern) -> bool:
    """Whether a name has such a word and otherwise only plain ones."""
    parts = [re.split("[_-]+", name) for name in names]
    return any(any(map(word.match, words)) and all(word.match(w) or PLAIN_WORD.match(w) for w in words) for words in parts)


def _attributes(text: str) -> tuple[list[str], bool]:
    """The names in class, id and role, and whether the element is hidden."""
    if not text:
        return [], False
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(text)}
    hidden = found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    hidden |= bool(re.search(r"(?i)(?:^|\s)hidden(?:\s|/|$)", re.sub(r"=\s*(\"[^\"]*\"|'[^']*')", "", text)))
    return " ".join(found.get(k, "") for k in ("class", "id", "role")).split(), hidden


class _Block(NamedTuple):
    """A text with the labels and numbers of the elements that hold it, its article elements, whether it stands around the article,
    and how much of it is links."""

    path: tuple
    text: str
    articles: tuple
    around: bool
    elements: tuple
    linked: int


class _Blocks:
    """Texts of a page in order, each with the path of block elements that holds it."""

    def __init__(self):
        # Element, path label, whether it is hidden, whether it stands around the article, the numbers of the
        # article elements it is in, and its own number.
        self.stack: list[tuple[str, str, bool, bool, tuple, int]] = []
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.elements = self.linked = 0
        self.link = False
        # A hidden element within a line, and how many of its kind are open since.
        self.muted: tuple[str, int] | None = None

    def text(self, raw: str) -> None:
        if not (self.stack and self.stack[-1][2] or self.muted):
            self.parts.append(raw)
            self.linked += len(raw) * self.link

    def inline(self, name: str, attributes: str, end: bool) -> None:
        if name == "a":
            self.link = not end
        if self.muted:
            kind, depth = self.muted
            depth += (name == kind and name not in VOID) * (-1 if end else 1)
            self.muted = (kind, depth) if depth else None
        elif attributes and not end and name not in VOID and _attributes(attributes)[1]:
            self.muted = (name, 1)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                around, articles = self.stack[-1][3:5] if self.stack else (False, ())
                self.blocks.append(_Block(tuple(step[1] for step in self.stack), text, articles, around,
                                          tuple(step[5] for step in self.stack), self.linked))
            self.parts, self.linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        self.end_block()
        if name in CLOSES:
            self.close(CLOSES[name], implied=True)
        self.elements += 1
        hidden, around, articles = self.stack[-1][2:5] if self.stack else (False, False, ())
        inside = bool(articles)
        if name in ARTICLE:
            articles += (self.elements,)
        names, own_hidden = _attributes(attributes)
        named = name != "body" and name not in HEADINGS and _named(names, AROUND_WORD)
        # Names such as "has-sidebar" also stand on what holds the article, so the outermost article element starts anew.
        around = around and (inside or named) if name in ARTICLE else around or named
        around |= name in AROUND or not inside and name != "body" and (name == "header" or name not in HEADINGS and _named(names, HEAD_WORD))
        self.stack.append((name, ".".join([name, *sorted(names)]), hidden or own_hidden, around, articles, self.elements))

    def close(self, names: set, implied: bool = False) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] in names:
                self.end_block()
                self.muted, self.link = None, False  # what is left open in a line ends with its block
                del self.stack[depth:]
                return
            if implied and self.stack[depth][0] in ("div", "ul", "ol", "dl", "table", "article", "section", "td", "body", "blockquote"):
                return


def page_blocks(page: str) -> list[_Block]:
    """The visible texts of a page with their tag paths, article elements and whether they look like menus, notices and the like."""
    state, at = _Blocks(), 0
    while found := TOKEN.search(page, at):
        state.text(page[at:found.start()])
        at = found.end()
        end, name, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not name:
            continue
        if name in RAW and not end:
            close = re.compile(rf"</{name}(?![\w-])[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name == "br":
            state.text("\n")
        elif name in INLINE:
            state.inline(name, attributes, bool(end))
        elif name in VOID:
            state.end_block()
        elif end:
            state.end_block()
            state.close({name})
        else:
            state.open(name, attributes)
    state.text(page[at:])
    state.end_block()
    return state.blocks


def content_paths(blocks: list[_Block]) -> set[tuple]:
    """Paths of content, with whether they stand around the article: those with a high smoothed ratio.

    A path's ratio is its text length per visit times its punctuation marks per visit.  Each text takes the mean ratio
    of its neighbours, which keeps headings and short paragraphs among long ones, and a path the mean of its texts.
    An article element with much of the text raises its paths; those that are short beside the longest run of text,
    such as teasers, raise nothing.  Elements and names of menus, notices and the like lower a path,
    which is then content only if no article element is.
    """
    inside, runs = Counter(), Counter()
    for path, text, articles, around, *_ in blocks:
        if not around:
            inside.update(dict.fromkeys(articles, len(text)))
        runs[path, articles, around] += len(text) * (AROUND_PART if around else LEAST_RATIO)
    much = max(runs.values(), default=0)
    raised = {(path, around) for path, _, articles, around, *_ in blocks if articles and not around and inside[articles[-1]] >= much}
    fused: dict[tuple, float] = {}
    for side in (False, True):
        texts = [(path, text) for path, text, _, around, *_ in blocks if around == side]
        sums: dict[tuple, list[int]] = {}
        for path, text in texts:
            total = sums.setdefault(path, [0, 0, 0])
            total[0] += 1
            total[1] += len(text)
            total[2] += len(PUNCTUATION.findall(text))
        ratio = {path: length / n * (1 + marks / n) for path, (n, length, marks) in sums.items()}
        for i, (path, _) in enumerate(texts):
            near = [ratio[p] for p, _ in texts[max(i - 1, 0):i + 2]]
            value = sum(near) / len(near) / sums[path][0] * (AROUND_PART if side else 1)
            fused[path, side] = fused.get((path, side), 0.0) + value
    least = LEAST_RATIO * max(fused.values(), default=0.0)
    return {key for key, value in fused.items() if value + least * (key in raised) >= least and not (raised and key[1])}


def content_frame(chosen: list[_Block]) -> int | None:
    """The number of the innermost element, inside the body, that holds nearly all of the content."""
    held: Counter = Counter()
    for block in chosen:
        held.update(dict.fromkeys((n for n, label in zip(block.elements, block.path) if label.split(".")[0] not in ("html", "body")), len(block.text)))
    total = sum(len(block.text) for block in chosen)
    return max((n for n, length in held.items() if length >= FRAME_PART * total), default=None)


def main_text(page: str | None) -> str:
    """Content texts in page order, white space inside each as one space, joined by one space.

    What else stands in the element that holds the content, such as a small table after the last paragraph, belongs to it, except for
    lists of links and parts named as menus, notices and the like.
    """
    blocks = page_blocks(page or "")
    paths = content_paths(blocks)
    chosen = [(block.path, block.around) in paths for block in blocks]
    frame = content_frame([block for block, taken in zip(blocks, chosen) if taken])
    return " ".join(block.text for block, taken in zip(blocks, chosen)
                    if taken or frame in block.elements and not block.around and 2 * block.linked < len(block.text))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url and text of every page, one row per input row; null and empty pages give an empty text."""
    def extract(batch: pa.RecordBatch) -> dict:
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": [main_text(page) for page in batch.column("html").to_pylist()]}

    return arrow_map(spread(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                                         F.col(html_col).alias("html"))), extract, "page_id long, url string, text string")
