"""Extracts the main text of web pages using their line-block distribution.

Markup is stripped to produce a list of lines, with blanks in place of layout, menus and anything
the page marks as outside its article. Line lengths are summed over a sliding window. The main text
starts where this text density rises sharply and ends where it drops back to zero.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rowgate.llm.text import iter_text_chunks, sanitize_text

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# HTML tags, grouped by their effect on text extraction.
_PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_LINE_BREAK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | set(
        "address br caption dd details dl dt figcaption figure hr li ol summary table th tr ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer header menu nav select svg template".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar sponsor sponsored subscribe toolbar topbar""".split()
)
_LABEL_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifiers such as "has-sidebar" or "tag-cookies" do not mean the element itself is boilerplate.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|^(?:"[^"]*+"|[^"])*?\shidden(?![\w-])""", re.IGNORECASE
)
_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)
_CONTENT_TAG_PRIORITIES = {"main": _IN_MAIN, "article": _IN_ARTICLE}


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A block is a candidate if its character count over ``window`` lines reaches the ``surge``
    threshold, or the page's maximum if that is lower. A block with less than ``min_share`` of the
    longest candidate's text cannot start or end the main text.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.4

    def main_text(self, html: str) -> str:
        """Return the lines from the first through the last content block, joined by spaces."""
        lines = _HtmlStripper(self.window).lines(html)
        # Trailing window: each sum ends at the line with the same index.
        window_sums = np.convolve([*map(len, lines), 0], np.ones(self.window, int))
        starts, ends = (
            np.flatnonzero(np.diff(window_sums > 0, prepend=False)).reshape(-1, 2).T
        )
        if not len(starts):
            return ""
        peaks = np.maximum.reduceat(window_sums, starts)
        totals = np.add.reduceat(window_sums, starts)
        is_candidate = peaks >= min(self.surge, peaks.max())
        content_blocks = np.flatnonzero(
            is_candidate & (totals >= self.min_share * totals[is_candidate].max())
        )
        return " ".join(
            filter(None, lines[starts[content_blocks[0]] : ends[content_blocks[-1]]])
        )


def extract_main_text(
    pages: DataFrame, html: str = "html", config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the main text of each full page into a ``text`` column, without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup is tolerated. All rows,
    including duplicates, and all other columns are preserved.
    """

    @arrow_udf("string")
    def main_text(html_pages: pa.Array) -> pa.Array:
        texts = [
            config.main_text(page)
            for chunk in iter_text_chunks(html_pages)
            for page in chunk
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text(sanitize_text(html)))


class _Element(NamedTuple):
    name: str
    standing: int
    # "prose" inside a paragraph or heading, otherwise "link" inside a link.
    role: str | None
    first_line: int


class _HtmlStripper:
    """Converts one page to text lines, padding multi-line containers with ``gap`` blank lines."""

    def __init__(self, gap: int):
        self._gap = gap
        self._open = [_Element("", _OUTSIDE, None, 0)]
        # Stack depths of open boilerplate elements, whose text is dropped. Forms and elements
        # flagged by their attributes are only tentative, since some pages wrap everything in one.
        self._furniture: set[int] = set()
        self._suspects: set[int] = set()
        self._has_headline = False
        self._depth: Counter[str] = Counter()
        self._lines: list[tuple[str, int]] = []
        self._blanks_before: Counter[int] = Counter()
        self._parts: list[str] = []
        self._has_link = self._has_words = False

    def lines(self, html: str) -> list[str]:
        """Return the lines in order, blanking those outside the article if the page marks one."""
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._add_text(html[position:])
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].name)

        max_priority = max((priority for _, priority in self._lines), default=_OUTSIDE)
        output_lines = []
        for line_idx, (line, priority) in enumerate(self._lines):
            output_lines += [""] * min(self._blanks_before[line_idx], self._gap)
            output_lines.append(line if priority == max_priority else "")
        return output_lines

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
            if tag == self._open[-1].name and tag not in _CONTAINER_TAGS:
                self._close(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        _, priority, role, _ = self._open[-1]
        self._judge(tag, attributes, priority == _IN_ARTICLE)
        if tag in _CONTENT_TAG_PRIORITIES:
            priority = max(priority, _CONTENT_TAG_PRIORITIES[tag])
            role = None
        role = (
            "prose" if tag in _PROSE_TAGS else role or ("link" if tag == "a" else None)
        )
        self._open.append(_Element(tag, priority, role, len(self._lines)))
        self._depth[tag] += 1

    def _judge(self, tag: str, attributes: str, in_article: bool) -> None:
        """Flag an opening tag as boilerplate, or clear its ancestors' flags if it marks content."""
        if tag in ("html", "body", "main"):
            self._furniture, self._suspects = set(), set()
        elif tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
            self._furniture.add(len(self._open))
        elif tag == "form" or _is_boilerplate_or_hidden(attributes):
            (self._furniture if in_article else self._suspects).add(len(self._open))
        elif tag == "h1" and not (self._furniture or self._has_headline):
            self._suspects, self._has_headline = set(), True

    def _close(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
        target_depth = max(self._depth[tag] - 1, 0)
        while self._depth[tag] > target_depth:
            element = self._open.pop()
            self._depth[element.name] -= 1
            self._furniture.discard(len(self._open))
            self._suspects.discard(len(self._open))
            if element.name in _CONTAINER_TAGS and not (
                self._furniture or self._suspects
            ):
                num_blanks = (
                    self._gap if len(self._lines) - element.first_line > 1 else 1
                )
                self._leave_blank(element.first_line, num_blanks)
                self._leave_blank(len(self._lines), num_blanks)

    def _add_text(self, text: str) -> None:
        if text and not (self._furniture or self._suspects):
            self._parts.append(unescape(text))
            if self._open[-1].role == "link":
                self._has_link = True
            elif any(map(str.isalnum, self._parts[-1])):
                self._has_words = True

    def _end_line(self) -> None:
        """Flush the buffered line, blanking menu entries (non-prose links with no other words)."""
        if not self._parts:
            return
        if self._has_link and not self._has_words:
            self._leave_blank(len(self._lines), 1)
        elif line := " ".join("".join(self._parts).split()):
            self._lines.append((line, self._open[-1].standing))
        self._parts, self._has_link, self._has_words = [], False, False

    def _leave_blank(self, line_idx: int, num_blanks: int) -> None:
        """Add blank lines before ``line_idx``, except in articles, which layout must not split."""
        if self._open[-1].standing < _IN_ARTICLE:
            self._blanks_before[line_idx] += num_blanks


def _is_boilerplate_or_hidden(attributes: str) -> bool:
    if not attributes:
        return False
    labels = _MODIFIER.sub("", " ".join(_LABEL_ATTRIBUTES.findall(attributes)))
    words = map(str.lower, _LABEL_WORD.findall(labels))
    return (
        not _BOILERPLATE_WORDS.isdisjoint(words)
        or _HIDDEN.search(attributes) is not None
    )
