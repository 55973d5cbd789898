"""The main text of web pages by the distribution of text over their lines.

Markup is stripped to lines, one for each block of text. A part that is no
article by its element or its class (menus, forms, comments and so on) leaves
empty lines. Text lengths are summed over a sliding window of lines: a run of
text begins where the sums surge and ends where they dive. The article is the
run with the most text and those that belong to it; article elements settle
its limits unless a longer run stands outside them. Elsewhere, lines at a page's
ends that are thin beside its densest window, such as a plain menu, are left out.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines
SENTENCE_ENDS = tuple(".!?:;…。！？।؟")
THIN = 0.25  # of the densest window's text
CLOSING = "\"'”’»)] "

# Elements whose content is not shown as text of a page.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
# Elements around the article.
FRAME = {"nav", "footer", "aside", "form", "button", "select", "textarea", "input", "label", "dialog", "menu", "header"}
# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that mark parts around the article.
MARKED = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "skip",
    "sidebar", "aside", "widget", "related", "recommended", "share", "sharing", "social", "search", "complementary", "contentinfo",
    "comment", "comments", "disqus", "replies", "respond", "footer", "header", "masthead", "topbar", "copyright", "dialog", "alert", "form", "hidden",
}
ARTICLE = {"article", "main"}
# Elements that say nothing about the kind of their text.
BOXES = {"div", "section", "td", "center"}
# Open elements of these names end with the next one, as long as that stands in the same list or table.
_BLOCKS = {"ul", "ol", "div", "article", "main", "section", "td", "blockquote", "nav", "aside", "footer", "header", "form"}
ENDED_BY_NEXT = {"p": _BLOCKS, "li": _BLOCKS, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
DEEPEST = 256  # elements inside each other; deeper ones count as following each other, so a line's parents are few
KEPT_WHOLE = ARTICLE | {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}


class Line:
    __slots__ = ("text", "linked", "parents", "tag")

    def __init__(self, text: str, linked: int, parents: tuple[int, ...], tag: str) -> None:
        self.text, self.linked, self.parents, self.tag = text, linked, parents, tag

    @property
    def home(self) -> int:
        """The element that directly holds the line; 0 is the page."""
        return self.parents[-1] if self.parents else 0


class PageLines(HTMLParser):
    """Reads a page into lines; None stands for an empty line left by a part that was cut out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line | None] = []
        self.articles: dict[int, str] = {}  # number and name of the elements that mark an article
        self.roots: set[int] = set()
        self.open: list[tuple[str, int, bool]] = []  # element, its number, whether it cuts its content
        self.parts: list[str] = []
        self.linked = self.links = self.cut = self.count = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            self.links += tag == "a"
            if tag not in ("span", "a", "small", "em", "strong", "b", "i") or not self._marked(tag, attrs):
                return
        else:
            self._end_line()
        if tag in VOID:
            return
        if tag in ENDED_BY_NEXT:
            self._close(tag, within=ENDED_BY_NEXT[tag])
        if len(self.open) == DEEPEST:
            self.cut -= self.open.pop()[2]
        self.count += 1
        cuts = tag in HIDDEN or self._marked(tag, attrs)
        if cuts and not self.cut:
            self._end_line() if tag not in INLINE else None
            self.lines += [None] * WINDOW
        if tag in ARTICLE and not self.cut:
            self.articles[self.count] = tag
        if tag in ("html", "body"):
            self.roots.add(self.count)
        self.cut += cuts
        self.open.append((tag, self.count, cuts))

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FRAME:
            return tag != "header" or not any(t in ARTICLE for t, *_ in self.open)
        if tag in KEPT_WHOLE:
            return False
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value or "")):
                return True
            if name in ("class", "id", "role"):
                for word in (value or "").split():
                    parts = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", word).lower())
                    if parts and parts[0] not in ("has", "with", "no", "without", "article", "post", "entry", "content") and MARKED.intersection(parts):
                        return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self._end_line()
        self._close(tag, within={"body", "html"} if tag in ("article", "main") else {"article", "main", "body", "html"} - {tag})

    def _close(self, tag: str, within: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.cut -= sum(cuts for *_, cuts in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.cut:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0

    def _end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append(Line(text, self.linked, tuple(number for tag, number, _ in self.open if tag != "p"), self.open[-1][0] if self.open else ""))
            self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self._end_line()


def _article(page: PageLines, lengths: list[int]) -> list[int]:
    """The lines that article elements mark as the article.

    Every article element is a text of its own, and so is what main holds
    beside several of them: of more than one, that with the most text counts.
    """
    parts: dict[int | None, list[int]] = {}
    for i, line in enumerate(page.lines):
        if line and not page.articles.keys().isdisjoint(line.parents):
            parts.setdefault(next((n for n in line.parents if page.articles.get(n) == "article"), None), []).append(i)
    if len(parts.keys() - {None}) > 1:
        return max(parts.values(), key=lambda part: (sum(lengths[i] for i in part), sum(len(page.lines[i].text) for i in part)))
    return sorted(i for part in parts.values() for i in part)


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.lines
    lengths = [len(line.text) - min(line.linked, len(line.text)) if line else 0 for line in lines]
    sums = [sum(lengths[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lengths))]
    runs, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i  # surge
        elif not total and start is not None:
            runs.append((start, i))  # dive
            start = None
    marked = _article(page, lengths)
    if marked:
        held, most = set(marked), sum(lengths[i] for i in marked)
        # a longer run elsewhere means that the elements mark something else, such as a teaser
        if all(sum(lengths[i] for i in range(a, b) if i not in held) <= most for a, b in runs):
            return "\n".join(lines[i].text for i in marked)
    if not runs:
        return ""
    core = max(runs, key=lambda run: sum(lengths[run[0] : run[1]]))
    around = {n for line in lines[core[0] : core[1]] if line for n in line.parents}
    peak = max(sums[core[0] : core[1]])

    def belongs(run: tuple[int, int]) -> bool:
        """Whether a part that was cut out, such as an advert, only interrupts the article before or after this run."""
        if 2 * max(sums[run[0] : run[1]]) >= peak:
            return True
        own = [line for line, length in zip(lines[run[0] : run[1]], lengths[run[0] : run[1]]) if length]
        return any(line.text.rstrip(CLOSING)[-1:] in SENTENCE_ENDS and not (around - page.roots).isdisjoint(line.parents) for line in own)

    content = [run for run in runs if run == core or belongs(run)]
    homes = {_home(lines, lengths, core)} | {_home(lines, lengths, run) for run in content} - around - {0}
    a, b = content[0][0], content[-1][1]
    thin = _thin_ends(lines, lengths, _home(lines, lengths, core), THIN * peak)
    return "\n".join(line.text for i, line in enumerate(lines) if line and i not in thin and (0 in homes or not homes.isdisjoint(line.parents) or (a <= i < b and lengths[i])))


def _home(lines: list[Line | None], lengths: list[int], run: tuple[int, int]) -> int:
    """The element that directly holds most of a run's text; 0 is the page."""
    weight: dict[int, int] = {}
    for line, length in zip(lines[run[0] : run[1]], lengths[run[0] : run[1]]):
        if line:
            weight[line.home] = weight.get(line.home, 0) + length
    return max(weight, key=weight.get)


def _thin_ends(lines: list[Line | None], lengths: list[int], home: int, limit: float) -> set[int]:
    """Short lines before and after an article of several blocks that are no sentences and stand in a box, or as links in a list, of their own."""
    found: set[int] = set()
    if sum(line is not None and line.home == home for line in lines) < 2:
        return found
    for order in (range(len(lines)), reversed(range(len(lines)))):
        for i in order:
            line = lines[i]
            if line:
                apart = line.home != home and (line.tag in BOXES or line.tag == "li" and not lengths[i])
                if not apart or lengths[i] >= limit or line.text.rstrip(CLOSING)[-1:] in SENTENCE_ENDS:
                    break
                found.add(i)
    return found


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space. A null html, or a page without an article, has an empty text.
    Broken or unfinished markup is read as browsers do, as far as it goes.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    found = pages.select("page_id", "url", text(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
