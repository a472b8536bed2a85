"""The main text of web pages by tag-path ratios.

Every piece of text of a page hangs on a path of tags from the root.  Article
text has long pieces with punctuation and few links; menus, footers and notices
have short ones, or links only.  Text length and punctuation are therefore
summed per path, smoothed over neighbouring pieces in page order, and fused
over the paths of one container, so that a short paragraph or a heading shares
the fate of the paragraphs around it.  Containers that reach a share of the
page's best score are its main text.  Every article element is a container of
its own, so teasers of other stories don't gain from the story they stand beside;
inside it, paths that hold little but links are left out.

Elements that are something else by their tag (navigation) or hidden are left
out beforehand.  So are forms, page headers and elements that only their names
mark as something else (adverts, comments), unless they hold the page's article
or most of its text: some pages are one form, and a name may also speak of the
layout around an article.  The text of such an element counts less.  An
article's own header belongs to it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossgrowth.llm.tables import read_table

#: Share of the best container's score that a container of main text reaches.
THRESHOLD = 0.3
#: Share of links from which a block outside an article element counts as a list of links.
LINKS = 0.8
#: What text counts inside an element that stays in spite of its name.
NAMED = 0.2

#: Elements that never hold article text.
OTHER_ELEMENTS = frozenset(
    "head title script style noscript template nav footer aside button select option textarea input "
    "label fieldset dialog menu svg math iframe object embed canvas audio video map".split())
#: Elements that seldom hold article text, but may stand around all of it.
OUTER_ELEMENTS = frozenset(("form", "header"))
#: Words in the class, id or role of an element that mark it as something else than the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner banners breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr header masthead menu "
    "menus modal nav navbar navigation newsletter notice notices notification overlay pagination pager popup promo "
    "promotion promoted related replies reply search share sharing sidebar sidebars signup social sponsor sponsored "
    "subscribe toolbar topbar widget widgets".split())
#: Elements that do not interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = r"script|style|noscript|template|textarea|title|iframe|svg|math"
#: Elements that end an open element of the same group.
_ENDS = {**{t: {"p"} for t in ("p", "div", "section", "article", "main", "ul", "ol", "dl", "table", "blockquote", "pre",
                               "h1", "h2", "h3", "h4", "h5", "h6", "hr", "nav", "footer", "header", "aside", "form",
                               "figure", "address", "fieldset", "menu")},
         "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"},
         "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}, "option": {"option"}, "body": {"head"}}
_WHOLE = (("article",), ("main",))
#: Elements whose blocks stand or fall together, and those whose links are judged together within an article.
_GROUPS = frozenset("div section body td".split())
_LISTS = _GROUPS | frozenset("ul ol table article main".split())
_SCOPES = frozenset("ul ol dl table div section article main body blockquote".split())
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"<]*"|'[^'<]*'|[^>])*+)>""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile("[.,;:!?…。，、！？；：]")


class _Marks:
    """Elements named as something else and article elements, each with the innermost one around it."""

    def __init__(self) -> None:
        self.around, self.named, self.size = [0], [False], [0]

    def add(self, around: int, named: bool) -> int:
        self.around.append(around)
        self.named.append(named)
        self.size.append(0)
        return len(self.around) - 1

    def article(self, mark: int) -> int:
        """The innermost article element around a mark, or 0."""
        while self.named[mark]:
            mark = self.around[mark]
        return mark

    def weights(self) -> list[float]:
        """What text directly inside each element counts: 0 if it is left out, less than 1 if only its name speaks
        against it."""
        for i in range(len(self.size) - 1, 0, -1):
            self.size[self.around[i]] += self.size[i]
        holds = {0}
        article = max((i for i in range(1, len(self.size)) if self.size[i] and not self.named[i]), key=self.size.__getitem__, default=0)
        while article:
            holds.add(article)
            article = self.around[article]
        weights = [1.0]
        for i in range(1, len(self.size)):
            outer = weights[self.around[i]]
            stays = not self.named[i] or i in holds or 2 * self.size[i] > self.size[0]
            weights.append(0.0 if not stays else min(outer, NAMED) if self.named[i] else outer)
        return weights


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int, float, int]]:
    """``(path, text, characters inside links, weight, article)`` of each block of text that is not left out.

    ``article`` is the number of the article element around the block, or 0.
    """
    blocks, stack, pieces, marks = [], [], [], _Marks()
    in_link = skipping = done = 0

    def text_to(end: int) -> None:
        if end > done and not skipping:
            piece, mark = page[done:end], stack[-1][2] if stack else 0
            pieces.append((piece, in_link and end - done, mark))
            marks.size[mark] += 0 if in_link else len(piece.strip())

    def close_block() -> None:
        if pieces:
            blocks.append((tuple(name for name, _, _ in stack), pieces.copy()))
        pieces.clear()

    def pop(n: int) -> None:
        nonlocal skipping
        for _, other, _ in stack[n:]:
            skipping -= other
        del stack[n:]

    # The added sign ends a tag left open at the page's end, which every earlier "<" would else search for anew.
    for m in _TOKENS.finditer(f"{page}>"):
        text_to(m.start())
        done = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br" and not skipping:
                pieces.append((" ", 0, stack[-1][2] if stack else 0))
            opened = bool(stack) and stack[-1][0] == f"~{tag}"
            if not opened and (m["end"] or tag in VOID or not _is_other(m["attributes"])):
                continue
            tag = f"~{tag}"  # a marked inline element is judged with all it holds
        else:
            close_block()
        if m["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0].partition(".")[0] == tag:
                    pop(i)
                    break
            continue
        closing = _ENDS.get(tag, ())
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i][0].partition(".")[0]
            if name in closing:
                pop(i)
            elif name in _SCOPES:
                break
        if tag not in VOID:
            other = tag in OTHER_ELEMENTS or tag not in ("html", "body") and _is_hidden(m["attributes"])
            mark = stack[-1][2] if stack else 0
            outer = tag == "form" or tag == "header" and not marks.article(mark)
            named = outer or tag not in ("html", "body") and _is_named(m["attributes"])
            if not other and not skipping and (named or (tag,) in _WHOLE):
                mark = marks.add(mark, named)
            names = _NAMED.search(m["attributes"]) if tag[0] != "~" else None
            stack.append((f"{tag}.{names[1] or names[2] or names[3]}" if names else tag, other, mark))
            skipping += other
    text_to(len(page))
    close_block()
    weights, found = marks.weights(), []
    for path, parts in blocks:
        parts = [p for p in parts if weights[p[2]]]
        if text := " ".join(html.unescape("".join(p[0] for p in parts)).split()):
            found.append((path, text, sum(p[1] for p in parts), max(weights[p[2]] for p in parts),
                          marks.article(parts[0][2])))
    return found


def _is_hidden(attributes: str) -> bool:
    """Whether an element's attributes hide it."""
    return bool(attributes and _HIDDEN.search(attributes))


def _is_named(attributes: str) -> bool:
    """Whether an element's names mark it as something else than the article."""
    return bool(attributes) and any(part.lower() in OTHER_NAMES for m in _NAMED.finditer(attributes)
                                    for part in _PARTS.findall(m[1] or m[2] or m[3] or ""))


def _is_other(attributes: str) -> bool:
    """Whether an element's attributes hide it or name it as something else than the article."""
    return _is_hidden(attributes) or _is_named(attributes)


def _container(path: tuple[str, ...], groups: frozenset[str] = _GROUPS) -> tuple[str, ...]:
    """The path up to the innermost element that groups blocks."""
    tags = [p.partition(".")[0] for p in path]
    last = max((i for i, t in enumerate(tags) if t in groups), default=-1)
    return path[:last + 1]


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The blocks of main text in page order, joined by line feeds; empty if there are none."""
    blocks = text_blocks(page or "")
    paths = defaultdict(lambda: [0, 0, 0])
    links = defaultdict(lambda: [0, 0])
    for path, text, linked, _, article in blocks:
        total = paths[article, path]
        total[0] += max(0, len(text) - linked)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
        group = links[article, _container(path, _LISTS)]
        group[0] += linked
        group[1] += len(text)
    totals = [paths[article, path] for path, _, _, _, article in blocks]
    ratio = [length / n * (1 + marks / n) for length, marks, n in totals]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(ratio[:1] + ratio[:-1], ratio, ratio[1:] + ratio[-1:])]
    fused = defaultdict(float)
    for (path, _, _, weight, article), own, around in zip(blocks, ratio, smooth):
        fused[article or _container(path)] += weight * (own * around) ** 0.5
    least = threshold * max(fused.values(), default=0.0)

    def is_list_of_links(path: tuple[str, ...], text: str, linked: int, article: int) -> bool:
        of_links, size = links[article, _container(path, _LISTS)] if article else (linked, len(text))
        return of_links >= LINKS * size

    return "\n".join(text for path, text, linked, _, article in blocks
                     if fused[article or _container(path)] >= least and not is_list_of_links(path, text, linked, article))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD, html_column: str = "html") -> DataFrame:
    """``page_id, url`` of every page with ``text``, its main text, and ``n_chars``, the text's length.

    Missing and empty pages, and pages without an article, have an empty text.
    Repeated rows are kept; other columns are not read.
    """
    @F.pandas_udf("string")
    def text_of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, threshold) for p in pages], dtype=object)

    return (pages.select("page_id", "url", text_of(F.col(html_column)).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, location, "pages"))
