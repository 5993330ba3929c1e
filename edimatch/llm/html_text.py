"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element becomes one line. A line's weight is the
length of its text outside links. Sums over a few neighbouring lines rise steeply where
the article begins and fall to zero where it ends. All lines between such a surge and
the following dive are one stretch, short ones included.

Menus, forms, adverts, notices and reader comments weigh nothing and are left out. They are
told by their element, role, class or id. A class or id counts only if it says nothing
else: `related-posts` marks such a part, `related-work` and `no-sidebar` don't. Whatever
an element is called, it isn't left out if the article lies inside it, such as a form around
the whole page.

If the page marks articles, the heaviest stretch within them tells which one it is, and all lines
of that element are the text. Teasers marked as articles, and loose lines around it, fall away.
Otherwise all stretches with a steep rise are the text. A page without one keeps its heaviest
stretch. Elements marked as article that hold nothing but links count as such only if
the page has no other text.

White space within a line becomes one space, character references are decoded, and
lines are joined by line breaks in page order. A missing page, or one without text,
gives an empty string. Markup that is cut off or badly nested is read as far as it goes.
Elements whose end tag is left out end where HTML says: a paragraph at the next block,
any element at the end of the one around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.llm.tables import read_table

WINDOW = 3
SURGE = 86

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
_ASIDE = frozenset("nav footer aside form button select dialog menu object audio video canvas".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu".split())
#: Words in a class or id that mark such parts in pages built from plain containers.
_MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup "
                   "modal newsletter subscribe share sharing social sidebar menu nav navbar navigation breadcrumb "
                   "breadcrumbs pagination comment comments replies disqus related footer".split())
#: Words that only say where or in what shape such a part is.
_SHAPES = frozenset("area bar block body bottom box btn button buttons card cards center column container content desktop form global "
                    "group header holder icons inline inner item items js left links list main mid middle mobile outer panel "
                    "posts primary right row secondary section side site slot signup stories sticky text thread title top unit widget "
                    "widgets wrap wrapper wp".split())
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that hold the article only if they hold the page's main element.
_ALWAYS_BESIDE = frozenset("nav footer aside dialog menu".split())
_MARKED = frozenset("div section ul ol table p span header article".split())
#: Elements that no tag within them reaches beyond, except those of table parts.
_SCOPE = frozenset("applet caption marquee object table td th".split())
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_TABLE = frozenset(["table"])
_TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
#: Start tags that end an open paragraph.
_END_PARAGRAPH = ("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp").split()
#: For each start tag that ends elements whose own end tag may be left out: those elements, and what keeps them open.
_ENDED_BY = {tag: [(("p",), _PARAGRAPH_SCOPE)] for tag in _END_PARAGRAPH}
_ENDED_BY["li"].append((("li",), _SCOPE | {"ul", "ol", "menu"}))
for _tag in ("dt", "dd"):
    _ENDED_BY[_tag].append((("dt", "dd"), _SCOPE | {"dl"}))
for _tag in ("td", "th"):
    _ENDED_BY[_tag] = [(("td", "th"), _TABLE)]
_ENDED_BY["tr"] = [(("tr", "caption"), _TABLE)]
for _tag in ("thead", "tbody", "tfoot"):
    _ENDED_BY[_tag] = [(("thead", "tbody", "tfoot", "caption"), _TABLE)]


class _OpenElements:
    """The elements open at one point of a page, outermost first."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self._places: dict[str, list[int]] = {}

    def _last(self, tags: Iterable[str]) -> int:
        return max((places[-1] for tag in tags if (places := self._places.get(tag))), default=-1)

    def _end(self, tags: Iterable[str], scope: Iterable[str]) -> None:
        """End the innermost of ``tags`` with all it holds, unless an element of ``scope`` lies between."""
        at = self._last(tags)
        if at >= 0 and at >= self._last(scope):
            while len(self.tags) > at:
                self._places[self.tags.pop()].pop()

    def before_start(self, tag: str) -> None:
        """End what the start tag ends."""
        for tags, scope in _ENDED_BY.get(tag, ()):
            self._end(tags, scope)

    def start(self, tag: str) -> None:
        if tag not in _VOID and (tag not in _INLINE or tag in _MARKED):
            self._places.setdefault(tag, []).append(len(self.tags))
            self.tags.append(tag)

    def end(self, tag: str) -> None:
        self._end((tag,), _TABLE if tag in _TABLE_PARTS else _PARAGRAPH_SCOPE if tag == "p" else _SCOPE)


def _is_marked(name: str) -> bool:
    """Whether a class or id names a part that is no article text, and nothing else."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return not _MARKS.isdisjoint(words) and all(w in _MARKS or w in _SHAPES for w in words)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if tag in _MARKED and attributes:
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values).lower()
            if kind.lower() == "role" and value in _ROLES or any(map(_is_marked, value.split())):
                return True
    return False


@dataclass
class Part:
    """An element that matters for what is article text: an article, or something beside it."""
    tag: str
    around: int  # the part it lies in; -1 for none
    is_aside: bool
    weight: int = 0  # of all text inside


def page_lines(html: str) -> tuple[list[tuple[str, int, int]], list[Part]]:
    """(text, characters outside links, innermost part or -1) for each line of a page, and its parts.

    Where a part begins that may not be article text, there is an empty line.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[Part] = []
    pieces: list[str] = []
    linked = links = at = 0
    opened = _OpenElements()
    inside: list[tuple[int, int]] = []  # open parts, and how many elements are open around each

    def current() -> int:
        return inside[-1][0] if inside else -1

    def end_line() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            lines.append((text, max(0, len(text) - linked), current()))
        pieces.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            piece = unescape(html[at:m.start()])
            pieces.append(piece)
            linked += len(piece) if links else 0
        at = m.end()
        if not m[3]:
            continue
        closing, tag = m[2], m[3].lower()
        if closing:
            opened.end(tag)
        else:
            opened.before_start(tag)
        around = len(opened.tags)
        if inside and around <= inside[-1][1]:
            end_line()
            links = 0
            while inside and around <= inside[-1][1]:
                inside.pop()
        if not closing:
            opened.start(tag)
            is_article = tag in ("article", "main")
            in_article = any(parts[i].tag in ("article", "main") for i, _ in inside)
            is_aside = tag not in _VOID and _is_aside(tag, m[4], in_article)
            if is_aside or is_article:
                end_line()
                links = 0
                parts.append(Part(tag, current(), is_aside))
                if len(opened.tags) > around:
                    inside.append((len(parts) - 1, around))
                if is_aside:
                    lines.append(("", 0, len(parts) - 1))
                continue
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag not in _INLINE:
            end_line()
            links = 0
    pieces.append(unescape(html[at:]))
    end_line()
    return lines, parts


def _hidden_parts(lines: list[tuple[str, int, int]], parts: list[Part]) -> list[bool]:
    """For each part, whether its text is left out."""
    for _, weight, part in lines:
        while part >= 0:
            parts[part].weight += weight
            part = parts[part].around

    def lies_in(part: int, outer: int) -> bool:
        while part > outer:
            part = parts[part].around
        return part == outer

    mains = [i for i, p in enumerate(parts) if p.tag == "main" and not p.is_aside]
    articles = [i for i, p in enumerate(parts) if p.tag == "article" and not p.is_aside]
    page = sum(weight for _, weight, part in lines if part < 0 or not parts[part].is_aside or parts[part].tag == "form")
    hidden: list[bool] = []
    for i, part in enumerate(parts):
        holds = part.is_aside and (
            all(lies_in(m, i) for m in mains) if mains else
            part.tag not in _ALWAYS_BESIDE and all(lies_in(a, i) for a in articles) if articles else
            part.tag == "form" and 2 * part.weight > page and part.weight > SURGE)
        hidden.append(part.is_aside and not holds or part.around >= 0 and hidden[part.around])
    return hidden


def _stretches(weights: list[int]) -> list[tuple[int, int]]:
    """Where the sum over the lines ahead rises from zero, and where it is back there."""
    padded, found, begin = weights + [0] * WINDOW, [], None
    for i in range(len(weights) + 1):
        ahead = sum(padded[i:i + WINDOW])
        if ahead and begin is None:
            begin = i
        elif not ahead and begin is not None:
            found.append((begin, i))
            begin = None
    steep = [s for s in found if any(sum(padded[i:i + WINDOW]) > SURGE for i in range(*s))]
    return steep or sorted(found, key=lambda s: (-sum(weights[s[0]:s[1]]), s[0]))[:1]


def _own_article(part: int, parts: list[Part]) -> int:
    """The article around a part: the outermost one, or one within it that holds most of its text; else the main element."""
    around = []
    while part >= 0:
        if parts[part].tag in ("article", "main"):
            around.append(part)
        part = parts[part].around
    articles = [p for p in reversed(around) if parts[p].tag == "article"] or around[-1:]
    found = articles[0] if articles else -1
    for inner in articles[1:]:
        if 2 * parts[inner].weight > parts[found].weight:
            found = inner
    return found


def main_text(html: str | None) -> str:
    found, parts = page_lines(html or "")
    hidden = _hidden_parts(found, parts)
    lines = [("", 0, part) if part >= 0 and hidden[part] else (text, weight, part) for text, weight, part in found]
    article = [_own_article(part, parts) for part in range(len(parts))] + [-1]  # the last one for lines in no part
    weights = [weight for _, weight, _ in lines]
    within: dict[int, list[int]] = {}  # weights of the lines of each article
    for _, weight, part in lines:
        if article[part] >= 0:
            within.setdefault(article[part], []).append(weight)
    heaviest = {own: max(sum(own_weights[a:b]) for a, b in _stretches(own_weights)) for own, own_weights in within.items() if any(own_weights)}
    if heaviest:
        chosen = max(heaviest, key=lambda own: (heaviest[own], -own))
        return "\n".join(text for text, _, part in lines if text and article[part] == chosen)
    if not any(weights):
        return "\n".join(text for text, _, part in lines if text and article[part] >= 0)
    return "\n".join(text for a, b in _stretches(weights) for text, _, _ in lines[a:b] if text)


def extracted(html: Column) -> Column:
    """The main text of a column of pages."""
    @F.arrow_udf("string")
    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string(), size=len(pages))
    return of_pages(html)


def main_texts(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, for use as training documents."""
    return main_texts(read_table(spark, tables_dir, "pages"))
