"""The main text of web pages by composite text density.

Article text has many characters per tag and few links; menus and notices the reverse. Every element gets a density,
characters per tag adjusted for links, and the element whose children's densities sum highest holds the article.
The lowest density on its way up to the body tells which elements around it are text too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# Elements that never hold other elements.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content isn't part of a page's text.
UNSEEN = frozenset("script style noscript template title iframe object svg math canvas audio video datalist".split())
# Elements that hold no article text.
ASIDE = frozenset("nav footer aside form menu search dialog button select textarea input fieldset".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words in an element's class or id that tell what it is for.
MARKS = frozenset(
    """ad ads adv advert advertisement advertising adsense adslot sponsor sponsored promo promoted promotion banner cookie cookies consent gdpr
    notice notices notification alert popup modal overlay newsletter subscribe subscription signup login paywall nav navbar navigation menu menus
    breadcrumb breadcrumbs pagination pager sidebar sidebars widget widgets masthead topbar toolbar footer comment comments commentlist respond
    disqus replies discussion related recommended share sharing social skip""".split()
)
SECTIONS = frozenset(["article", "main"])
HOLDERS = frozenset(["article", "main", "h1"])
TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
# An open element that a new one of the given kind ends, and the elements this doesn't reach beyond.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPH = ({"p"}, {"td", "th", "button", "object", "table"})


CELLS = frozenset(["td", "th", "table"])
DEEPEST = 512  # elements nested deeper count as text of the one above, as in browsers


class Page(HTMLParser):
    """A page's elements in page order, each with its parent, and its text in pieces: (element, block, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.aside = ["body"], [0], [False]
        self.open, self.block = [0], 0
        self.pieces: list[tuple[int, int, str]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self.block += 1
        elif tag == "br":
            self.handle_data(" ")
        ended, within = ENDED_BY.get(tag, PARAGRAPH if tag in BLOCKS else ((), ()))
        if ended:
            self._end(ended, within)
        aside = tag in ASIDE or self._marked(tag, dict(attrs))
        if tag in HOLDERS:
            # Whatever its name, an element around the main part isn't beside it; some sites wrap all in a form.
            for i in self.open:
                if tag == "main" or self.tags[i] == "form":
                    self.aside[i] = False
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.aside.append(aside)
        if tag not in VOID and len(self.open) < DEEPEST:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end with their slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end((tag,), () if tag in TABLE else CELLS)
        else:
            self._end((tag,), BLOCKS)  # bold text may go on beyond a paragraph, but doesn't end it

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], self.block, data))

    def _end(self, ended: Collection[str], within: Collection[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name in ended:
                del self.open[depth:]
                return
            if name in within:
                return

    def _marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag == "header":  # an article's own header holds its title
            return not any(self.tags[i] in SECTIONS for i in self.open)
        if not attrs or tag == "main":
            return False
        if "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true" or (attrs.get("role") or "").lower() in ROLES:
            return True
        if re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I):
            return True
        names = re.sub("([a-z])([A-Z])", r"\1-\2", f"{attrs.get('class') or ''} {attrs.get('id') or ''}").lower()
        names = re.sub(r"\b(no|has|with|without)[-_]\w+", "", names)  # "with-sidebar" names what else is there
        return not MARKS.isdisjoint(re.findall("[a-z]+", names))


def densities(page: Page, unseen: list[bool]) -> list[float]:
    """Composite text density of every element: its characters per tag, more where few of them are links, less where the
    element has more of the page's links than its share."""
    n = len(page.tags)
    linked = [False] * n
    for i in range(1, n):
        linked[i] = page.tags[i] == "a" or linked[page.parents[i]]
    chars, link_chars = [0] * n, [0] * n
    for i, _, text in page.pieces:
        if not unseen[i]:
            size = len(text) if not text.isspace() else 0
            chars[i] += size
            link_chars[i] += size * linked[i]
    tags, links = [0] * n, [int(t == "a") for t in page.tags]
    for i in range(n - 1, 0, -1):
        above = page.parents[i]
        for held, own in ((chars, chars[i]), (link_chars, link_chars[i]), (tags, tags[i] + 1), (links, links[i])):
            held[above] += own
    share = link_chars[0] / max(chars[0], 1)
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, links):
        t = max(t, 1)
        plain = 1 + c / max(lc, 1) * t / max(lt, 1)
        linking = 1 + math.log(c / max(c - lc, 1) * lc + share * c + math.e)
        found.append(c / t * math.log(plain) / math.log(linking))
    return found


def main_text(html: str | None) -> str:
    """The article's blocks of text, two line ends between them; empty where the page has none or is null.

    Character references are decoded, white space within a block becomes one space. Menus, headers, footers, notices,
    forms, adverts and reader comments are known by their element, role, class or id, wherever they stand.
    """
    page = Page(html or "")
    n = len(page.tags)
    unseen, beside = [False] * n, [False] * n
    for i in range(1, n):
        unseen[i] = page.tags[i] in UNSEEN or unseen[page.parents[i]]
        beside[i] = page.aside[i] or unseen[i] or beside[page.parents[i]]
    density = densities(page, unseen)
    sums = [0.0] * n
    for i in range(1, n):
        if not beside[i]:
            sums[page.parents[i]] += density[i]
    best = max(range(n), key=sums.__getitem__)
    way = [best]
    while way[-1]:
        way.append(page.parents[way[-1]])
    threshold = min(density[i] for i in way)
    root = next((i for i in reversed(way) if page.tags[i] == "article"), None)
    if root is None:
        # Go up for as long as text as dense as on this way stands beside.
        dense = {page.parents[i] for i in range(1, n) if not beside[i] and density[i] >= threshold and i not in way}
        root = next((i for i in reversed(way) if i in dense), best)
    inside = [i == root for i in range(n)]
    blocks: dict[int, list[str]] = {}
    for i in range(root + 1, n):
        inside[i] = inside[page.parents[i]] and not beside[i]
    for i, block, text in page.pieces:
        if inside[i]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points; columns of these names are replaced.
    Every row is read by itself, so nulls, repeated rows and an empty table need no care."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn("text", extract(html)).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return with_main_text(read_table(spark, sf_dir, "pages", ["page_id", "url", "html"])).drop("html")
