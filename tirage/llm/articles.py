"""The main text of web pages, found by scoring the page tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table
    tbody tfoot thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second, unless one of the third stands between.
ENDS_BEFORE = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
P_SCOPE = BLOCKS - {"p"} | {"td", "th", "caption", "button", "object"}

NEVER_TEXT = frozenset("""applet audio button canvas datalist footer head iframe input label math menu nav noframes
    noscript object script search select style svg template textarea title video aside dialog""".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in class names and ids that mark what surrounds an article.
NOISE = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    notification pager pagination popup promo promotion recommended related replies respond search share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
CONTENT = frozenset("article body content entry main post story text".split())
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
NOTHING = frozenset()
# A comment, an element whose content is no markup, a declaration, or a tag: slash, name and attributes.
TOKEN = re.compile(r"""(?is)<!--.*?(?:-->|\Z)|<(iframe|noframes|script|style|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)
    |<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+'|["'])*+)>""".replace("\n    ", ""))
ATTRIBUTE = re.compile(r"""(?is)\b(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)  # of a paragraph's points: its parent, the parent's parent and so on
SIBLING = 0.2       # of the best container's points
MENU_LINKS = 3      # a list of so many links and nothing else is a menu


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element surrounds articles by its tag, role, name or being hidden."""
    if tag in ("html", "body", "main"):
        return False
    if tag in NEVER_TEXT or tag == "header" and not in_article:
        return True
    if not attributes:
        return False
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if values.get("role") in NOISE_ROLES or "hidden" in values or values.get("aria-hidden") == "true":
        return True
    if "display:none" in values.get("style", "").replace(" ", ""):
        return True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = [x.lower() for x in WORD.findall(name)]
        if not words or words[0] in ("has", "with", "no"):
            continue
        if words[-1] in NOISE or words[0] in NOISE and not CONTENT.intersection(words):
            return True
        if "header" in words and not in_article and not CONTENT.intersection(words):
            return True
    return False


class PageTree:
    """Elements of a page in order, each with its parent, and the blocks of text between them.

    Elements are numbers; a parent always comes before its children. Unclosed
    paragraphs, list items and cells end where browsers end them. A block is a list of
    texts with the element that each stands in.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.noise, self.in_article = ["html"], [0], [False], [False]
        self.open = [0]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        parts = TOKEN.split(html + ">")  # so that every tag ends
        parts[-1] = parts[-1][:-1]
        for text, slash, tag, attributes in zip(parts[::5], [*parts[2::5], None], [*parts[3::5], None],
                                                [*parts[4::5], None], strict=True):
            if text:
                self.blocks[-1].append((self.open[-1], unescape(text) if "&" in text else text))
            if slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end({"p"}, P_SCOPE)
            self.blocks.append([])
        if tag in ENDS_BEFORE:
            self._end(*ENDS_BEFORE[tag])
        parent = self.open[-1]
        if tag in ("br", "td", "th"):
            self.blocks[-1].append((parent, " "))
        if tag in VOID:
            return
        article = self.in_article[parent]
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.noise.append(self.noise[parent] or _is_noise(tag, attributes, article))
        self.in_article.append(article or tag in ("article", "main"))

    def _close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.blocks.append([])
        self._end({tag}, NOTHING if tag in BLOCKS else BLOCKS)

    def _end(self, tags, scope) -> None:
        """Close the innermost open element with one of the tags, if none of the scope is inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in scope:
                return

    def texts(self, kept: list[bool]) -> list[tuple[int, str]]:
        """The first element and the text of every block, from the elements that are ``kept``."""
        found = []
        for block in self.blocks:
            parts = [part for part in block if kept[part[0]]]
            if text := " ".join("".join([x for _, x in parts]).split()):
                found.append((parts[0][0], text))
        return found


def _menus(page: PageTree, linked: list[int], sizes: list[int]) -> set[int]:
    """Lists of links and nothing else."""
    links = [0] * len(page.tags)
    for i in range(len(page.tags) - 1, 0, -1):
        links[i] += page.tags[i] == "a"
        links[page.parents[i]] += links[i]
    return {i for i, tag in enumerate(page.tags)
            if tag in ("ul", "ol") and links[i] >= MENU_LINKS and linked[i] == sizes[i]}


def main_text(html: str | None) -> str:
    """The article of a page, one paragraph a block, with an empty line between blocks.

    What surrounds articles by its tag, role or name is left out. Every other
    paragraph passes points for its length and commas to the elements around it, most
    to the nearest; the points of an element count as far as its text is not links.
    The best one, or the article element around it, is kept whole, and so are siblings
    with a fair share of its points and paragraphs beside it. If nothing scores, all
    that is left of the page is kept.
    """
    page = PageTree(html or "")
    count = len(page.tags)
    sizes, linked, in_link = [0] * count, [0] * count, [False] * count
    for i in range(1, count):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    for place, text in chain.from_iterable(page.blocks):
        if not page.noise[place]:
            size = len(text.strip())
            sizes[place] += size
            linked[place] += size * in_link[place]
    for i in range(count - 1, 0, -1):
        sizes[page.parents[i]] += sizes[i]
        linked[page.parents[i]] += linked[i]

    menus = _menus(page, linked, sizes)
    clean = [not x for x in page.noise]
    for i in range(1, count):
        clean[i] = clean[i] and clean[page.parents[i]] and i not in menus

    points = [0.0] * count
    for place, text in page.texts(clean):
        while place and page.tags[place] not in BLOCKS:
            place = page.parents[place]
        if page.tags[place] in HEADINGS:
            continue
        own = 1 + text.count(",") + min(len(text) / 100, 3)
        at = page.parents[place] if page.tags[place] in ("p", "pre", "blockquote", "li", "tr") else place
        for share in SHARES:
            points[at] += own * share
            if not at:
                break
            at = page.parents[at]
    points = [x * (1 - linked[i] / sizes[i]) if sizes[i] else 0.0 for i, x in enumerate(points)]

    best = max(range(count), key=lambda i: points[i])
    if not points[best]:
        return "\n\n".join(text for _, text in page.texts(clean))
    around = best
    while around:
        if page.tags[around] == "article":
            best = around
            break
        around = page.parents[around]
    kept = [False] * count
    for i in range(count):
        beside = i and page.parents[i] == page.parents[best] and page.tags[best] not in ("body", "html") and (
            points[i] >= SIBLING * points[best] or page.tags[i] in HEADINGS | {"p"} and 2 * linked[i] <= sizes[i])
        kept[i] = clean[i] and (i == best or bool(beside) or bool(i and kept[page.parents[i]]))
    return "\n\n".join(text for _, text in page.texts(kept))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` added: the main text of the whole ``html``.

    Null and empty pages, and pages without text, have an empty one. Repeated rows are
    all kept, and so are other columns; one named ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    # Else Spark would repeat the extraction inside every later expression that uses the column.
    return pages.withColumn("text", extract.asNondeterministic()("html"))


def run_article_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_articles(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
