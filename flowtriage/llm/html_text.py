"""Extract the main text of HTML pages by classifying blocks in two passes.

The first pass judges each block by its length, share of stop words and share of link
text. The second pass settles what this can't decide: long blocks are text unless they
stand between links on a page with other text, and short blocks take the label of the
nearest decided blocks. Elements are evidence too: links count against a block only outside
an article element, blocks beside such an element aren't text, nor are those in page
furniture (menus, footers, forms, adverts, comments).
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtriage.sources.tables import read_table

# Workers get this module's functions with each job and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the and to of a in is it that this for on was with as are be by at from or an not have "
    "der die das und ist in zu den von mit ein eine auf für im des dem nicht sich auch "
    "le la les de des et un une est en que qui dans pour par sur au avec pas "
    "el los las del y es por con una se no lo su al más".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>.*?(?:</\1\s*>|$)"
    # All else in a head has no text, so it needn't have an end. An open title ends at the next tag.
    r"|<title\b[^>]*>(?:(?:(?!</?(?:title|head|body)\b).)*+</title\s*>|[^<]*)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold page furniture wherever they stand; a header does only outside the article.
FURNITURE = frozenset("nav footer aside form button dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
#: Words in an element's class or id that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion breadcrumb breadcrumbs menu nav navbar navigation "
    "sidebar footer cookie cookies consent notice gdpr popup modal newsletter subscribe signup login share sharing social "
    "comment comments commentlist disqus replies reply related recommended recommendations widget pagination pager toolbar "
    "copyright legal masthead skip".split())
#: Names that tell which parts the page has, not what the element is.
LAYOUT = re.compile(r"(?:no|without|has|with)[-_]|content[-_]sidebar")
NAME = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)

MOST_LINK_SHARE = 0.5
SHORT = 70
STOP_SHARE = 0.2


@dataclass(eq=False, slots=True)
class Mark:
    """An open element that looks like furniture, and the marked one around it.

    ``kind`` is "form", "hidden" or "other". ``hidden`` and ``formless`` are the marks from
    here outwards without all but the hidden ones, and without forms.
    """

    number: int
    kind: str
    outer: Mark | None
    only_forms: bool = False
    hidden: Mark | None = None
    formless: Mark | None = None


def marked(number: int, kind: str, outer: Mark | None) -> Mark:
    mark = Mark(number, kind, outer, kind == "form" and (outer is None or outer.only_forms))
    rest = outer and outer.hidden
    mark.hidden = rest if kind != "hidden" else mark if rest is outer else marked(number, kind, rest)
    rest = outer and outer.formless
    mark.formless = rest if kind == "form" else mark if rest is outer else marked(number, kind, rest)
    return mark


@dataclass
class Block:
    """``marks``: the innermost mark; ``article``: number of the outermost article element, or 0; ``around``: the mark around that."""

    text: str
    link_chars: int
    marks: Mark | None
    article: int
    around: Mark | None
    furniture: bool = False


NOTHING_OPEN: tuple[str, Mark | None, int, Mark | None] = ("", None, 0, None)


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for kind, value in NAME.findall(attributes):
        names = [n for n in value.lower().strip("\"'").split() if not LAYOUT.match(n)]
        words = re.split(r"[^a-z0-9]+", " ".join(names))
        if not (FURNITURE_ROLES if kind.lower() == "role" else FURNITURE_NAMES).isdisjoint(words):
            return True
    return bool(HIDDEN.search(attributes))


def mark_kind(tag: str, attributes: str) -> str:
    if HIDDEN.search(attributes):
        return "hidden"
    return "form" if tag == "form" and not is_furniture("div", attributes, False) else "other"


def blocks(page: str) -> list[Block]:
    """The page's text between block-level tags, with character references decoded."""
    out: list[Block] = []
    text: list[str] = []
    links: list[str] = []
    open_tags: list[tuple[str, Mark | None, int, Mark | None]] = []  # tag, and marks, article and around as in Block
    open_names: Counter[str] = Counter()
    link = 0

    def close_block() -> None:
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            _, marks, article, around = open_tags[-1] if open_tags else NOTHING_OPEN
            out.append(Block(found, len(" ".join(html.unescape("".join(links)).split())), marks, article, around))
        text.clear()
        links.clear()

    def add(part: str) -> None:
        if part:
            text.append(part)
            if link:
                links.append(part)

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = 0 if token[2] else 1
        if tag in INLINE and (token[2] or tag in VOID or not is_furniture(tag, token[4], True)):
            if not token[2] or not open_names[tag]:
                continue
        close_block()
        if tag in VOID or token[4].endswith("/") and tag not in ("p", "div"):
            continue
        if token[2]:
            while open_names[tag]:  # what it left open inside ends with it
                ended = open_tags.pop()[0]
                open_names[ended] -= 1
                if ended == tag:
                    break
        else:
            _, marks, article, around = open_tags[-1] if open_tags else NOTHING_OPEN
            if tag == "main" or tag == "article" and not article:  # no form is around an article only to be filled in
                marks = marks and (marks.formless if tag == "article" else marks.hidden)
                article, around = token.start() + 1, marks
            if tag == "p" and open_tags and open_tags[-1][0] == "p":  # an open paragraph ends at the next
                open_tags.pop()
                open_names["p"] -= 1
            if is_furniture(tag, token[4], bool(article)):
                marks = marked(token.start() + 1, mark_kind(tag, token[4]), marks)
            open_tags.append((tag, marks, article, around))
            open_names[tag] += 1
    add(page[at:])
    close_block()
    wrappers = around_text(out)
    known: dict[Mark | None, bool] = {None: False}
    for block in out:
        chain, mark = [], block.marks
        while mark not in known:
            chain.append(mark)
            mark = mark.outer
        for inner in reversed(chain):
            known[inner] = known[inner.outer] or inner.number not in wrappers
        block.furniture = known[block.marks]
    return out


def around_text(found: list[Block]) -> set[int]:
    """Numbers of the marked elements that hold the page's main text, so they aren't furniture.

    These are the ones around the longest article if all articles stand in marked elements,
    or a form around the page. Comments and teasers are often articles too, but shorter.
    """
    held: Counter[tuple[int, Mark | None]] = Counter()
    for b in found:
        if b.article:
            if b.marks is b.around:
                held[b.article, b.marks] += len(b.text)
        elif b.link_chars <= MOST_LINK_SHARE * len(b.text) and (not b.marks or b.marks.only_forms):
            held[0, b.marks] += len(b.text) if len(b.text) >= SHORT else 0
    if any(article and not marks for article, marks in held):
        return set()
    _, mark = max(held, key=lambda place: (held[place], not place[1]), default=(0, None))
    wrappers = set()
    while mark:
        if mark.kind != "hidden":
            wrappers.add(mark.number)
        mark = mark.outer
    return wrappers


def decide(block: Block) -> bool | None:
    """True: text; False: not; None: too short or too few known words to tell."""
    if block.furniture:
        return False
    if block.link_chars > MOST_LINK_SHARE * len(block.text) and not block.article:  # an article's links are part of it
        return False
    words = block.text.lower().split()
    if len(block.text) < SHORT:
        return None
    return True if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def settle_long(found: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """``labels`` with those of long blocks decided; on pages without other text, those of short ones too.

    Few stop words may just mean another language or a dry paragraph. Only a blurb in a list
    of links isn't text, if the page has text in a known language.
    """
    known = True in labels
    links = [label is False and not b.furniture for b, label in zip(found, labels, strict=True)]
    labels = [not (known and i and links[i - 1] and any(links[i + 1:i + 2])) if label is None and len(b.text) >= SHORT else label
              for i, (b, label) in enumerate(zip(found, labels, strict=True))]
    return labels if True in labels else [label is None for label in labels]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty if there are none."""
    found = blocks(page or "")
    if any(b.article and not b.furniture for b in found):
        found = [b for b in found if b.article]
    labels = settle_long(found, [decide(b) for b in found])
    before: list[tuple[int, bool]] = []
    last = None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None and not found[i].furniture else last
        before.append(last)
    kept, last = [], None
    for i in reversed(range(len(found))):
        label = labels[i]
        if label is not None and not found[i].furniture:
            last = (i, label)
        if label is None:
            near = [x for x in (before[i], last) if x]
            # The nearer neighbour counts, text if both are as near.
            label = bool(near) and min((abs(i - j), not good) for j, good in near)[1] is False
        if label:
            kept.append(found[i].text)
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The input ``row`` and its main ``text``.

    Null and empty pages give an empty text, repeated rows the same one, and pages of any
    length are read whole. A column named ``text`` stays in ``row``. An empty table stays empty.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select(F.struct(*[c for c in pages.columns if c != html_col]).alias("row"), text(html_col).alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
