"""Main text of web pages, by block rules in two passes.

A page is cut into blocks at its block elements.  The first pass decides blocks by length,
link density and stop-word density, and by where they stand (menus, forms, notices and the like never
count).  Stop words speak only for a block: names, figures, code and other languages have few, so there length and links decide.
The second pass gives each undecided block the label of its nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spanlake.sources.tables import read_table

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or she that the they this to was were which with you
au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas pour que qui se sur un une vous
auf aus bei das dem den der die du ein eine er es für ich im in ist mit nicht sich sie und von war wir zu
al con como del el ella era es la las lo los más no para pero por que se sin su un una y yo
""".split())

BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead title tr ul
""".split())
RAW = frozenset("script style noscript template textarea iframe svg math select object canvas audio video title head".split())
OUTSIDE = frozenset("nav aside footer form button menu dialog fieldset".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
HINT = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay
    |nav\w*|menu|breadcrumbs?|side-?bar|widget|footer|site-?header|page-?header|masthead|topbar|comments?|disqus|replies
    |reply|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|search|pagination|pager|copyright
    |complementary|navigation|contentinfo|alert|dialog|skip)(?:$|[\s_-]|\d)""", re.I | re.X)
# Parts of a page that hold articles of their own, which aren't the page's; and such an article by its class.
APART = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|reply|related|recommend\w*|newsletter|popup|modal)
    (?:$|[\s_-]|\d)""", re.I | re.X)
APART_ARTICLE = re.compile(r"(?:^|\s)(?:ad|advert\w*|sponsored|promo\w*|comment|reply|related|recommend\w*)(?:$|[\s_-]|\d)", re.I)
# Classes that tell what an article is about.
SUBJECT = re.compile(r"(?:^|(?<=\s))(?:category|tag)-\S*", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+>|[^>]*+(?:>|\Z))""",
                    re.S | re.X)

SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.15, 0.3
MANY_LINKS = 0.3
UNKNOWN = 0.1          # a page with a smaller share of stop words is in another language, or not prose
DENSE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")   # say more per character, or have no spaces


@dataclass
class Block:
    text: str
    linked: int        # characters inside links
    heading: bool
    place: str         # "article", "page" or "outside"


OUT = {"outside", "apart"}


def blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    out: list[Block] = []
    parts: list[str] = []
    linked = [0]
    open_: list[tuple[str, str]] = []     # element and what it does: "article", "outside", "apart" or ""
    links = 0
    heading = False

    def flush() -> None:
        nonlocal heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            kinds = {kind for _, kind in open_}
            out.append(Block(text, linked[0], heading, "outside" if kinds & OUT else "article" if "article" in kinds else "page"))
        parts.clear()
        linked[0], heading = 0, False

    def add(piece: str) -> None:
        if piece:
            parts.append(piece)
            if links:
                linked[0] += len(piece.strip())

    at = 0
    while tag := MARKUP.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, closing, rest = tag["name"].lower(), bool(tag["close"]), tag["rest"]
        if name in RAW and not closing:
            if not rest.endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
                if end:
                    at = end.end()
                elif name not in ("head", "title"):
                    at = len(page)
            continue
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        if name in BLOCKS:
            flush()
            links = 0
            while open_ and open_[-1][0] in CLOSED_BY_BLOCK and not closing and name not in ("ul", "ol", "td", "th"):
                open_.pop()
        if closing:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                if name not in BLOCKS and open_[depth][1]:
                    flush()
                del open_[depth:]
        elif name not in VOID and not rest.endswith("/>"):
            named = SUBJECT.sub("", " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(rest)))
            kind = ""
            if name == "main" or name == "article" and not APART_ARTICLE.search(named):
                # What holds the page's article isn't outside, whatever its name: a frame for text and sidebar, or a menu left open by mistake.
                freed = OUT if name == "main" else {"outside"}
                open_ = [(n, "" if k in freed else k) for n, k in open_]
                kind = "article"
            elif name in OUTSIDE or name == "header" and all(k != "article" for _, k in open_):
                kind = "outside"
            if name not in ("html", "body", "main", "article") and HINT.search(named):
                kind = "apart" if APART.search(named) else "outside"
            if name == "article" and not kind or name not in ("html", "body", "main") and HIDDEN.search(rest):
                kind = "apart"
            if kind and name not in BLOCKS:
                flush()
            if kind or name in BLOCKS:
                open_.append((name, kind))
            if name in BLOCKS:
                heading = name in ("h1", "h2", "h3", "h4", "h5", "h6")
    add(page[at:])
    flush()
    return out


def length(text: str) -> int:
    """Characters, as if the text were in an alphabet."""
    return len(text) + 2 * len(DENSE.findall(text))


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def decide(block: Block, has_article: bool, known: bool = True) -> bool | None:
    """First pass: main text, not main text, or undecided.  ``known`` tells whether the page's language has stop words here."""
    size = len(block.text)
    links = block.linked / size
    if block.place == "outside" or has_article and block.place != "article":
        return False
    if links > (0.5 if has_article else MANY_LINKS):
        return None if has_article and size < SHORT else False
    if has_article and size >= SHORT:
        return True
    if has_article:
        return True if stop_share(block.text) >= FEW_STOPS else None
    size = length(block.text)
    if size < SHORT or block.heading:
        return None if not links else False
    stops = stop_share(block.text)
    if not known or stops >= MANY_STOPS or size > LONG and (stops >= FEW_STOPS or not links):
        return True
    return None if stops >= FEW_STOPS or not links else False


def main_text(page: str | None) -> str:
    """The main text: blocks in page order with an empty line between them; empty for null or where there is none."""
    found = blocks(page or "")
    has_article = any(b.place == "article" for b in found)
    prose = " ".join(b.text for b in found if b.place == "page" and b.linked <= MANY_LINKS * len(b.text))
    known = has_article or bool(prose) and stop_share(prose) >= UNKNOWN
    labels = [decide(b, has_article, known) for b in found]
    inside = [i for i, b in enumerate(found) if b.place != "outside" and (b.place == "article") == has_article]
    before: dict[int, bool | None] = {}
    last: bool | None = None
    for i in inside:
        before[i] = last
        last = labels[i] if labels[i] is not None else last
    after, last = {}, None
    for i in reversed(inside):
        after[i] = last
        last = labels[i] if labels[i] is not None else last
    kept = []
    for i in inside:
        label = labels[i]
        if label is None:
            near = [x for x in (before[i], after[i]) if x is not None]
            if found[i].heading and after[i] is not None:
                label = after[i]
            elif length(found[i].text) >= SHORT and not found[i].linked:
                label = any(near) or not near
            else:
                label = all(near)     # where nothing is decided, everything stays
        if label:
            kept.append(found[i].text)
    return "\n\n".join(kept)


@F.arrow_udf(StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """``main_text`` of each page."""
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``."""
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return page_texts(read_table(spark, folder, "pages"))
