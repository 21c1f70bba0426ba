"""The main text of web pages by the tag paths that hold it.

Every piece of text belongs to the path of tags from the root to it. Long, punctuated texts under
one path speak for an article, short ones between many tags for navigation. For each path of a page
the mean text length and the punctuation are measured, smoothed over neighbouring paths in page
order and fused into one ratio; paths above a threshold are content. A tag that marks an article
raises the ratio by a limited bonus, so that text outside it can be content too; what tags and class
names mark as beside the article (a menu, an advert) is none, unless it is most of the page. Short texts between content of the same
container, and headings before it, belong to it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.llm.tables import table
from logferry.llm.text import slices

#: A comment, a declaration, or a tag with its name and attributes. Quotes count only where a value
#: begins, and no alternative reaches past the next "<" outside them, so a page is read once.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>="']|=\s*(?:"[^"]*"|'[^']*')?+|["'])*+)>""", re.DOTALL
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Tags whose content is not text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "input", "label", "fieldset"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Class, id and role values that name parts beside the article: one of these words, alone or
#: joined with each other and with words that only say what kind of part or where it is.
COMMENTS = {"comment", "comments", "disqus", "replies", "reply"}
BESIDE = COMMENTS | {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "consent", "contentinfo", "cookie", "cookies",
    "footer", "header", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
PART = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "global", "inner", "item", "items", "left", "links",
    "list", "main", "outer", "page", "posts", "primary", "right", "secondary", "section", "signup", "site", "top", "wrap", "wrapper",
}
#: The number of the page itself as a container.
PAGE = -1
#: Browsers nest elements no deeper than this; further ones become siblings.
MAX_DEPTH = 512
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")
#: Mean text length of a path, in characters, that gives it a ratio of about 1, and the ratio that content needs.
TYPICAL_LENGTH, THRESHOLD = 80.0, 0.5
#: What an article's tag adds to the ratio.
ARTICLE_BONUS = 0.3
HEADING = re.compile(r"(?:^|/)h[1-6]$")


def beside(names: str) -> set[str]:
    """The words by which class, id and role values name a part beside the article."""
    found = set()
    for name in names.lower().split():
        words = set(re.split(r"[-_]+", name)) - {""}
        if words <= BESIDE | PART:
            found |= words & BESIDE
    return found


#: What an element says about its text: it is never shown, beside the article (an article's own header
#: apart, as its headings belong to the text), of unknown kind, or part of the article.
NEVER, OWN_HEADER, OUTSIDE, UNKNOWN, INSIDE = -3, -2, -1, 0, 1


def blocks(html: str, void: frozenset[int] = frozenset()) -> Iterator[tuple[str, int, tuple[int, ...], int | None, str]]:
    """Text blocks of a page in order: tag path, what is said about it, the numbers of the path's
    elements, the element whose mark puts it beside the article, text.

    Tags need not be closed or nested well: an end tag closes everything since its start tag, an
    end tag without a start is ignored, and a paragraph ends at the next block. A head needs no
    end, as what it may hold is skipped anyway. Marks of the elements in ``void`` do not count.
    """
    stack: list[tuple[str, int, int, int | None]] = []  # tag, what is said, where it starts, whose mark that is
    held: list[str] = []
    where, at = ("", UNKNOWN, (), None), 0
    length = len(html)

    def close():
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        return text

    while at <= length:
        match = TAG.search(html, at)
        text = html[at : match.start() if match else length]
        _, said, _, marked = stack[-1] if stack else ("", UNKNOWN, 0, None)
        if text and said != NEVER:
            if not held:
                around = [(tag, begin) for tag, _, begin, _ in stack if tag not in INLINE]
                where = ("/".join(tag for tag, _ in around), max(said, OUTSIDE), tuple(begin for _, begin in around), marked)
            held.append(text)
        if match is None:
            break
        at = match.end()
        name = (match[2] or "").lower()
        if not name or name == "head":
            continue
        if name == "br":
            held.append(" ")
            continue
        block = name not in INLINE
        if block and held:
            done = close()
            if done:
                yield *where, done
        if match[1]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if place is not None:
                del stack[place:]
            continue
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else length
            continue
        if block and stack and "p" in (tag for tag, *_ in stack):
            # A block inside a paragraph means that the paragraph was left open.
            del stack[next(i for i, (tag, *_) in enumerate(stack) if tag == "p") :]
        _, said, _, marked = stack[-1] if stack else ("", UNKNOWN, 0, None)
        begin = match.start()
        # Names on the page as a whole describe its layout.
        words = beside(" ".join(a or b or c for a, b, c in NAMED.findall(match[3]))) if name not in ("html", "body") else set()
        if said == NEVER or name in SILENT or re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", match[3]):
            said = NEVER
        elif said == OWN_HEADER and HEADING.search(name):
            said = INSIDE
        elif said in (OWN_HEADER, OUTSIDE):
            pass
        elif name == "header" and said == INSIDE:
            said = OWN_HEADER
        elif begin not in void and (name in FURNITURE or words):
            # Only forms and names can be wrong about the text, and names of comments are not.
            said, marked = OUTSIDE, begin if name == "form" or name not in FURNITURE and not words & COMMENTS else None
        elif name in ARTICLE:
            said = INSIDE
        if len(stack) < MAX_DEPTH:
            stack.append((name, said, begin, marked))
    if held and (done := close()):
        yield *where, done


def page_blocks(html: str) -> list[tuple[str, int, tuple[int, ...], str]]:
    """The blocks of a page, without the marks of forms and named parts that hold most of its text."""
    void: frozenset[int] = frozenset()
    while True:
        found = list(blocks(html, void))
        held: dict[int | None, int] = defaultdict(int)
        for *_, marked, text in found:
            held[marked] += len(text)
        whole = sum(held.values())
        heavy = {m for m, n in held.items() if m is not None and 2 * n > whole}
        if not heavy:
            return [(path, said, elements, text) for path, said, elements, _, text in found]
        void |= heavy


def main_text(html: str | None) -> str:
    """Content blocks of a page joined by line breaks."""
    found = page_blocks(html or "")
    sums: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, prior, _, text in found:
        for i, value in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            sums[path, prior][i] += value
    paths = list(sums)
    # At most 1 each, so that one long text does not lift the menus beside it.
    ratio = [min(1.0, chars / n / TYPICAL_LENGTH * min(2.0, 0.5 + marks / n)) for n, chars, marks in sums.values()]
    fused = {}
    for i, path in enumerate(paths):
        near = ratio[max(0, i - 1) : i + 2]
        fused[path] = 0.5 * ratio[i] + 0.5 * sum(near) / len(near) + ARTICLE_BONUS * path[1] if path[1] >= 0 else -1.0
    # Of a page without long texts the best path counts.
    least = max(0.0, min(THRESHOLD, max(fused.values(), default=0.0)))
    content = [fused[path, prior] >= least for path, prior, _, _ in found]
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for i, (_, _, elements, _) in enumerate(found):
        if content[i]:
            container = (PAGE, *elements)[-2] if elements else PAGE
            first.setdefault(container, i)
            last[container] = i
    for i, (path, prior, elements, _) in enumerate(found):
        if not content[i] and prior >= 0:
            heading = HEADING.search(path)
            content[i] = any(i < last[x] and (heading or i > first[x]) for x in (PAGE, *elements) if x in last)
    return "\n".join(text for (*_, text), kept in zip(found, content) if kept)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, empty for a null or textless page, and ``n_chars``, its code points.

    Columns of these names are replaced.
    """
    pages = pages.withColumn("_page", F.col(html_col)).drop("text", "n_chars")
    schema = StructType(pages.schema.fields + StructType.fromDDL("text string, n_chars long").fields)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_page"):
            texts = pa.array([main_text(x) for x in part["_page"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts, pc.utf8_length(texts).cast(pa.int64())], schema.names)

    return pages.mapInArrow(extract, schema).drop("_page")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", F.col("html"))
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")
