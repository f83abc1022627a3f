"""Main text of web pages by tag-path ratios.

Text nodes that share a path of tags from the root belong to the same part of a
page's layout.  Article text puts much text and punctuation on few paths;
menus, notices and footers spread little text over many nodes.  Each path gets
its text per node and its punctuation per node, smoothed along the tree and
fused into one score.  Paths above the page's threshold mark the content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatwise.session import ship_package

# Elements whose text is never part of an article.
SKIPPED = frozenset("""script style noscript template head title nav header footer aside form button select option
textarea input label fieldset iframe object svg canvas audio video dialog menu""".split())
# Elements that begin a block of text of their own.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
aside dialog""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
# Words in class, id or role that name a part of the page other than the article.
SIDE_PARTS = frozenset("""ad ads advert advertisement adverts banner promo promoted sponsor sponsored comment comments
respond reply replies disqus sidebar side menu nav navbar navigation breadcrumb breadcrumbs header masthead footer
copyright cookie cookies consent notice notices popup modal newsletter subscribe signup login share sharing social
related recommended widget toolbar pagination pager search form complementary contentinfo alert dialog""".split())

# Of these, the words that count even inside an article: adverts and readers' comments.
INSERTED = frozenset("""ad ads advert advertisement adverts promo promoted sponsor sponsored comment comments respond reply
replies disqus newsletter""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

LEAST_LEFT = 0.2  # share of a page's sentences that must stand outside the side parts
LANDMARK = 20.0
THRESHOLD = 0.08

# A quoted value may hold any character.  Quotes that do not pair up count as ordinary characters.  Possessive
# repeats never go back, so a broken tag costs no more than its length; one cut off by the page's end is still a tag.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|"
                    r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>|\Z)|[^<>]*+)(?:>|\Z)""", re.S)
_PART = re.compile(r"""(?<![-\w])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?…。，、！？;؟]")
_SPACE = re.compile(r"\s+")


def is_side_part(attributes: str, names: frozenset[str] = SIDE_PARTS) -> bool:
    """Whether class, id or role holds one of ``names``, which stand for parts of the page other than the article."""
    if "=" not in attributes:
        return False
    return any(not names.isdisjoint(_WORDS.findall("".join(m).lower())) for m in _PART.findall(attributes))


def drop_side_parts(blocks: list[tuple[tuple[str, ...], list[tuple[tuple[int, ...], str]]]],
                    wrappers: set[int], marked: bool) -> list[tuple[tuple[str, ...], str]]:
    """Join the pieces of each block, without those inside a side part.

    Each piece comes with the numbers of the elements around it that are named like a
    side part.  Names such as "has-sidebar" also stand on elements around the whole article: those
    in ``wrappers`` and, unless the article is ``marked`` by an element of its own, those that hold
    most sentences of a page with hardly any outside its side parts.
    """
    prose: dict[tuple[int, ...], int] = {}
    for _, pieces in blocks:
        for named, text in pieces:
            if not marked and _MARKS.search(text):
                prose[named] = prose.get(named, 0) + len(text)
    total = sum(prose.values())
    held: dict[int, int] = {}
    for named, size in prose.items():
        for number in named:
            held[number] = held.get(number, 0) + size
    large = sorted(n for n, size in held.items() if 2 * size > total and n not in wrappers)  # outer ones first
    while large and sum(size for named, size in prose.items() if wrappers.issuperset(named)) < LEAST_LEFT * total:
        wrappers = wrappers | {large.pop(0)}
    joined = ((where, "".join(text for named, text in pieces if wrappers.issuperset(named))) for where, pieces in blocks)
    cleaned = ((where, _SPACE.sub(" ", html.unescape(text)).strip()) for where, text in joined)
    return [(where, text) for where, text in cleaned if text]


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of every block outside scripts, forms, menus and the like, in page order."""
    blocks: list[tuple[tuple[str, ...], list[tuple[tuple[int, ...], str]]]] = []
    path: list[tuple[str, bool, tuple[int, ...]]] = []  # tag, whether it or a parent is left out, side parts around
    parts: list[tuple[tuple[int, ...], str]] = []
    wrappers: set[int] = set()  # elements named like a side part that hold the article or main element
    at, where, sides, marked = 0, (), 0, False

    def close_block() -> None:
        if parts:
            blocks.append((where, parts.copy()))
        parts.clear()

    def leave(depth: int) -> None:
        if any(tag in BLOCKS for tag, *_ in path[depth:]):
            close_block()
        del path[depth:]

    while True:
        token = _TOKEN.search(page, at)
        stop = token.start() if token else len(page)
        if stop > at and not (path and path[-1][1]):
            if not parts:
                where = tuple(tag for tag, *_ in path if tag in BLOCKS)
            parts.append((path[-1][2] if path else (), page[at:stop]))
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == tag:
                    leave(depth)
                    break
            continue
        if tag == "br":
            parts.append((path[-1][2] if path else (), " "))
            continue
        if tag in BLOCKS:
            close_block()
            for depth in range(len(path) - 1, -1, -1):  # a new block ends an open paragraph, an item the one before
                if path[depth][0] == "p" or path[depth][0] == tag in ("li", "dt", "dd", "tr", "td", "th"):
                    leave(depth)
                    break
                if path[depth][0] in BLOCKS:
                    break
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token[3].endswith("/"):
            hidden, named = bool(path and path[-1][1]) or tag in SKIPPED, path[-1][2] if path else ()
            inside = any(around in ("article", "main") for around, *_ in path)
            side = tag not in ("html", "body") and is_side_part(token[3], INSERTED if inside or tag in HEADINGS else SIDE_PARTS)
            if side:
                sides += 1
                named = (*named, sides)
            if not hidden and (tag == "main" or tag == "article" and not side):
                wrappers.update(named)
                marked = True
            path.append((tag, hidden, named))
    close_block()
    return drop_side_parts(blocks, wrappers, marked)


def neighbourhood(path: tuple[str, ...], held: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    """Text and punctuation of the element around a path, or of a farther one at a discount.

    Elements without a meaning of their own (div) and the whole page only count as direct parents and not at all.
    """
    best = np.zeros(2)
    for distance in range(1, len(path)):
        around = path[:-distance]
        if around[-1] not in ("html", "body") and (distance == 1 or around[-1] != "div"):
            best = np.maximum(best, held[around] * 0.5 * 0.7 ** (distance - 1))
    return best


def content_scores(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """Fused score of every tag path: text per node times punctuation per node, smoothed along the tree.

    Smoothing adds part of what the surrounding element holds, so a headline or a
    one-word paragraph shares the score of the article around it.  Paths inside an
    article or main element count ``LANDMARK`` times as much.
    """
    nodes: dict[tuple[str, ...], np.ndarray] = {}
    held: dict[tuple[str, ...], np.ndarray] = {}
    for path, text in blocks:
        amount = np.array([len(text), 1.0 + len(_MARKS.findall(text)), 1.0])
        nodes[path] = nodes.get(path, 0) + amount
        for depth in range(1, len(path)):
            held[path[:depth]] = held.get(path[:depth], 0) + amount[:2]
    scores = {}
    for path, sums in nodes.items():
        size, marks = sums[:2] / sums[2] + neighbourhood(path, held)
        scores[path] = float(np.sqrt(size * marks)) * (LANDMARK if "article" in path or "main" in path else 1)
    return scores


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page: its blocks, each on one line; empty for a null or empty page.

    A path counts as content if its score is at least ``threshold`` times the best.
    """
    blocks = text_blocks(page or "")
    scores = content_scores(blocks)
    least = threshold * max(scores.values(), default=0.0)
    return "\n".join(text for path, text in blocks if scores[path] >= least)


def extract_text(pages: DataFrame, column: str = "html", name: str = "text") -> DataFrame:
    """Replace the ``column`` of page sources by ``name``, the main text of each page.

    Every row stays.  Null and empty pages, and pages without an article, give an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, name])

    kept = [c for c in pages.columns if c not in (column, name)]
    schema = StructType([*(pages.schema[c] for c in kept), StructField(name, StringType())])
    return pages.select(*kept, column).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its number of characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
