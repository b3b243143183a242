"""The main text of web pages, without what surrounds it.

Most pages say in their markup what their article is, and what is a menu, notice, advert
or comment. What the markup leaves open is told apart by page differencing: each page is
paired with the page of its host whose URL path is nearest, the lines of both are aligned
by their longest common subsequence, and shared lines, which belong to the template, are
deleted. Lines of a declared article always stay, as pages of a series may share some of
them. Text beside it, such as a headline above, is part of it if the neighbour has not got it.

Pages that would keep next to nothing are copies of each other and not of a template, so
the neighbour on the other side decides. Without one, a declared article stands alone, and
a page that declares none keeps all lines. Pages with and without a declared article have
different templates and are compared among themselves.

Pages are sorted by host and path, over as many tasks as the table needs, and each task
compares three pages at a time. The first and last page of a task have one neighbour there.

A page without html, or whose html is empty or all markup, has an empty text. Pages without
a URL have no neighbours. Repeated rows stay repeated. Broken markup is read as browsers do
in the main: unclosed elements end with the one around them, and unclosed scripts and
comments with the page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Least share of a page's text that must be left for the shared lines to count as a template.
OWN_SHARE = 0.2
#: Characters of text that a task passes on at a time.
BATCH_CHARS = 1 << 20

# Elements that start and end a line, by the HTML standard's default style sheet, and cells.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that hold no article text, wherever they stand; a header does so outside an article only.
FURNITURE = frozenset("aside audio button canvas dialog footer form head menu nav noscript object search select svg template video".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words that name furniture in a class or id, alone or as the first or last part of a compound.
WORDS = (
    "ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|disqus|footer|masthead|"
    "menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget"
)
FURNITURE_NAME = re.compile(rf"(?:^|\s)(?:(?:{WORDS})(?:[-_]\S*)?|(?!(?:has|no|with|without)[-_])\S*[-_](?:{WORDS}))(?=\s|$)", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"(?<![-\w])(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        value, key = "".join(values), key.lower()
        if key == "hidden" or (value.lower() in FURNITURE_ROLES if key == "role" else FURNITURE_NAME.search(value)):
            return True
    return False


def page_lines(html: str) -> tuple[list[str], bool, list[tuple[str, bool]]]:
    """The lines of the article, or all lines if the page declares none, and whether it does.

    The last part has all lines outside furniture in page order, and whether they lie in a declared article.
    """
    lines: list[tuple[str, str]] = []
    # Open elements with the part of the page they lie in; None is furniture.
    path: list[tuple[str, str | None]] = [("", "")]
    is_open: Counter[str] = Counter()
    pieces: list[str] = []

    def end_line(part: str | None) -> None:
        if pieces:
            line = " ".join(unescape("".join(pieces)).split())
            if line and part is not None:
                lines.append((line, part))
            pieces.clear()

    def close(name: str) -> None:
        while path[-1][0] != name:
            is_open[path.pop()[0]] -= 1
        is_open[path.pop()[0]] -= 1

    at = 0
    for token in chain(TOKEN.finditer(html), [None]):
        part = path[-1][1]
        if part is not None:
            pieces.append(html[at : token.start() if token else len(html)])
        if token is None:
            end_line(part)
            break
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_line(part)
            if is_open["p"] and not token["end"] and name != "br":
                close("p")
        if token["end"]:
            if is_open[name]:
                # Text before the end of an element inside a line belongs to that line, unless it is furniture.
                close(name)
        elif name not in VOID:
            part = path[-1][1]
            if part is not None:
                if _is_furniture(name, token["attributes"], part == "article"):
                    end_line(part)
                    part = None
                elif name == "article" or (name == "main" and not part):
                    part = name
            path.append((name, part))
            is_open[name] += 1
    parts = {part for _, part in lines}
    article = next((part for part in ("article", "main") if part in parts), "")
    return [line for line, part in lines if part == article], bool(article), [(line, bool(article) and part == article) for line, part in lines]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places of the lines of ``own`` in a longest common subsequence with ``other``.

    Repeats of a line are told apart by their count from the top, which makes the lines
    of a page distinct and the alignment as fast as sorting.
    """
    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        return [(line, seen.update((line,)) or seen[line]) for line in lines]

    where = {line: i for i, line in enumerate(numbered(other))}
    # The longest increasing run of places in the other page: the least end of each length, and the line before.
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(own)):
        if (place := where.get(line)) is not None:
            length = bisect_left(ends, place)
            before[i] = last[length - 1] if length else None
            ends[length:length + 1], last[length:length + 1] = [place], [i]
    found, at = set(), last[-1] if last else None
    while at is not None:
        found.add(at)
        at = before[at]
    return found


def without_template(lines: list[str], declared: list[bool], neighbours: list[list[str]]) -> list[str]:
    """Delete what a page shares with the first neighbour that is not a copy of it, except its declared article."""
    for other in neighbours:
        shared = shared_lines(lines, other)
        left = sum(len(line) for i, line in enumerate(lines) if i not in shared)
        if left >= OWN_SHARE * sum(map(len, lines)):
            return [line for i, line in enumerate(lines) if declared[i] or i not in shared]
    return [line for line, own in zip(lines, declared, strict=True) if own] if any(declared) else lines


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_lines(html.as_py() or "") for html in batch.column(2)]
        kind = pa.array(["declared" if declared else "open" if lines else "empty" for lines, declared, _ in found], pa.string())
        lines = pa.array([[line for line, _ in page] for _, _, page in found], pa.list_(pa.string()))
        own = pa.array([[own for _, own in page] for _, _, page in found], pa.list_(pa.bool_()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), kind, lines, own], ["page_id", "url", "kind", "lines", "declared"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come in the order of their host, kind and path."""
    rows = (row for batch in batches for row in batch.to_pylist())
    done, held = [], 0
    for _, pages in groupby(rows, key=lambda row: (row["host"], row["kind"])):
        before, page = None, next(pages)
        while page:
            after = next(pages, None)
            beside = [p for p in (before, after) if p and page["host"]]
            beside.sort(key=lambda p: -len(commonprefix([p["path"], page["path"]])))
            text = " ".join(without_template(page["lines"], page["declared"], [p["lines"] for p in beside]))
            done.append({"page_id": page["page_id"], "url": page["url"], "text": text})
            held += len(text)
            if held >= BATCH_CHARS or len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, SCHEMA)
                done, held = [], 0
            before, page = page, after
    yield pa.RecordBatch.from_pylist(done, SCHEMA)


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``."""
    raw = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = raw.mapInArrow(_parse, "page_id long, url string, kind string, lines array<string>, declared array<boolean>")
    address = lambda part: F.coalesce(F.try_parse_url("url", F.lit(part)), F.lit(""))
    placed = parsed.withColumns({"host": F.lower(address("HOST")), "path": address("PATH")})
    order = ["host", "kind", "path", "page_id"]
    texts = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_difference, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return main_texts(read_table(spark, tables_dir, "pages"))
