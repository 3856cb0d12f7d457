"""The main text of web pages, by the difference between neighbouring pages of a site.

Pages of a host are ordered by URL path, and the text lines of every page are aligned
with those of the nearest pages before and after it by a longest common subsequence. Lines that both have
(menus, notices, footers) belong to the site and are deleted. A page whose text is mostly the same is a
copy and says nothing about the site, so it is passed over: copies under other addresses,
with or without small changes, keep their text. Markup settles what a
difference cannot tell: lines of an ``article`` or ``main`` element stay even if a
neighbour has them too, and elements marked as menus, adverts, forms, comments and the like go even if no
neighbour has them.

A line is the text of one block element: character references decoded, white space made
one space. Elements end where HTML ends them, also without an end tag. A page without any text, a missing or empty ``html`` gives an
empty text. A missing ``url`` counts as an empty one. Repeated pages get the same text.
A very long page is parsed alone, and aligning it takes memory in proportion to its lines to the power
of 1.5. Only ``page_id``, ``url`` and ``html`` are read.

Only the hashes of lines are sorted, once per different text and host, by range over all tasks, so that one large
host is spread. The page at the edge of each range is handed to the next range through a shuffle.
"""

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from subfunnel.llm.texts import runs
from subfunnel.sources.tables import read_table
from subfunnel.workspace import checkpointed

# Elements without text of their own in the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "textarea", "svg", "object"}
# Elements that never hold the main text; a header may stand in an article.
FURNITURE = {"nav", "footer", "aside", "form", "header", "menu", "dialog", "button", "select"}
CONTENT = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Words in a class or id that mark furniture.
MARKS = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}

FREE, KEPT, DROPPED = 0, 1, 2

# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag that ends an open element of the kinds named first, if none of those named last stands between the two.
_BLOCKS = ["address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul"]
ENDS = {name: ({"p"}, {"table", "td", "th", "caption", "button"}) for name in _BLOCKS} | {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}

# Two pages that share more than this part of the characters of both are copies.
COPY_SHARE = 0.7

# Quotes count only around a whole value; elsewhere they are characters like others.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)|[^=>]++|=)*+)>""")
_NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*)""")
_WORDS = re.compile("[a-z]+")
_SHARED = pa.schema([("host", pa.string()), ("digest", pa.int64()), ("shared", pa.list_(pa.int32()))])


def _marked(attributes: str) -> bool:
    return bool(attributes) and any(w in MARKS for names in _NAMES.findall(attributes) for w in _WORDS.findall(names.lower()))


class _OpenElements:
    """The block elements that are open, and the furniture among them."""

    def __init__(self):
        self.names: list[str] = []
        self.count: dict[str, int] = {}
        self.skipped = 0  # elements up to the outermost open furniture, itself included

    def has(self, *names: str) -> bool:
        return any(self.count.get(n) for n in names)

    def push(self, name: str, furniture: bool) -> None:
        self.names.append(name)
        self.count[name] = self.count.get(name, 0) + 1
        if furniture and not self.skipped:
            self.skipped = len(self.names)

    def close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """Ends the innermost open element of ``names`` and all in it, unless one of ``within`` is nearer."""
        if not self.has(*names):
            return
        at = next(k for k in range(len(self.names) - 1, -1, -1) if self.names[k] in names or self.names[k] in within)
        if self.names[at] in names:
            for name in self.names[at:]:
                self.count[name] -= 1
            del self.names[at:]
            if at < self.skipped:
                self.skipped = 0


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The text lines of a page in order, each FREE, KEPT (in an article) or DROPPED (in furniture)."""
    html = html or ""
    out: list[tuple[str, int]] = []
    text: list[str] = []
    elements, at = _OpenElements(), 0

    def close_line() -> None:
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                out.append((line, DROPPED if elements.skipped else KEPT if elements.has(*CONTENT) else FREE))
            text.clear()

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if start > at:
            text.append(html[at:start])
        if start == len(html):
            break
        tag = _TAG.match(html, start)
        if tag is None:
            if html.startswith("<!--", start):
                end = html.find("-->", start + 4)
                at = len(html) if end < 0 else end + 3
            elif html[start + 1 : start + 2] in {"!", "?", "/"}:
                end = html.find(">", start)
                at = len(html) if end < 0 else end + 1
            else:
                text.append("<")
                at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        # A span counts as a block if it is marked or stands in one that is.
        if name in INLINE and not (name == "span" and (elements.has("span") or _marked(attributes))):
            if name == "br":
                text.append(" ")
            continue
        close_line()
        if closing:
            elements.close({name})
        elif name in HIDDEN:
            if not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        else:
            if name in ENDS:
                elements.close(*ENDS[name])
            if name in CONTENT and elements.skipped and elements.names[elements.skipped - 1] != "aside" and not elements.has(*CONTENT):
                elements.skipped = 0  # furniture that was never closed
            if name not in VOID and not (attributes.endswith("/") and name in FURNITURE | {"div", "span"}):
                marked = name in FURNITURE and not (name == "header" and elements.has(*CONTENT)) or _marked(attributes)
                elements.push(name, marked and name not in {"html", "body", *CONTENT})
    close_line()
    return out


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions in ``a`` and ``b`` of a longest common subsequence.

    The table of lengths has a row of bits per line. Only some rows are kept; those between are worked out again on the way back.
    """
    in_b, in_a = set(b), set(a)
    left = [i for i, x in enumerate(a) if x in in_b]
    right = [j for j, x in enumerate(b) if x in in_a]
    places: dict[int, list[int]] = {}
    for k, j in enumerate(right):
        places.setdefault(b[j], []).append(k)
    full = (1 << len(right)) - 1

    def following(row: int, lines: list[int]) -> list[int]:
        """The rows from ``row`` on, one more after each line."""
        rows = [row]
        for i in lines:
            hit = row & sum(1 << k for k in places[a[i]])
            row = ((row + hit) | (row - hit)) & full
            rows.append(row)
        return rows

    step = max(1, int(len(left) ** 0.5))
    kept = [full]
    for k in range(0, len(left), step):
        kept.append(following(kept[-1], left[k : k + step])[-1])
    out, i, j = [], len(left), len(right)
    block, rows = -1, []

    def free(i: int, j: int) -> int:
        nonlocal block, rows
        if i // step != block:
            block = i // step
            rows = following(kept[block], left[block * step : (block + 1) * step])
        return rows[i - block * step] >> (j - 1) & 1

    while i and j:
        if free(i, j):
            j -= 1
        else:
            i -= 1
            if free(i, j):
                j -= 1
                out.append((left[i], right[j]))
    return out[::-1]


def _parsed(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path`` and ``lines`` of every page, and ``digest`` of its lines."""
    line = pa.struct([("text", pa.string()), ("place", pa.int32()), ("kind", pa.int32())])

    def parse(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lo, html in runs(batch.column(2)):
                part = batch.slice(lo, len(html))
                lines = [[{"text": t, "place": k, "kind": kind} for k, (t, kind) in enumerate(page_lines(h))] for h in html.to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(lines, pa.list_(line))], ["page_id", "url", "lines"])

    schema = pages.select("page_id", "url").schema.add("lines", ArrayType(StructType.fromDDL("text string, place int, kind int")))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z]+://", "")
    host, path = F.lower(F.regexp_extract(address, "^[^/?#]*", 0)), F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    return pages.select("page_id", "url", "html").mapInArrow(parse, schema).withColumns({"host": host, "path": path, "digest": F.expr("xxhash64(transform(lines, x -> x.text))")})


def _shared_lines(before: dict, page: dict) -> tuple[list[int], bool]:
    """Places in ``page`` of the lines that the page before has too, and whether the two are copies."""
    pairs = common_lines(before["hashes"], page["hashes"])
    common = sum(page["sizes"][j] for _, j in pairs)
    return [j for _, j in pairs], common > COPY_SHARE * max(sum(before["sizes"]), sum(page["sizes"]))


def _compared(texts: DataFrame, backwards: bool) -> DataFrame:
    """``host``, ``digest`` and ``shared``: the places of lines that the nearest different text before (or behind) has too."""
    order = ["host", "path", "digest"]
    ranges = sorted((r[0] for r in texts.select("range").distinct().collect()), reverse=backwards)
    onward = texts.sparkSession.createDataFrame(list(zip(ranges, ranges[1:])), "range int, next int")
    edge = (F.min_by if backwards else F.max_by)(F.struct(*texts.columns), F.struct(*order))
    # The last text of a range goes before the next range too, where it is only compared with.
    leads = texts.groupBy("range").agg(edge.alias("edge")).join(F.broadcast(onward), "range").select(F.col("next").alias("of"), "edge.*")
    rows = texts.withColumn("of", F.col("range")).unionByName(leads).repartition("of")
    rows = rows.sortWithinPartitions("of", *[F.desc(c) if backwards else F.asc(c) for c in order])

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = different = None  # the text before, and the nearest one before that of which it isn't a copy
        for batch in source:
            found = []
            for page in batch.to_pylist():
                if last is None or (last["of"], last["host"]) != (page["of"], page["host"]):
                    last = different = None
                shared, copy = _shared_lines(last, page) if last else ([], False)
                if copy:
                    shared, copy = _shared_lines(different, page) if different else ([], False)
                else:
                    different = last
                if page["range"] == page["of"] and shared and not copy:
                    found.append({"host": page["host"], "digest": page["digest"], "shared": shared})
                last = page
            yield pa.RecordBatch.from_pylist(found, _SHARED)

    return rows.mapInArrow(compare, "host string, digest long, shared array<int>")


def _shared_places(parsed: DataFrame) -> DataFrame:
    """Per host and text, the places of the lines that belong to the site."""
    hashed = parsed.where(F.size("lines") > 0).select("host", "path", "digest", F.expr("transform(lines, x -> xxhash64(x.text))").alias("hashes"), F.expr("transform(lines, x -> length(x.text))").alias("sizes"))
    texts = hashed.groupBy("host", "digest").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"), F.first("sizes").alias("sizes"))
    texts = checkpointed(texts.repartitionByRange("host", "path", "digest").withColumn("range", F.spark_partition_id()))
    both = _compared(texts, False).unionByName(_compared(texts, True))
    return both.groupBy("host", "digest").agg(F.flatten(F.collect_list("shared")).alias("shared"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``."""
    parsed = _parsed(pages)
    shared = _shared_places(parsed).withColumnsRenamed({"host": "h", "digest": "d"})
    kept = parsed.withColumn("lines", F.expr(f"filter(lines, x -> x.kind != {DROPPED})"))
    open_lines = F.expr(f"exists(lines, x -> x.kind = {FREE})")

    def joined(lines: str) -> Column:
        return F.expr(f"array_join(transform({lines}, x -> x.text), '\\n')").alias("text")

    # Where markup has settled every line, the neighbours are not asked and the text needs no shuffle.
    settled = kept.where(~open_lines).select("page_id", "url", joined("lines"))
    asked = kept.where(open_lines).join(shared, (F.col("host") == F.col("h")) & (F.col("digest") == F.col("d")), "left")
    return settled.unionByName(asked.select("page_id", "url", joined(f"filter(lines, x -> x.kind = {KEPT} or not coalesce(array_contains(shared, x.place), false))")))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
