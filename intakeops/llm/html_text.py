"""The visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with those that authors leave out put in.  What a
browser would not show is skipped.  Blocks stand on lines of their own, spaced
as paragraphs and headings are; list items carry bullets or numbers, and the
cells of a table line up in columns, also where some span several rows or columns.

Pages may be nested as deeply as they like: the functions that lay them out are
generators that yield the work on what lies within, and ``run`` keeps the stack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, table, unpacked

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text, not tags.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes audio video canvas datalist".split())
#: Parts of drawings and formulas that are described or defined, not shown.
UNSEEN_FOREIGN = frozenset("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml".split())
#: Blocks, with the blank lines that stand around them.
BLOCKS = dict.fromkeys("""address article aside body center dd details dialog div dt fieldset figcaption footer form header
    hgroup html legend li main nav option search section summary table caption tbody thead tfoot tr""".split(), 0) | dict.fromkeys(
    "blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre ul".split(), 1)
#: Menu entries stand on lines of their own too, but do not end a paragraph.
ENTRIES = frozenset(["option", "optgroup"])
#: Lists are indented, and tables aligned, down to these levels.
DEEPEST_INDENT, DEEPEST_TABLE = 40, 10
#: Tables of more columns are not aligned, and longer cells do not widen their column.
MOST_COLUMNS, WIDEST_CELL = 500, 200
#: Tags that end an open element of these kinds, if no element of the last set lies between.
SCOPES = frozenset("html table td th caption button".split())
CLOSES = {
    "option": ({"option"}, SCOPES | {"select", "datalist", "optgroup"}),
    "li": ({"li"}, SCOPES | {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, SCOPES | {"dl"}), "dd": ({"dt", "dd"}, SCOPES | {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th", "caption"}, {"table", "tr"}), "th": ({"td", "th", "caption"}, {"table", "tr"}),
} | {part: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
CLOSED_BY_BLOCK = ({"p"}, SCOPES)


class Node:
    """An element; children are nodes and strings."""

    __slots__ = ("tag", "attrs", "children", "foreign")

    def __init__(self, tag: str, attrs: str = "", foreign: bool = False) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []
        self.foreign = foreign or tag in ("svg", "math")  # in a drawing or formula

    def attributes(self) -> dict[str, str]:
        found: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(self.attrs):
            found.setdefault(name.lower(), unescape(next(filter(None, values), "")))
        return found

    def visible(self, inherited: bool) -> bool | None:
        """Whether its text is seen; None if nothing within can be, as it is not displayed."""
        if self.tag in UNSEEN or self.foreign and self.tag in UNSEEN_FOREIGN:
            return None
        if not self.attrs or self.attrs.isspace():
            return None if self.tag == "dialog" else inherited
        a = self.attributes()
        style = a.get("style", "")
        if "hidden" in a or NOT_DISPLAYED.search(style) or self.tag == "dialog" and "open" not in a:
            return None
        said = VISIBILITY.findall(style)
        return said[-1].lower() == "visible" if said else inherited

    def span(self, name: str, most: int) -> int:
        """How many rows or columns a cell covers."""
        value = self.attributes().get(name, "1").strip() if self.attrs else "1"
        return min(max(int(value), 1), most) if re.fullmatch(r"[0-9]{1,9}", value) else 1


def parse(html: str) -> Node:
    """The tree of a page; tags that match nothing are left out."""
    root = Node("html")
    open_nodes = [root]
    open_tags = Counter()

    def close(tags: set[str], scope: set[str]) -> None:
        if not any(open_tags[t] for t in tags):
            return
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag in tags:
                open_tags.subtract(n.tag for n in open_nodes[i:])
                del open_nodes[i:]
                return
            if open_nodes[i].tag in scope:
                return

    at = 0
    while match := TOKEN.search(html, at):
        if match.start() > at:
            open_nodes[-1].children.append(unescape(html[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            close({tag}, {"html"} if tag == "table" else {"html", "table"} if tag not in ("td", "th") else {"table", "tr"})
            continue
        if tag == "body" or tag in BLOCKS and tag != "html":
            close({"head"}, {"html"})
        if tag == "html" or tag == "body" and open_tags["body"]:
            continue
        if tag in CLOSES:
            close(*CLOSES[tag])
        if tag in BLOCKS:
            close(*CLOSED_BY_BLOCK)
        node = Node(tag, match[3], open_nodes[-1].foreign and open_nodes[-1].tag != "foreignobject")
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            body = html[at:end.start() if end else len(html)]
            node.children.append(unescape(body) if tag in ("textarea", "title") else body)
            at = end.end() if end else len(html)
        elif tag not in VOID and not (node.foreign and match[3].endswith("/")):
            open_nodes.append(node)
            open_tags[tag] += 1
    open_nodes[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Text as it is laid out: finished lines, and the one being filled."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0  # blank lines owed before the next text
        self.prefix = ""  # a bullet that waits for its text

    def text(self, words: str, as_is: bool = False) -> None:
        if as_is:
            first, *rest = words.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(True)
                self._add(line)
            return
        words = SPACE.sub(" ", words)
        if words.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            words = words[1:]
        self._add(words)

    def _add(self, words: str) -> None:
        if not words:
            return
        if not self.line:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            if self.prefix:
                words, self.prefix = self.prefix + words, ""
        self.line.append(words)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def run(work: Iterator) -> None:
    """Work through a generator and all those that it yields, each to its end before the one that yielded it goes on."""
    stack = [work]
    while stack:
        inner = next(stack[-1], None)
        if inner is None:
            stack.pop()
        else:
            stack.append(inner)


def _table(node: Node, page: Page, shown: bool, level: int) -> Iterator:
    """Rows one per line, cells padded to the widest of their column."""
    rows: list[list[tuple[Node, bool]]] = []
    loose: list[tuple[Node | str, bool]] = []
    parts = [(child, shown) for child in reversed(node.children)]
    while parts:
        part, inherited = parts.pop()
        if isinstance(part, str):
            if part.strip():
                loose.append((part, inherited))
            continue
        seen = part.visible(inherited)
        if seen is None:
            continue
        if part.tag in ("thead", "tbody", "tfoot"):
            parts.extend((child, seen) for child in reversed(part.children))
        elif part.tag == "tr":
            rows.append([])
            for cell in part.children:
                if isinstance(cell, Node) and cell.tag in ("td", "th"):
                    in_cell = cell.visible(seen)
                    if in_cell is not None:
                        rows[-1].append((cell, in_cell))
                elif isinstance(cell, Node) or cell.strip():
                    holder = Node("td")
                    holder.children = [cell]
                    rows[-1].append((holder, seen))
        else:
            loose.append((part, inherited))
    for part, inherited in loose:  # captions, and what stands outside any cell
        holder = Node("caption")
        holder.children = [part]
        yield render(holder, page, inherited, level=level)
        page.end_line()
    if level > DEEPEST_TABLE:
        for cell, in_cell in (pair for row in rows for pair in row):
            page.block(0)
            yield render(cell, page, in_cell, level=level)
        return

    placed: list[list[tuple[int, int, list[str]]]] = []  # per row: first column, columns and lines of each cell
    covered: dict[int, int] = {}  # columns that a cell from above still covers, and for how many rows
    for row in rows:
        placed.append([])
        column, below = 0, {c: n - 1 for c, n in covered.items() if n > 1}
        for cell, in_cell in row:
            while column in covered:
                column += 1
            wide, high = cell.span("colspan", MOST_COLUMNS), cell.span("rowspan", 65534)
            own = Page()
            yield render(cell, own, in_cell, level=level)
            placed[-1].append((column, wide, own.finished()))
            if high > 1 and column < MOST_COLUMNS:
                below |= dict.fromkeys(range(column, column + wide), high - 1)
            column += wide
        covered = below
    # Columns in which no cell begins take no room.
    starts = sorted({column for row in placed for column, _, _ in row})
    at = {column: i for i, column in enumerate(starts)}
    widths = [0] * len(starts)
    aligned = len(starts) <= MOST_COLUMNS
    for spanning in (False, True) if aligned else ():
        for row in placed:
            for column, wide, lines in row[:-1]:
                first, last = at[column], at[column]
                while wide > 1 and last + 1 < len(starts) and starts[last + 1] < column + wide:
                    last += 1
                if (last > first) == spanning:
                    need = min(max(map(len, lines), default=0), WIDEST_CELL) - sum(widths[first:last]) - 2 * (last - first)
                    widths[last] = max(widths[last], need)
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width + 2)
    for row in placed:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for i, (column, _, lines) in enumerate(row):
                line = line.ljust(offsets[at[column]]) if aligned else line
                if i and not line.endswith("  "):
                    line = line.rstrip(" ") + "  "
                line += lines[k] if k < len(lines) else ""
            if line.strip():
                page.text(line.rstrip(), as_is=True)
                page.end_line()


def _element(node: Node, page: Page, shown: bool, depth: int, as_is: bool, level: int) -> Iterator:
    """Lay out one element; ``depth`` counts the lists around it, ``level`` the tables."""
    tag = node.tag
    if tag == "br" and shown:
        page.end_line(True)
    seen = node.visible(shown)
    if tag in VOID and tag != "hr" or seen is None:
        return
    gap = 0 if tag in ENTRIES or tag == "text" and node.foreign else BLOCKS.get(tag)
    if tag in ("ul", "ol", "menu") and depth:
        gap = 0
    if gap is not None:
        page.block(gap)
    if tag == "table":
        yield _table(node, page, seen, level + 1)
    elif tag in ("ul", "ol", "menu"):
        start = node.attributes().get("start", "1") if node.attrs else "1"
        number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        for item in node.children:
            if isinstance(item, str):
                if seen:
                    page.text(item, as_is)
            elif item.tag == "li" and (in_item := item.visible(seen)) is not None:
                page.block(0)
                page.prefix = "  " * min(depth, DEEPEST_INDENT) + (f"{number}. " if tag == "ol" else "- ")
                number += 1
                yield render(item, page, in_item, depth + 1, as_is, level)
                page.block(0)
                page.prefix = ""
            else:
                yield _element(item, page, seen, depth + 1, as_is, level)
    else:
        yield render(node, page, seen, depth, as_is or tag in ("pre", "textarea"), level)
    if gap is not None:
        page.block(gap)


def render(node: Node, page: Page, shown: bool = True, depth: int = 0, as_is: bool = False, level: int = 0) -> Iterator:
    """Lay out all that lies within a node."""
    for child in node.children:
        if isinstance(child, Node):
            yield _element(child, page, shown, depth, as_is, level)
        elif shown:
            page.text(child, as_is)


def visible_text(html: str | None) -> str:
    """A page's visible text; empty for null."""
    page = Page()
    run(render(parse(html or ""), page))
    return "\n".join(page.finished()).strip("\n")


def page_texts(html: pa.Array) -> pa.Array:
    return pa.array([visible_text(x.as_py()) for x in html], pa.string())


def extract_text(pages: DataFrame, html: str = "html", carry: list[str] | None = None) -> DataFrame:
    """``pages`` (or its columns ``carry``) with the column ``text``, the visible text of each page.

    Null, empty and wholly invisible pages give an empty text.  An input column
    named ``text`` is replaced.
    """
    return unpacked(pages.select(packed(pages, carry).alias("row"), F.arrow_udf(page_texts, "string")(pages[html]).alias("text")), "row", ["text"])


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its address."""
    return extract_text(table(spark, folder, "pages"), carry=["page_id", "url"])
