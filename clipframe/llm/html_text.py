"""The visible text of web pages, laid out as a reader sees it.

A small tree builder adds the tags that HTML lets authors leave out, rules on
visibility drop what a browser does not show, and a renderer writes the rest:
blocks on lines of their own, list items with marks and indents, and table
cells in aligned columns.  Every visible word is kept, and the text of a very
long page grows with the page: columns, indents and nested tables are laid out
up to fixed sizes, and what goes beyond them follows plainly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clipframe.llm.frames import map_texts

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
# Elements that a browser does not show.
HIDDEN = {"head", "script", "style", "title", "template", "noscript", "noembed", "noframes", "iframe", "object", "audio",
          "video", "canvas", "svg", "datalist", "param", "rp"}
# Elements on lines of their own, and those with an empty line around them.
BLOCK = {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
         "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "nav", "option", "search", "section", "summary",
         "caption", "tr", "tbody", "thead", "tfoot"}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "menu", "ol", "p", "pre", "table", "ul"}
# What an opening tag closes, and the elements it does not look beyond.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}, {"table"})),
    "body": ({"head"}, set()),
}
P_ENDS = (BLOCK | SPACED) - {"html", "body", "tr", "tbody", "thead", "tfoot", "option", "caption"}

# A quote opens a string only directly after the equals sign; elsewhere it is a character like others.
_NAME, _VALUE = r"[^\s/>][^\s/>=]*+", r"""\s*+=\s*+(%s"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
_TAG = re.compile(rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_NAME}(?:{_VALUE % '?:'})?+)*+)>?)", re.S)
_ATTRIBUTE = re.compile(f"({_NAME})(?:{_VALUE % ''})?+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

COLUMN = 80  # characters after which a table cell goes on in a new line, unless it is its row's last
LINE = 240  # the furthest that a cell is moved to the right to stand in its column
INDENT = 10  # levels of lists, and of tables in tables, that are laid out
SPANS = 200  # columns in which cells that reach into later rows keep their place


def attributes(raw: str) -> dict[str, str]:
    return {k.lower(): unescape(v.strip("\"'")) for k, v in reversed(_ATTRIBUTE.findall(raw))} if raw and not raw.isspace() else {}


def tree_events(html: str) -> Iterator[tuple[str, str, dict]]:
    """Walk the page's tree: ("open", tag, attributes), ("text", text, {}) and
    ("close", tag, {}), each opened element closed in its turn."""
    stack: list[str] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements in the stack

    def push(tag: str) -> None:
        places[tag].append(len(stack))
        stack.append(tag)

    def close(down_to: int) -> Iterator[tuple[str, str, dict]]:
        while len(stack) > down_to:
            places[stack[-1]].pop()
            yield "close", stack.pop(), {}

    def last(tags: set[str], within: set[str]) -> int | None:
        at, end = (max((places[t][-1] for t in of if places.get(t)), default=-1) for of in (tags, within))
        return at if at > end else None

    at = 0
    while at < len(html):
        m = _TAG.search(html, at)
        text = html[at:m.start() if m else len(html)]
        if text:
            if stack and stack[-1] == "head" and not text.isspace():
                yield from close(len(stack) - 1)
            yield "text", unescape(text), {}
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            i = last({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else set())
            if i is not None:
                yield from close(i)
            elif tag == "p":  # a lone end tag is an empty paragraph
                yield "open", "p", {}
                yield "close", "p", {}
            continue
        if tag in P_ENDS and (i := last({"p"}, {"table", "td", "th", "button", "object"})) is not None:
            yield from close(i)
        if tag in CLOSES:
            tags, within = CLOSES[tag]
            while (i := last(tags, within)) is not None:
                yield from close(i)
        for parent, child in (("table", "tbody"), ("tbody", "tr")):  # implied rows
            if stack and stack[-1] == parent and tag in {"tr", "td", "th"} and (child == "tbody" or tag != "tr"):
                push(child)
                yield "open", child, {}
        found = attributes(m[3])
        yield "open", tag, found
        if tag in VOID:
            yield "close", tag, {}
            continue
        push(tag)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            yield "text", unescape(html[at:end.start() if end else len(html)]) if tag in ("title", "textarea") else "", {}
            at = end.end() if end else len(html)
            yield from close(len(stack) - 1)
    yield from close(0)


class Page:
    """Text written so far, with white space as a browser collapses it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.mark = ""

    def flow(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        self.write((" " if (self.space or text[0].isspace()) and not self.breaks and self.parts and not self.mark else "") + " ".join(words))
        self.space = text[-1].isspace()

    def write(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        self.parts += [self.mark, text]
        self.breaks, self.space, self.mark = 0, False, ""

    def block(self, breaks: int) -> None:
        if self.parts and not self.breaks:  # a line break that ends a block shows no further line
            self.parts[-1] = self.parts[-1].removesuffix("\n")
        if self.parts and not self.mark:
            self.breaks = max(self.breaks, breaks)
        self.space = False

    def text(self) -> str:
        return "".join(self.parts)


def wrapped(line: str, width: int = COLUMN) -> Iterator[str]:
    """``line`` cut at spaces into parts of up to ``width`` characters; longer
    words stay whole."""
    at = 0
    while len(line) - at > width:
        cut = line.rfind(" ", at, at + width + 1)
        if cut < 0 and (cut := line.find(" ", at + width)) < 0:
            break
        if part := line[at:cut].rstrip():
            yield part
        at = cut + 1
    yield line[at:]


class Table:
    """The cells of a table, each with the column it starts in."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, str]]] = []
        self.free: list[int] = []  # by column, the first row below the cells that reach down there
        self.start = self.next = 0

    def open_row(self) -> None:
        self.rows.append([])
        self.next = 0

    def open_cell(self, found: dict) -> None:
        self.rows or self.open_row()
        row = len(self.rows) - 1
        while self.next < len(self.free) and self.free[self.next] > row:
            self.next += 1
        span = lambda name: int(x) if re.fullmatch("[0-9]{1,5}", x := found.get(name, "1")) else 1
        self.start = self.next
        self.next += min(max(span("colspan"), 1), 100)
        if (down := span("rowspan") or 1 << 16) > 1:  # 0 stands for all rows that follow
            end = min(self.next, SPANS)
            self.free += [0] * (end - len(self.free))
            self.free[self.start:end] = [row + down] * max(0, end - self.start)

    def close_cell(self, text: str) -> None:
        if text:
            self.rows[-1].append((self.start, text))

    def text(self) -> str:
        """Rows of cells in columns as wide as their widest line."""
        rows = [[(at, [part for line in text.split("\n") for part in wrapped(line)] if i < len(row) - 1 else text.split("\n"))
                 for i, (at, text) in enumerate(row)] for row in self.rows if row]
        widths: dict[int, int] = {}
        for row in rows:
            for at, cell in row:
                widths[at] = max(widths.get(at, 0), min(max(map(len, cell)), COLUMN))
        left, end, before = {}, 0, 0
        for at in sorted(widths):
            end += 2 * (at - before)
            left[at] = min(end, LINE)
            end, before = end + widths[at], at
        out = []
        for row in rows:
            lines = [[] for _ in range(max(len(cell) for _, cell in row))]
            sizes = [0] * len(lines)
            for at, cell in row:
                for i, part in enumerate(cell):
                    if part:
                        gap = max(left[at] - sizes[i], 2 if lines[i] else 0)
                        lines[i] += [" " * gap, part]
                        sizes[i] += gap + len(part)
            out += ["".join(line).rstrip() for line in lines]
        return "\n".join(out)


def visible_text(html: str) -> str:
    """All text that a page shows without scripts, laid out in plain text."""
    pages, tables, lists = [Page()], [], []
    deeper = 0  # open tables beyond those that are laid out
    hidden: list[str] = []  # open elements from the first hidden one on
    unseen: list[tuple[int, bool]] = []  # depth of elements that set their visibility, and whether they are invisible
    kept = 0  # depth of preformatted elements
    fresh = False  # directly after the opening tag of one
    closed: list[int] = []  # open but closed <details>, by depth
    depth = 0
    for event, name, found in tree_events(html):
        first, fresh = fresh, event == "open" and name == "pre"
        if event == "open":
            depth += 1
            inside_closed = bool(closed) and depth == closed[-1] + 1 and name != "summary"
            if (hidden or name in HIDDEN or inside_closed or "hidden" in found or name == "dialog" and "open" not in found
                    or name == "input" or _NOT_SHOWN.search(found.get("style", ""))):
                hidden.append(name)
                continue
            if states := _VISIBILITY.findall(found.get("style", "")):
                unseen.append((depth, states[-1].lower() != "visible"))
            if name == "details" and "open" not in found:
                closed.append(depth)
            if name == "br":
                if not (unseen and unseen[-1][1]):
                    pages[-1].breaks += bool(pages[-1].parts)
                    pages[-1].space = False
            elif name == "table":
                pages[-1].block(2)
                if len(tables) < INDENT and not deeper:
                    tables.append(Table())
                else:
                    deeper += 1
            elif name == "tr" and tables and not deeper:
                tables[-1].open_row()
            elif name in ("td", "th") and deeper:
                pages[-1].flow(" ")
            elif name in ("td", "th") and tables:
                pages.append(Page())
                tables[-1].open_cell(found)
            elif name in BLOCK or name in SPACED:
                pages[-1].block(2 if name in SPACED and not (name in ("ul", "ol", "menu") and lists) else 1)
                if name in ("tbody", "thead", "tfoot") and tables and not deeper:
                    tables[-1].free.clear()  # cells reach down within their own part of the table
            if name in ("ul", "ol", "menu"):
                start = found.get("start", "1")
                lists.append(int(start) if name == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1 if name == "ol" else None)
            elif name == "li":
                number = lists[-1] if lists else None
                pages[-1].mark = "  " * min(max(0, len(lists) - 1), INDENT) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1] += 1
            kept += name == "pre"
        elif event == "text":
            if hidden or unseen and unseen[-1][1] or closed and depth == closed[-1]:
                continue
            if kept and (len(tables) < len(pages) or not name.isspace()):  # white space between cells is not shown
                text = name.replace("\r\n", "\n")
                if text := text.removeprefix("\n") if first else text:
                    pages[-1].write(text)
            else:
                pages[-1].flow(name)
        else:
            depth -= 1
            if hidden:
                hidden.pop()
                continue
            if closed and depth < closed[-1]:
                closed.pop()
            if unseen and depth < unseen[-1][0]:
                unseen.pop()
            if name in ("td", "th") and tables and not deeper:
                tables[-1].close_cell(pages.pop().text())
            elif name == "table" and deeper:
                deeper -= 1
                pages[-1].block(2)
            elif name == "table" and tables:
                if grid := tables.pop().text():
                    pages[-1].write(grid)
                pages[-1].block(2)
            elif name in BLOCK or name in SPACED:
                if name == "li":
                    pages[-1].mark = ""
                pages[-1].block(2 if name in SPACED and not (name in ("ul", "ol", "menu") and len(lists) > 1) else 1)
            if name in ("ul", "ol", "menu") and lists:
                lists.pop()
            kept -= name == "pre"
    return pages[0].text()


def extract_text(pages: DataFrame, keep: list[str], html: str = "html", name: str = "text") -> DataFrame:
    """Columns ``keep`` of ``pages`` and the visible text of each page; a null
    page has a null text, an empty one an empty text."""
    return map_texts(pages, html, keep, [T.StructField(name, T.StringType())], lambda: lambda column: [
        pa.array([None if h is None else visible_text(h) for h in column.to_pylist()], pa.string())])
