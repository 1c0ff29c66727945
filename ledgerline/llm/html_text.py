"""Visible text of web pages, laid out as a reader would see it.

A tree builder supplies the end tags that HTML lets authors leave out.  The renderer leaves out what a browser
does not show, separates blocks by line breaks or blank lines, marks and indents list items, keeps preformatted
text, and pads table cells so that columns line up.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Nothing here is tried twice: like a browser, a tag without its end takes the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Never shown, whatever they hold.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist noembed noframes annotation annotation-xml".split())
#: Never shown inside of a drawing.
UNSEEN_IN_SVG = frozenset("defs desc metadata symbol".split())
#: What may stand in a head; any other tag ends an open one.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Blocks with a blank line around them, and blocks that only begin on a line of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
LINED = frozenset(
    "html body div section article aside header footer nav main form fieldset address li dt dd tr caption legend figcaption details summary hr center option".split()
)
#: An opening tag ends these open elements, unless one of the borders lies between.
_CELLS, _TABLE = ("td", "th"), ("table",)
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",)),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (("tr", *_CELLS), _TABLE),
    **{t: (("thead", "tbody", "tfoot", "tr", "caption", *_CELLS), _TABLE) for t in ("thead", "tbody", "tfoot")},
}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    shown: str = ""  # text of a table, once it is laid out


class _OpenElements:
    """The path from the page to the place that is being read, with the places of each tag on it."""

    def __init__(self, root: Element) -> None:
        self.path = [root]
        self._places: dict[str, list[int]] = defaultdict(list)

    def last(self, *tags: str) -> int:
        """Place of the innermost open element with one of the tags; 0 if none is open."""
        return max((self._places[t][-1] for t in tags if self._places[t]), default=0)

    def push(self, element: Element) -> None:
        self._places[element.tag].append(len(self.path))
        self.path.append(element)

    def cut(self, place: int) -> None:
        while len(self.path) > place:
            self._places[self.path.pop().tag].pop()

    def end(self, tags: tuple[str, ...], borders: tuple[str, ...]) -> None:
        """Close the innermost element of one tag, or all elements of several tags, up to the innermost border."""
        while (place := self.last(*tags)) > self.last(*borders):
            self.cut(place)
            if len(tags) == 1:
                return

    def add(self, child: Element | str) -> None:
        self.path[-1].children.append(child)


def build_tree(source: str) -> Element:
    """The page as a tree; end tags that are missing are supplied and those without a start are ignored."""
    root = Element("")
    opened, at = _OpenElements(root), 0

    def add_text(value: str) -> None:
        if opened.path[-1].tag == "head" and value.strip(" \t\n\r\f"):
            opened.cut(len(opened.path) - 1)
        opened.add(html.unescape(value))

    while match := _TOKEN.search(source, at):
        if match.start() > at:
            add_text(source[at : match.start()])
        at = match.end()
        closing, tag, rest = match.groups()
        if not tag or match[0][-1] != ">":
            continue
        tag = tag.lower()
        if tag in UNSEEN_IN_SVG and opened.last("svg"):
            tag = f"svg {tag}"
        if closing:
            if tag == "br":
                opened.add(Element("br"))
            else:
                opened.end((tag,), () if tag in ("table", "body", "html") else _TABLE)
            continue
        if tag == "body":
            opened.end(("head",), ())
        elif opened.path[-1].tag == "head" and tag not in IN_HEAD:
            opened.cut(len(opened.path) - 1)
        if tag in ENDS:
            opened.end(*ENDS[tag])
        elif tag in SPACED or tag in LINED:
            opened.end(("p",), ("td", "th", "li", "button", "table", "div"))
        if tag in _CELLS and opened.last("tr") <= opened.last("table"):
            row = Element("tr")
            opened.add(row)
            opened.push(row)
        attributes = {k.lower(): html.unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(rest)} if rest and "=" in rest or "hidden" in rest else {}
        element = Element(tag, attributes)
        opened.add(element)
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            text = source[at : stop.start() if stop else len(source)]
            element.children.append(html.unescape(text) if tag in ("textarea", "title") else text)
            at = stop.end() if stop else len(source)
        elif tag not in VOID and not rest.endswith("/") or tag in ("p", "div", "span", "li", "td"):
            opened.push(element)
    if at < len(source):
        add_text(source[at:])
    return root


def is_visible(element: Element) -> bool:
    a = element.attributes
    return not (element.tag in UNSEEN or element.tag.startswith("svg ") or "hidden" in a or "style" in a and _UNSEEN_STYLE.search(a["style"]))


class _Page:
    """Text as it is written: pending spaces and line breaks count only once text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def text(self, value: str, keep: bool = False) -> None:
        if not keep:
            value = _SPACE.sub(" ", value)
            self.space |= value[:1] == " "
            after, value = value[-1:] == " ", value.strip(" ")
            if not value:
                return
        else:
            after = False
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        if self.breaks or not self.parts:
            self.parts.append(self.prefix)
            self.prefix = " " * len(self.prefix)
        self.parts.append(value)
        self.breaks, self.space = 0, after

    def line(self, count: int) -> None:
        self.breaks, self.space = max(self.breaks, count), False


def _table(element: Element) -> str:
    """The rows of a table whose inner tables are laid out."""
    rows: list[list[str]] = []
    captions: list[str] = []

    stack: list[tuple[Element | str, list[str] | None]] = [(c, None) for c in reversed(element.children)]
    while stack:
        node, row = stack.pop()
        if isinstance(node, str):
            # Text outside of the cells is shown above the table.
            captions.extend([_SPACE.sub(" ", node).strip()] if node.strip() else [])
        elif not is_visible(node):
            continue
        elif node.tag in _CELLS and row is not None:
            row.append(_SPACE.sub(" ", _write(node)))
        elif node.tag == "caption":
            captions.append(_write(node))
        else:
            if node.tag == "tr":
                row = []
                rows.append(row)
            stack.extend((c, row) for c in reversed(node.children))

    widths = [max(len(r[k]) for r in rows if k < len(r)) for k in range(max(map(len, rows), default=0))]
    lines = ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]
    return "\n".join([*captions, *(line for line in lines if line)])


def render(root: Element) -> str:
    """Visible text below ``root``.  Inner tables are laid out before the ones around them, so nesting may be deep."""
    tables, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.tag == "table":
            tables.append(element)
        waiting.extend(c for c in element.children if isinstance(c, Element))
    for table in reversed(tables):
        table.shown = _table(table)
    return _write(root)


def _write(root: Element) -> str:
    """Visible text below an element whose tables are laid out."""
    page = _Page()
    stack: list[tuple[str, object]] = [("node", c) for c in reversed(root.children)]
    lists: list[int | None] = []
    kept = 0
    while stack:
        kind, item = stack.pop()
        if kind == "node" and isinstance(item, str):
            if kept:
                for k, row in enumerate(item.split("\n")):
                    if k:
                        page.parts.append("\n")
                    if row:
                        page.text(row, keep=True)
            else:
                page.text(item)
        elif kind == "node":
            element: Element = item
            tag = element.tag
            if not is_visible(element):
                continue
            if tag == "br":
                page.breaks, page.space = min(page.breaks + 1, 2), False
                continue
            lines = 2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1 if tag in SPACED or tag in LINED or tag == "text" else 0
            if lines:
                page.line(lines)
            if tag == "table":
                for k, row in enumerate(element.shown.split("\n")):
                    page.line(min(k, 1))
                    if row:
                        page.text(row, keep=True)
                page.line(2)
                continue
            if tag in ("ul", "ol"):
                lists.append(0 if tag == "ol" else None)
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                mark = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
                page.prefix = "  " * max(len(lists) - 1, 0) + mark
            elif tag in _CELLS:
                page.space = True
            kept += tag == "pre"
            stack.append(("end", (tag, lines)))
            stack.extend(("node", c) for c in reversed(element.children))
        else:
            tag, lines = item
            kept -= tag == "pre"
            if tag in ("ul", "ol") and lists:
                lists.pop()
            if tag == "li":
                page.prefix = ""
            if lines:
                page.line(lines)
    return "".join(page.parts).strip()


def page_text(source: str | None) -> str:
    """Visible text of one page; a null page is empty."""
    return render(build_tree(source)) if source else ""


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Every page with its visible text in place of its source.  A column named like ``text`` is replaced."""
    rows = pages.drop(text) if text != source else pages
    at = rows.columns.index(source)
    kept = [k for k, c in enumerate(rows.columns) if c != source]

    def extracted(batches):
        for batch in batches:
            out = [page_text(s) for s in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(out, pa.string())], [*(batch.schema.names[k] for k in kept), text])

    return rows.mapInArrow(extracted, StructType([*(rows.schema.fields[k] for k in kept), StructField(text, StringType())]))
