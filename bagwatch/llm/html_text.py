"""The text that a reader of a web page sees, laid out as lines.

A page's tags are read once, in order, into open elements; tags that authors
leave out are implied as browsers imply them (a new paragraph closes the one
before, a row closes its last cell).  Hidden elements, scripts, styles and the
page head give no text.  Blocks stand on lines of their own, paragraphs and
headings with an empty line between them, list items get a bullet or number and
an indent, and the cells of a table are padded to common column widths.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign; one that is never closed is part of an unquoted value.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:\s++|/(?!>)|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?)*+)(/?)>""",
    re.S | re.A,
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""", re.A)
READ = re.compile("hidden|style|start", re.I)  # names of the attributes that matter here
HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
START = re.compile(r"\s*(-?\d{1,9})")
SPACE = re.compile(r"[ \t\n\f\r]+")

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}  # hold text, not tags
UNSEEN = {"script", "style", "head", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "svg", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "blockquote", "pre", "table", "figure"}  # an empty line around
BLOCK = APART | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tr",
}
#: a start tag closes these open elements, up to the nearest of the elements that bound it
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"tbody", "tr", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tr", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
NOT_IN_HEAD = BLOCK - {"html", "body"}


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; where a name is repeated, the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class Lines:
    """Lines of one flow of text: the page's, or a table cell's."""

    def __init__(self):
        self.done: list[str] = []
        self.line: list[str] = []
        self.space = self.gap = False
        self.indent, self.mark = 0, ""

    def text(self, text: str, keep: bool) -> None:
        if keep:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.end_line(True)
                self.line.append(line)
            return
        words = SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            if self.space and self.line:
                self.line.append(" ")
            self.space = words[-1] == " "
            self.line.append(words[:-1] if self.space else words)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.line)
        if line or always:
            if self.gap and self.done:
                self.done.append("")
            self.gap = False
            lead = " " * (self.indent - len(self.mark)) + self.mark
            self.mark = ""
            self.done.append((lead + line).rstrip())
        self.line, self.space = [], False


class Element:
    __slots__ = ("name", "unseen", "keep", "number", "rows", "outer")

    def __init__(self, name: str, unseen: bool, keep: bool):
        self.name, self.unseen, self.keep = name, unseen, keep
        self.number = self.rows = self.outer = None


class Page:
    def __init__(self):
        self.lines, self.open, self.count = Lines(), [], {}

    def start(self, name: str, attributes: str) -> None:
        if name in NOT_IN_HEAD and self.count.get("head"):
            self.close_within({"head"}, {"html"})
        if name in BLOCK and self.count.get("p"):
            self.close_within({"p"}, {"table", "td", "th", "button"})
        if name in IMPLIED:
            self.close_within(*IMPLIED[name])
        last = self.open[-1] if self.open else None
        values = attribute_values(attributes) if READ.search(attributes) else {}
        hidden = "hidden" in values or bool(HIDING.search(values.get("style", "")))
        unseen = bool(last and last.unseen) or name in UNSEEN or hidden
        if name in VOID:
            if not unseen and name in ("br", "hr"):
                self.lines.end_line(always=name == "br")
            return
        element = Element(name, unseen, name in ("pre", "textarea") or bool(last and last.keep))
        self.open.append(element)
        self.count[name] = self.count.get(name, 0) + 1
        if unseen:
            return
        if name in ("td", "th"):
            table = self.nearest("table")
            if table:
                if not table.rows:
                    table.rows = [[]]
                element.outer, self.lines = self.lines, Lines()
                return
        if name in BLOCK:
            self.lines.end_line()
            self.lines.gap |= name in APART and not (name in ("ul", "ol") and self.nearest("li"))
        if name == "table":
            element.rows = []
        elif name == "tr" and (table := self.nearest("table")) and table.rows is not None:
            table.rows.append([])
        elif name in ("ul", "menu", "ol", "blockquote", "dd"):
            self.lines.indent += 4 if name == "ol" else 2
            if name == "ol":
                element.number = int(found[1]) if (found := START.match(values.get("start", ""))) else 1
        elif name == "li":
            around = next((e for e in reversed(self.open) if e.name in ("ul", "ol", "menu")), None)
            if around and around.number is not None:
                self.lines.mark = f"{around.number}. "
                around.number += 1
            else:
                self.lines.mark = "- "

    def nearest(self, name: str) -> Element | None:
        return next((e for e in reversed(self.open) if e.name == name), None) if self.count.get(name) else None

    def close_within(self, names: set[str], bounds: set[str]) -> None:
        """Close the outermost open element of ``names`` that is inside the nearest of ``bounds``."""
        if not any(self.count.get(n) for n in names):
            return
        at = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].name in bounds:
                break
            if self.open[i].name in names:
                at = i
        while at is not None and len(self.open) > at:
            self.close()

    def end(self, name: str) -> None:
        if not self.count.get(name):
            if name == "p":
                self.lines.end_line()
            return
        if name not in ("table", "td", "th", "tr") and self.count.get("td", 0) + self.count.get("th", 0):
            for element in reversed(self.open):  # a stray end tag in a cell does not close what is around the table
                if element.name == name:
                    break
                if element.name in ("td", "th"):
                    return
        while self.open[-1].name != name:
            self.close()
        self.close()

    def close(self) -> None:
        element = self.open.pop()
        name = element.name
        self.count[name] -= 1
        if element.unseen:
            return
        if element.outer is not None:
            self.lines.end_line()
            cell, self.lines = self.lines.done, element.outer
            self.nearest("table").rows[-1].append(cell)
            return
        if name in BLOCK:
            self.lines.end_line()
            self.lines.gap |= name in APART and not (name in ("ul", "ol") and self.nearest("li"))
        if name in ("ul", "menu", "ol", "blockquote", "dd"):
            self.lines.indent -= 4 if name == "ol" else 2
        elif name == "li":
            self.lines.mark = ""
        elif name == "table" and element.rows:
            self.lines.gap = True
            for line in table_lines(element.rows):
                self.lines.line = [line]
                self.lines.end_line()
            self.lines.gap = True


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Lines of a table whose cells are lists of lines; columns are two blanks apart."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            width = max(map(len, cell), default=0)
            if i == len(widths):
                widths.append(width)
            widths[i] = max(widths[i], width)
    out = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            cells = [cell[n] if n < len(cell) else "" for cell in row]
            out.append("  ".join(c.ljust(w) for c, w in zip(cells, widths)).rstrip())
    return out


def render(source: str | None) -> str:
    """Visible text of one page; empty for a null or empty page."""
    source, page, at = source or "", Page(), 0
    closing: dict[str, re.Pattern] = {}
    while True:
        tag = TOKEN.search(source, at)
        text = source[at : tag.start() if tag else len(source)]
        if text and not (page.open and page.open[-1].unseen):
            last = page.open[-1] if page.open else None
            page.lines.text(html.unescape(text) if "&" in text else text, bool(last and last.keep))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if tag[4] and name not in VOID and page.count.get("svg"):  # only in drawings does a slash close an element
            page.close()
            continue
        if name in RAW:
            stop = closing.setdefault(name, re.compile(f"</{name}(?=[\\s/>])", re.I)).search(source, at)
            inner = source[at : stop.start() if stop else len(source)]
            if not page.open[-1].unseen:
                page.lines.text(html.unescape(inner), True)
            at = stop.start() if stop else len(source)
    while page.open:
        page.close()
    page.lines.end_line()
    return "\n".join(page.lines.done).strip("\n")


def render_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages(page_id, url, html)``; a null page gives an empty text."""

    def run(batches):
        for batch in batches:
            texts = pa.array([render(source.as_py()) for source in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
