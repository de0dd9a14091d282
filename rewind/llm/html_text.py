"""Visible text of web pages, laid out as a browser would space it."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("audio canvas datalist defs desc head iframe metadata noscript object script style symbol template title video".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements with an empty line around them, and those that only start a new line.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt figcaption footer form header html legend li main nav section summary tr".split())
#: A start tag ends the open elements on the right, up to the nearest of the elements that hold them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{t: ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
#: Cells wider than this are not padded, so one long cell doesn't widen every row.
WIDEST_PADDED = 80
#: Columns that a cell may span, as in browsers.
WIDEST_SPAN = 1000
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_GAP = re.compile(r"[ \t\n\r\f]+")


class Flow:
    """Text that is laid out so far, with spacing still owed before the next text."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.marker = 0, False, ""

    def new_line(self, lines: int = 1):
        self.breaks = max(self.breaks, lines)

    def _gap(self):
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        if self.marker:
            self.parts.append(self.marker)
        self.breaks, self.space, self.marker = 0, False, ""

    def text(self, data: str):
        words = _GAP.sub(" ", data)
        if words.startswith(" "):
            self.space = True
        if words.strip(" "):
            self._gap()
            self.parts.append(words.strip(" "))
            self.space = words.endswith(" ")

    def exact(self, data: str):
        if data:
            self._gap()
            self.parts.append(data)

    def done(self) -> str:
        return "".join(self.parts)


class Page(HTMLParser):
    """Keeps the stack of open elements and lays their text out as it arrives.

    Where each kind of element stands in the stack is noted too, so that the work for a tag
    does not grow with the number of open elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # with whether the element is hidden
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in the stack, by tag
        self.hidden, self.exact = 0, 0
        self.after_pre = False  # nothing followed the last <pre> yet
        self.flows = [Flow()]
        self.tables: list[list[list[str]]] = []
        self.cells: list[int] = []  # columns that each open cell spans
        self.lists: list[int | None] = []  # next number, or None for bullets
        self.choices: list[tuple[bool, list[tuple[bool, str]]]] = []  # whether all options show, and the options
        self.chosen: list[bool] = []  # for each open option

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.after_pre = False
        if tag not in IN_HEAD and self.places["head"]:
            self._close("head")
        if tag in BLOCKS:
            self._close("p", {"table", "td", "th", "button", "object"})
        ended, holders = ENDS.get(tag, ((), ()))
        for t in ended:
            self._close(t, holders)
        if tag in ("td", "th"):
            if not self.tables:
                tag = "div"
            elif self._last("tr") <= self._last("table"):
                self.handle_starttag("tr", [])
        if tag == "option" and not self.choices:
            tag = "span"
        values = dict(attrs)
        if tag in VOID:
            if not self.hidden:
                if tag == "br":
                    self.flows[-1].breaks += 1
                elif tag in BLOCKS:
                    self.flows[-1].new_line(2)
            return
        hides = tag in HIDDEN or "hidden" in values or bool(_INVISIBLE.search(values.get("style") or ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            span = values.get("colspan") or ""
            self.cells.append(min(int(span[:9]), WIDEST_SPAN) if span.isascii() and span.isdigit() and int(span[:9]) else 1)
            self.flows.append(Flow())
        elif tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "pre":
            self.exact += 1
            self.after_pre = True
        elif tag == "select":
            self.choices.append(("multiple" in values, []))
        elif tag == "option":
            self.chosen.append("selected" in values)
            self.flows.append(Flow())
        elif tag == "text":
            self.flows[-1].space = True
        if self.hidden:
            return
        if tag in BLOCKS:
            nested = tag in ("ul", "ol") and len(self.lists) > 1
            self.flows[-1].new_line(2 if tag in SPACED and not nested else 1)
        if tag == "li":
            number = self.lists[-1] if self.lists else None
            self.flows[-1].marker = "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] = number + 1

    def _last(self, tag: str) -> int:
        """Place of the innermost open ``tag``, or -1."""
        places = self.places[tag]
        return places[-1] if places else -1

    def _close(self, tag: str, holders=frozenset()):
        """Close the innermost open ``tag`` with all inside it, unless a holder lies between."""
        at = self._last(tag)
        if at >= 0 and all(self._last(t) <= at for t in holders):
            while len(self.open) > at:
                self._pop()

    def _pop(self):
        tag, hides = self.open.pop()
        self.places[tag].pop()
        if tag in ("td", "th"):
            text, span = self.flows.pop().done(), self.cells.pop()
            if not self.hidden:
                self.tables[-1][-1] += [text] + [""] * (span - 1)
        elif tag == "table":
            rows = self.tables.pop()
            if not self.hidden:
                self.flows[-1].new_line(2)
                self.flows[-1].exact(aligned(rows))
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "pre":
            self.exact -= 1
        elif tag == "option":
            self.choices[-1][1].append((self.chosen.pop(), self.flows.pop().done()))
        elif tag == "select":
            every, options = self.choices.pop()
            shown = options if every else [o for o in options if o[0]][-1:] or options[:1]
            if not self.hidden:
                self.flows[-1].text(" " + " ".join(text for _, text in shown) + " ")
        elif tag == "text":
            self.flows[-1].space = True
        if not self.hidden and tag in BLOCKS:
            nested = tag in ("ul", "ol") and self.lists
            self.flows[-1].new_line(2 if tag in SPACED and not nested else 1)
        self.hidden -= hides

    def handle_endtag(self, tag: str):
        self.after_pre = False
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            self._close(tag, set() if tag in ("table", "body", "html") else {"table"} if tag in ("td", "th", "tr", "thead", "tbody", "tfoot") else {"td", "th"})

    def handle_data(self, data: str):
        if self.after_pre:
            data = re.sub(r"\A\r?\n", "", data)
            self.after_pre = False
        if not self.hidden:
            (self.flows[-1].exact if self.exact else self.flows[-1].text)(data)

    def finish(self) -> str:
        self.close()
        while self.open:
            self._pop()
        return self.flows[-1].done().strip("\n")


def aligned(rows: list[list[str]]) -> str:
    """Rows of cells as lines, with the cells of a column below each other."""
    cells = [[c.split("\n") for c in row] for row in rows if any(row)]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for k, lines in enumerate(row):
            widths[k] = max(widths[k], *(len(x) for x in lines if len(x) <= WIDEST_PADDED), 0)
    out = []
    for row in cells:
        for n in range(max(map(len, row))):
            out.append("  ".join((lines[n] if n < len(lines) else "").ljust(w) for lines, w in zip(row, widths, strict=False)).rstrip())
    return "\n".join(out)


def visible_text(html: str | None) -> str | None:
    """All visible text of a page: blocks on their own lines, lists marked, tables aligned."""
    if html is None:
        return None
    page = Page()
    page.feed(html)
    return page.finish()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible text of every page: rows (page_id, text).

    Missing end tags are implied as browsers do; scripts, styles and elements that are
    hidden by an attribute or inline style are left out. Of a drop-down list the chosen option
    is shown, of a drawing its labels. A null page has a null text, an
    empty one an empty text. All rows stay, repeated ones too; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([visible_text(x.as_py()) for x in batch.column(1)], pa.string())], ["page_id", "text"])

    return pages.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, text string")
