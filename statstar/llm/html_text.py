"""Visible text of web pages, laid out as a browser would show it.

A small tree builder opens and closes elements, including those whose tags may be left out.
Blocks become lines and paragraphs, list items get their marks and indents, and the cells of a
table are aligned in columns.  Scripts, styles and hidden elements are left out; everything
else that is visible stays.
"""

import re
from bisect import bisect_left
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.storage import small_batches

#: A comment, a declaration or the start of a tag.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
#: The start of a quoted value, or the end of the tag.
_TAG_PART = re.compile(r"""=\s*+(["'])|>""")
_ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]*+))?""")
#: Only tags with one of these words have their attributes read.
_READ = re.compile("hidden|style|start|span", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
#: Unlike a hidden element, one that is only invisible can hold visible ones.
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"""["']?\s*(\d{1,9})""")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text for the parser, none of it shown.
RAW = set("script style title iframe noembed noframes xmp".split())
HIDDEN = set("head template noscript datalist object audio video canvas".split())
#: Formulas and drawings.  Their tags may close themselves, and some of their parts are not shown.
FOREIGN = {"math", "svg"}
FOREIGN_HIDDEN = set("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol title".split())
#: Parts that stand apart on the page, without blanks in the markup.
FOREIGN_WORDS = set("mi mn mo ms mtext text".split())
_PLACED = re.compile(r"\s(?:x|y|dy)\s*=", re.I)
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
LINES = set("""address article aside body center dd details dialog div dt fieldset figcaption footer form header html
               legend li main menu nav option section summary caption tr""".split())
LISTS = {"ul", "ol"}
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
#: Ignored outside a table, as browsers do.
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}
#: What an opening tag closes before it, and where the search for it stops.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": (CELLS, {"table"}), "th": (CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}), "body": ({"head"}, set()),
    **{group: (ROW_GROUPS | {"tr", "caption"}, {"table"}) for group in ROW_GROUPS},
}
#: Cells up to this width set the width of their column.  After a wider one, the row goes on in the next line.
COLUMN_WIDTH = 60
#: Columns that would begin further right follow each other without alignment, so that padding stays in proportion.
LINE_WIDTH = 1000
#: Most columns and rows that browsers let a cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def _tag_end(html: str, at: int, endless: set) -> int:
    """End of the tag whose name ends at ``at``; a ``>`` in a quoted value does not end it.

    ``endless`` collects the quotes that do not close in the rest of the page.  They count as
    ordinary characters, so no part of the page is searched for them again.
    """
    start = at
    while part := _TAG_PART.search(html, at):
        at = part.end()
        if not part[1]:
            return at
        if part[1] not in endless:
            closing = html.find(part[1], at)
            if closing < 0:
                endless.add(part[1])
            else:
                at = closing + 1
    endless.update("\"'")  # every further > is inside quotes: the page breaks off in this tag
    return html.index(">", start) + 1


def _attributes(text: str) -> dict[str, str]:
    """Values by name, quotes included; the first of a name counts."""
    found = {}
    for name, value in _ATTRIBUTE.findall(text) if _READ.search(text) else ():
        found.setdefault(name.lower(), value)
    return found


def _number(value: str | None) -> int:
    """The number that an attribute begins with, else 1."""
    found = _NUMBER.match(value or "")
    return int(found[1]) if found else 1


class _Box:
    """Content that is laid out on its own: the page, a list item, a table or one of its cells.

    Items are text, numbers (the least count of line breaks there) or finished blocks.
    """

    def __init__(self, mark: str = ""):
        self.items, self.mark, self.rows, self.number, self.span = [], mark, [], None, (1, 1)


class _Finished(str):
    """Text whose blanks and lines are final."""


def _flow(items: list) -> str:
    """Lines of a box: blanks collapse, and neighbouring gaps merge into the largest."""
    out, line, gap = [], [], 0

    def put(text):
        if text:
            if out:
                out.append("\n" * max(gap, 1))
            out.append(text)

    for item in [*items, 1]:
        if isinstance(item, _Finished) or isinstance(item, int):
            text = " ".join("".join(line).split())
            if text:
                put(text)
                gap = 0
            line = []
            if isinstance(item, int):
                gap = max(gap, item)
            elif item:
                put(item)
                gap = 0
        else:
            line.append(item)
    return "".join(out)


def _placed(rows: list) -> list[list[tuple[int, int, str]]]:
    """Rows of (first column, column after the last, text), with room left for cells that reach down from above.

    None between rows ends all such cells, as a group of rows does.
    """
    placed, above = [], []  # above: (first column, column after the last, rows still to come), from left to right
    for row in rows:
        if row is None:
            above = []
            continue
        cells, column, waiting, spans = [], 0, iter(above), []
        taken = next(waiting, None)
        for text, columns, down in row:
            while taken and taken[0] <= column:
                column = max(column, taken[1])
                spans.append(taken)
                taken = next(waiting, None)
            cells.append((column, column + columns, text))
            if down != 1:
                spans.append((column, column + columns, down or MOST_ROWS))
            column += columns
        spans += [taken] * bool(taken) + list(waiting)
        above = []
        for first, end, down in spans:
            if down > 1:
                if above and above[-1][1] == first and above[-1][2] == down - 1:
                    above[-1] = (above[-1][0], end, down - 1)
                else:
                    above.append((first, end, down - 1))
        placed.append(cells)
    return placed


def _table(rows: list) -> str:
    """Rows of (text, columns, rows spanned) with each cell at the start of its column; a cell may have several lines."""
    placed = _placed(rows)
    starts = sorted({first for row in placed for first, _, _ in row})
    index = {column: i for i, column in enumerate(starts)}
    needs = [Counter() for _ in starts]  # by column: the width needed since each earlier one
    for row in placed:
        for first, end, text in row[:-1]:
            width = max(map(len, text.split("\n")))
            following = bisect_left(starts, end)
            if following < len(starts):
                needs[following][index[first]] = max(needs[following][index[first]], width + 2 if width <= COLUMN_WIDTH else 2)
    at = []
    for need in needs:
        at.append(max([at[-1] if at else 0, *(at[i] + width for i, width in need.items())]))
    out = []
    for row in placed:
        cells = [(at[index[first]], text.split("\n")) for first, _, text in row]
        for k in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for start, lines in cells:
                part = lines[k] if k < len(lines) else ""
                if not part:
                    continue
                if start > LINE_WIDTH:
                    line += "  " * bool(line) + part
                    continue
                if line and len(line) + 2 > start:
                    out.append(line.rstrip())
                    line = ""
                line = line.ljust(start) + part
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


class _Page:
    def __init__(self):
        self.open, self.counts, self.boxes, self.hidden, self.pre = [], Counter(), [_Box()], 0, 0
        self.invisible = False

    def text(self, text: str):
        if text and not self.hidden and not self.invisible:
            text = unescape(text)
            if self.pre:
                for i, line in enumerate(text.expandtabs().split("\n")):
                    self.boxes[-1].items += [1] * bool(i) + [_Finished(line.rstrip())]
            else:
                self.boxes[-1].items.append(text)

    def gap(self, tag: str):
        if not self.hidden and (tag in PARAGRAPHS or tag in LINES):
            nested = tag in LISTS and self.counts["li"]
            self.boxes[-1].items.append(2 if tag in PARAGRAPHS and not nested else 1)

    def close_implied(self, tag: str):
        if tag in PARAGRAPHS or tag in LINES:
            self.close_nearest({"p"}, CELLS | {"table"})
        if tag in IMPLIED:
            self.close_nearest(*IMPLIED[tag], every=tag in ROW_GROUPS)

    def close_nearest(self, closes: set, stops: set, every: bool = False):
        """Close the innermost open element of ``closes``, or every one, up to one of ``stops``."""
        if any(self.counts[t] for t in closes):
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if name in closes:
                    self.close_to(at)
                    if not every:
                        return
                if name in stops:
                    return

    def closes_itself(self, tag: str, attributes: str) -> bool:
        return attributes.endswith("/>") and (tag in FOREIGN or self.foreign())

    def foreign(self) -> bool:
        return any(self.counts[t] for t in FOREIGN)

    def start(self, tag: str, attributes: str):
        if tag in TABLE_PARTS and not self.counts["table"]:
            return
        self.close_implied(tag)
        if tag == "br":
            self.boxes[-1].items += [] if self.hidden else [1]
        self.gap(tag)
        if tag in VOID or self.closes_itself(tag, attributes):
            return
        foreign = self.foreign()
        if not self.hidden and (tag == "svg" or foreign and (tag in FOREIGN_WORDS or tag == "tspan" and _PLACED.search(attributes))):
            self.boxes[-1].items.append(" ")
        found = _attributes(attributes)
        hidden = tag in HIDDEN or foreign and tag in FOREIGN_HIDDEN or "hidden" in found or bool(_HIDDEN_STYLE.search(found.get("style", "")))
        visibility = _VISIBILITY.findall(found.get("style", ""))
        box = None
        if not (hidden or self.hidden):
            if tag == "li":
                lists = next((b for b in reversed(self.boxes) if b.number is not None), None)
                mark = "- "
                if lists and lists.number:
                    mark, lists.number = f"{lists.number}. ", lists.number + 1
                box = _Box(mark)
            elif tag in CELLS or tag in LISTS or tag == "table":
                box = _Box()
                if tag == "ol":
                    box.number = _number(found.get("start"))
                elif tag in CELLS:
                    box.span = (min(max(_number(found.get("colspan")), 1), MOST_COLUMNS), min(_number(found.get("rowspan")), MOST_ROWS))
                elif tag == "ul":
                    box.number = 0
            elif tag == "tr":
                self.table().rows.append([])
            elif tag in ROW_GROUPS:
                self.table().rows.append(None)
            if box:
                self.boxes.append(box)
        self.open.append((tag, hidden, box, self.invisible))
        if visibility:
            self.invisible = visibility[-1].lower() != "visible"
        self.counts[tag] += 1
        self.hidden += hidden
        self.pre += tag == "pre"

    def table(self) -> _Box:
        """The innermost table's box."""
        return next(b for t, _, b, _ in reversed(self.open) if t == "table" and b)

    def end(self, tag: str):
        if self.counts[tag]:
            stops = {"table"} if tag not in ("table", "body", "html") else set()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    return self.close_to(at)
                if self.open[at][0] in stops:
                    break
        self.gap(tag)

    def close_to(self, at: int):
        while len(self.open) > at:
            tag, hidden, box, self.invisible = self.open.pop()
            self.counts[tag] -= 1
            self.hidden -= hidden
            self.pre -= tag == "pre"
            if box:
                self.boxes.pop()
                self.finish(tag, box)
            if tag == "svg" and not self.hidden:
                self.boxes[-1].items.append(" ")
            self.gap(tag)

    def finish(self, tag: str, box: _Box):
        text = _flow(box.items)
        if tag in CELLS:
            table = self.table()
            if not table.rows or table.rows[-1] is None:
                table.rows.append([])
            table.rows[-1].append((text, *box.span))
            return
        if tag == "table":
            text = "\n".join(x for x in (text, _table(box.rows)) if x)  # captions and strays come first
        elif tag == "li" and text:
            text = box.mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(box.mark), text)
        self.boxes[-1].items.append(_Finished(text))


def visible_text(html: str | None) -> str:
    """The page's visible text; empty for a null or empty page."""
    page, at, html = _Page(), 0, html or ""
    last, endless = html.rfind(">"), set()
    while at <= last and (token := _TOKEN.search(html, at)):
        if token[2] and token.start() > last:
            break
        page.text(html[at:token.start()])
        at = token.end()
        if name := token[2]:
            tag, start, at = name.lower(), at, _tag_end(html, at, endless)
            if token[1]:
                page.end(tag)
            elif tag in RAW and not page.closes_itself(tag, html[start:at]):
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                page.start(tag, html[start:at])
    page.text(html[at:])
    page.close_to(0)
    return _flow(page.boxes[0].items)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, the visible text of each page.

    Every row stays, whatever its markup; a null page has an empty text.  An existing
    ``text_col`` is replaced.
    """
    small_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def render(html):
        return html.map(visible_text, na_action=None).astype(object)

    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*[pages[c] for c in kept], render(F.col(html_col)).alias(text_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored web page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
