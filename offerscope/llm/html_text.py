"""The visible text of web pages, laid out as a reader sees it.

Markup becomes a tree, with the end tags that HTML leaves out; hidden elements
are dropped with all they hold.  The tree is then rendered: white space
collapses outside ``pre``, blocks start on lines of their own, list items get
their marker and indent, and the cells of a table line up in columns.  Time and
output stay in proportion to the page, however it nests or leaves tags open.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, a declaration, a tag or text.  Markup that nothing ends reaches to the end of the page, and a quote
# only holds a ">" where it opens a value.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | ([^<]++|<)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?")
SHOWN_BY = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
NUMBER = re.compile(r"\s*(\d{1,9})")
#: The widest cell that widens its column, and the padding that a table may hold for each of its cells.
WIDE_CELL = 80
PADDING = 100
#: Columns up to which cells make room for those that reach down from earlier rows.
SPANNED_COLUMNS = 100
DEEPEST_INDENT = 20
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style template title noscript iframe noembed noframes datalist object".split())
IN_HEAD = set("title meta link base script style noscript template".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set(
    "html body div section article header footer main nav aside address form fieldset legend details summary"
    " li dt dd figcaption caption tr center".split()
)
#: A start tag ends an open element of these names, unless one of the second group lies between.
ENDS = {
    **{tag: ({"p"}, {"button", "td", "th", "table"}) for tag in BLOCKS - {"html", "body", "tr", "caption"}},
    "li": ({"li", "p"}, {"ul", "ol", "table"}),
    **{tag: ({"dt", "dd", "p"}, {"dl", "table"}) for tag in ("dt", "dd")},
    **{tag: ({"td", "th", "p"}, {"tr", "table"}) for tag in ("td", "th")},
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
    **{tag: ({"tr", "td", "th", "p", "thead", "tbody", "tfoot"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{tag: ({"select"}, set()) for tag in ("select", "input", "textarea")},
}


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        self.attributes: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(attributes):
            self.attributes.setdefault(name.lower(), html.unescape("".join(values)))

    def number(self, name: str, default: int) -> int:
        found = NUMBER.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default

    def hidden(self) -> bool:
        if not self.attributes:
            return False
        style = {name.lower(): value.lower() for name, value in SHOWN_BY.findall(self.attributes.get("style", ""))}
        return (
            "hidden" in self.attributes or style.get("display") == "none" or style.get("visibility") == "hidden"
        )


class OpenNodes:
    """The elements that are open, outermost first, with the places of each name among them."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def open(self, node: Node) -> None:
        self.places[node.tag].append(len(self.nodes))
        self.nodes.append(node)

    def close_from(self, place: int) -> None:
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the last open element with one of the names; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def outermost(self, tags: Iterable[str], within: int) -> int:
        """Place of the first open element with one of the names inside that at ``within``, or the place after all."""
        found = [(places, bisect_right(places, within)) for places in map(self.places.__getitem__, tags)]
        return min((places[i] for places, i in found if i < len(places)), default=len(self.nodes))


def parse(page: str) -> Node:
    """The tree of a page; children are nodes or text with entities resolved."""
    root = Node("html")
    opened, at = OpenNodes(root), 0
    while match := MARKUP.match(page, at):
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if opened.nodes[-1].tag == "head" and not closing:
            if tag and tag.lower() not in IN_HEAD or text and not html.unescape(text).isspace():
                opened.close_from(len(opened.nodes) - 1)  # what may not stand in the head begins the body
        if text:
            opened.nodes[-1].children.append(html.unescape(text))
        elif tag:
            tag = tag.lower()
            if closing:
                place = opened.innermost([tag])
                if place and place >= opened.innermost(["table"]):
                    opened.close_from(place)
                continue
            if tag in ENDS:
                ended, barriers = ENDS[tag]
                opened.close_from(opened.outermost(ended, within=opened.innermost(barriers)))
            node = Node(tag, attributes)
            opened.nodes[-1].children.append(node)
            if tag in RAW:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
                content, at = at, end.start() if end else len(page)
                if tag == "textarea" and page[content:at].strip():
                    node.children.append(html.unescape(page[content:at]))
            if tag not in VOID and not attributes.endswith("/"):
                opened.open(node)
    return root


def shown_options(select: Node) -> list[Node | str]:
    """What a select shows before it is opened: the chosen option, or every line of a list box."""
    listed = "multiple" in select.attributes or select.number("size", 1) > 1
    options: list[tuple[Node, bool, bool]] = []  # line, disabled, selected
    todo = [(select, False)]
    while todo:
        node, disabled = todo.pop()
        if node is not select and listed and node.hidden():
            continue
        label = node.attributes.get("label")
        if node.tag in ("option", "optgroup"):
            disabled = disabled or "disabled" in node.attributes
            line = Node("div")
            line.children = [label] if label else node.children if node.tag == "option" else []
            if node.tag == "option" or listed:
                options.append((line, disabled, "selected" in node.attributes))
        if node.tag != "option":
            todo += [(child, disabled) for child in reversed(node.children) if isinstance(child, Node)]
    if listed:
        return [line for line, _, _ in options]
    chosen = [line for line, _, selected in options if selected][-1:]
    chosen = chosen or [line for line, disabled, _ in options if not disabled][:1]
    return [" ", *chosen[0].children, " "] if chosen else []


class Flow:
    """Text under way: words are joined by single spaces, and asked-for line breaks wait for the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def words(self, text: str) -> None:
        words = " ".join(text.split())
        if not words:
            self.space = self.space or bool(text)
            return
        self.space = self.space or text[0].isspace()
        self.write(words)
        self.space = text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Table:
    """The cells of a table by row and column; each row holds (column, text) pairs."""

    rows: list[list[tuple[int, str]]] = field(default_factory=list)
    column: int = 0  # where the next cell of the last row goes
    reaching: dict[int, int] = field(default_factory=dict)  # column -> last row that a cell above covers

    def row(self) -> None:
        self.rows.append([])
        self.column = 0

    def cell(self, text: str, columns: int, rows: int | None) -> None:
        """Add a cell over ``columns`` and ``rows``; None: over all rows that follow."""
        if not self.rows:
            self.row()
        while self.reaching.get(self.column, 0) >= len(self.rows):
            self.column += 1
        self.rows[-1].append((self.column, text))
        if rows != 1:
            last = len(self.rows) + rows - 1 if rows else 1 << 31
            self.reaching |= dict.fromkeys(range(self.column, min(self.column + columns, SPANNED_COLUMNS)), last)
        self.column += columns

    def text(self) -> str:
        """Rows as lines, each column as wide as its widest cell of at most ``WIDE_CELL`` characters.

        What follows a wider cell goes on a line below, in its own column.  A
        table that would be mostly padding has two spaces between its cells.
        """
        rows = [row for row in self.rows if any(text for _, text in row)]
        widths: dict[int, int] = {}
        for column, text in (cell for row in rows for cell in row):
            widths[column] = max(widths.get(column, 0), len(text) if len(text) <= WIDE_CELL else 0)
        starts, start = {}, 0
        for column in sorted(widths):
            starts[column], start = start, start + widths[column] + 2
        filled = [[(starts[column], text) for column, text in row if text] for row in rows]
        parts: list[str] = []
        room = PADDING * sum(map(len, rows))
        for row in filled:
            end = 0
            for start, text in row:
                if end and end + 2 > start:
                    parts.append("\n")
                    end = 0
                room -= start - end
                if room < 0:
                    return "\n".join("  ".join(text for _, text in row) for row in filled)
                parts += [" " * (start - end), text]
                end = start + len(text)
            parts.append("\n")
        return "".join(parts[:-1])


def render(root: Node) -> str:
    """The visible text below a node; the walk keeps its own stack, so depth has no limit."""
    flows = [Flow()]
    table, tables = Table(), 0  # the outermost table under way, and how many are open; those within a cell are words
    lists: list[int | None] = []  # the next number, or None for bullets
    preformatted = 0
    todo: list[tuple[Node | str, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if preformatted:
                if node.strip("\n"):
                    flow.write(node.strip("\n"))
            else:
                flow.words(node)
            continue
        tag = node.tag
        if entering:
            if tag in UNSEEN or node.hidden():
                continue
            todo.append((node, False))
            children = shown_options(node) if tag == "select" else node.children
            todo += [(child, True) for child in reversed(children)]
        nested = tag in ("ul", "ol") and len(lists) > (0 if entering else 1)
        if tag == "br":
            if entering:
                flow.breaks, flow.space = flow.breaks + 1, False
        elif tag in BLOCKS:
            flow.line(2 if tag in PARAGRAPHS and not nested else 1)
        if tag in ("ul", "ol"):
            if entering:
                lists.append(node.number("start", 1) if tag == "ol" else None)
            else:
                lists.pop()
        elif tag == "li" and entering:
            number = lists[-1] if lists else None
            flow.write("  " * min(len(lists) - 1, DEEPEST_INDENT) + ("- " if number is None else f"{number}. "))
            if number is not None:
                lists[-1] = number + 1
        elif tag in ("pre", "textarea"):
            preformatted += 1 if entering else -1
            flow.space = flow.space or tag == "textarea"
        elif tag == "table":
            tables += 1 if entering else -1
            if entering and tables == 1:
                table = Table()
            elif not tables and (text := table.text()):
                flow.write(text)
                flow.line(2)
        elif tag == "tr" and entering and tables == 1:
            table.row()
        elif tag in ("td", "th") and tables > 1:
            flow.line(1)
        elif tag in ("td", "th") and tables:
            if entering:
                flows.append(Flow())
            else:
                cell = " ".join(flows.pop().text().split())
                table.cell(cell, min(max(node.number("colspan", 1), 1), 1000), node.number("rowspan", 1) or None)
    return flows[0].text()


def visible_text(page: Column) -> Column:
    """The text of each page; a null page has none, an empty or unreadable one gives an empty text."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else render(parse(p)) for p in pages], dtype=object)

    return rendered(page)
