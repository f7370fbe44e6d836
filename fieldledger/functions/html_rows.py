"""Flatten an HTML page into one row per start tag or text node, in a single pass without building a DOM tree.

Tokenization uses the standard library's parser. A row's depth is the number of elements a browser would have open at
that point, following the HTML standard's rules for omitted end tags and implied table elements.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column

from fieldledger.functions.per_text import apply_text_udf
from fieldledger.functions.values import Value

ATTRIBUTES = ("href", "role", "class", "type", "name", "action")

# Element categories defined by the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main menu nav ol p pre search section summary table ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_TABLE_SECTION_TAGS = {"tbody", "tfoot", "thead"}
_TABLE_CHILD_TAGS = _TABLE_SECTION_TAGS | {"caption", "colgroup", "tr", "td", "th"}
_TABLE_CONTEXT_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_SCOPE_MARKER_TAGS = {"applet", "caption", "marquee", "object", "td", "template", "th"}
_SPECIAL_TAGS = (
    _BLOCK_TAGS
    | _SCOPE_MARKER_TAGS
    | _TABLE_CHILD_TAGS
    | {"button", "noscript", "select"}
)
_TAG_GROUPS = {
    "#heading": HEADING_TAGS,
    "#cell": _SCOPE_MARKER_TAGS,
    "#scope": _SCOPE_MARKER_TAGS | {"table"},
    "#special": _SPECIAL_TAGS,
    "#list_bound": _SPECIAL_TAGS - {"address", "div", "p"},
}
_GROUPS_BY_TAG = {
    tag: [group for group, tags in _TAG_GROUPS.items() if tag in tags]
    for tag in _SPECIAL_TAGS
}


@dataclass(slots=True)
class _NodeRow:
    slot: int
    position: int
    depth: int
    tag: str | None
    text: str | None = None
    attributes: dict[str, str] = field(default_factory=dict)
    unclosed: dict[str, dict[str, str]] = field(default_factory=dict)
    has_ended: bool = False

    @property
    def is_stray(self) -> bool:
        return self.slot % 2 == 0


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = tuple(
        "iframe noembed noframes plaintext script style textarea title xmp".split()
    )
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.rows = [_NodeRow(1, 0, 0, "body")]
        self.open, self.form = self.rows[:], None
        self.depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def depth(self, *names: str, within: tuple[str, ...] = ()) -> int:
        """Return the depth of the innermost open element matching the given tags or tag groups.

        Returns 0 if there is no match, or if the match is outside a scope boundary listed in `within`.
        """
        innermost_depth = max(self.depths[name][-1] for name in names)
        return (
            innermost_depth
            if all(innermost_depth >= self.depths[boundary][-1] for boundary in within)
            else 0
        )

    def close_from(self, depth: int) -> None:
        while 0 < depth < len(self.open) or self.open[-1].has_ended:
            tag = self.open.pop().tag
            for name in (tag, *_GROUPS_BY_TAG.get(tag, ())):
                self.depths[name].pop()

    def note(
        self, tag: str | None, text: str | None = None, allowed_in_table: bool = False
    ) -> _NodeRow:
        """Append a row, foster-parenting content that is misplaced between table rows.

        Such content gets the even slot just before the table's odd slot, so it sorts ahead of the table.
        """
        parent = self.open[-1]
        table = self.open[self.depth("table")]
        position = len(self.rows)
        row = _NodeRow(
            parent.slot if parent.is_stray else 2 * position + 1,
            position,
            parent.depth + 1,
            tag,
            text,
        )
        if (
            parent.tag in _TABLE_CONTEXT_TAGS
            and not allowed_in_table
            and not table.is_stray
        ):
            row.slot, row.depth = table.slot - 1, table.depth
        if not self.depth("template"):
            self.rows.append(row)
        return row

    def hold_open(self, row: _NodeRow) -> None:
        for name in (row.tag, *_GROUPS_BY_TAG.get(row.tag, ())):
            self.depths[name].append(len(self.open))
        self.open.append(row)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.hold_open(
            self.note(
                tag,
                None,
                tag in _TABLE_CHILD_TAGS or tag in ("script", "style", "form"),
            )
        )
        self.open[-1].attributes = attributes

    def reopen_formatting(self) -> None:
        for tag, attributes in self.open[self.depth("#cell")].unclosed.items():
            if (
                not self.depth(tag, within=("#cell",))
                and self.open[-1].tag not in _TABLE_CONTEXT_TAGS
            ):
                self.start(tag, attributes)

    def handle_data(self, data: str) -> None:
        if not self.cdata_elem:
            self.reopen_formatting()
        self.note(
            None,
            unescape(data) if self.cdata_elem in ("textarea", "title") else data,
            data.isspace(),
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag in ("html", "body"):
            self.open[0].attributes = attributes | self.open[0].attributes
        if tag in ("html", "head", "body") or (tag == "form" and self.form):
            return
        if tag in _TABLE_CHILD_TAGS:
            if not (depth := self.depth("table", within=("template",))):
                return
            for allowed_tags, implied_tag in [
                (_TABLE_SECTION_TAGS, "tbody"),
                ({"tr"}, "tr"),
            ][: {"tr": 1, "td": 2, "th": 2}.get(tag, 0)]:
                depth += 1
                if depth >= len(self.open) or self.open[depth].tag not in allowed_tags:
                    self.close_from(depth)
                    self.start(implied_tag, {})
            self.close_from(depth + 1)
        elif tag in _BLOCK_TAGS:
            tags_to_close = {
                "li": ("li",),
                "dd": ("dd", "dt"),
                "dt": ("dd", "dt"),
                "table": ("table",),
            }.get(tag)
            self.close_from(
                self.depth(
                    *tags_to_close,
                    within=("#scope" if tag == "table" else "#list_bound",),
                )
                if tags_to_close
                else 0
            )
            self.handle_endtag("p")
            self.close_from(
                len(self.open) - 1
                if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS
                else 0
            )
        elif tag not in self.CDATA_CONTENT_ELEMENTS:
            if tag in ("a", "button", "option"):
                self.handle_endtag(tag)
            self.reopen_formatting()

        close_immediately = tag in _VOID_TAGS or (
            tag == "form" and self.open[-1].tag in _TABLE_CONTEXT_TAGS
        )
        self.start(
            "svg:title" if tag == "title" and self.depth("svg") else tag, attributes
        )
        # Unclosed formatting elements carry over to the next block, but only links and elements with a class or role
        # affect the results, so only those are tracked.
        if tag == "a" or (
            tag in _FORMATTING_TAGS and attributes.keys() & {"class", "role"}
        ):
            self.open[self.depth("#cell")].unclosed[tag] = attributes
        elif tag == "form":
            self.form = self.open[-1]
        self.close_from(len(self.open) - 1 if close_immediately else 0)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.depth("svg", "math", within=("#special",)):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.open[self.depth("#cell")].unclosed.pop(tag, None)
        if tag == "a":
            # As in the adoption agency algorithm, move any block still open inside the link out of it, and wrap the
            # block's content in a copy of the link.
            if depth := self.depth("a", within=("#scope",)):
                link, *descendants = self.open[depth:]
                self.close_from(depth)
                for block_depth, block in enumerate(
                    (row for row in descendants if row.tag in _SPECIAL_TAGS), link.depth
                ):
                    block.depth = block_depth
                    self.hold_open(block)
                    if not self.depth("template"):
                        self.rows.append(
                            _NodeRow(
                                block.slot,
                                block.position,
                                block_depth + 1,
                                "a",
                                None,
                                link.attributes,
                            )
                        )
        elif tag == "form":
            if self.form:
                while self.depth("form") and self.open[-1].tag in (
                    "dd",
                    "dt",
                    "li",
                    "option",
                    "p",
                ):
                    self.close_from(len(self.open) - 1)
                self.form.has_ended, self.form = True, None
                self.close_from(0)
        elif tag in _TABLE_CHILD_TAGS or tag == "table":
            self.close_from(self.depth(tag, within=("table", "template")))
        elif tag in _SPECIAL_TAGS:
            scope_boundaries = (
                "#scope",
                *{"p": ("button",), "li": ("ol", "ul")}.get(tag, ()),
            )
            self.close_from(
                self.depth(
                    "#heading" if tag in HEADING_TAGS else tag, within=scope_boundaries
                )
            )
        else:
            self.close_from(
                self.depth(
                    "svg:title" if tag == "title" else tag, tag, within=("#special",)
                )
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)


def flatten_html(html: str | None) -> list[tuple]:
    """Parse a page into rows, tolerating malformed HTML. The first row is the root; template content is excluded."""
    html = re.sub("<!---?>", "<!---->", re.sub("\r\n?", "\n", html or ""))
    # Inside a tag, '&copy=1' is a URL query parameter and must not be decoded as an entity.
    html = re.sub(
        r"<[a-zA-Z][^<>&]*+&[^<>]*+",
        lambda match: re.sub(r"&(?=\w+=)", "&amp;", match[0]),
        html,
    )
    parser = _PageParser()
    parser.feed(html)
    # Flush the remaining buffer as text, unless it is a truncated tag or comment.
    if parser.cdata_elem or not re.match("<[a-zA-Z/!?]", parser.rawdata):
        parser.handle_data(
            parser.rawdata if parser.cdata_elem else unescape(parser.rawdata)
        )
    return [
        (
            row.slot,
            row.position,
            row.depth,
            row.tag,
            row.text,
            *map(row.attributes.get, ATTRIBUTES),
        )
        for row in parser.rows
    ]


def parse_html_rows(html: Value) -> Column:
    """Parse an HTML column into an array of structs, each with a `depth` and either a `tag` with attributes or `text`.

    The array is in parse order; sort it to get document order.
    """
    string_fields = ", ".join(
        f"{name}: string" for name in ("tag", "text", *ATTRIBUTES)
    )
    return apply_text_udf(
        flatten_html,
        html,
        f"array<struct<slot: int, position: int, depth: int, {string_fields}>>",
    )
