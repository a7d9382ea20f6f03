"""A lenient HTML parser that infers omitted tags and runs in time linear in the input length."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Element categories of the HTML standard.
VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre search section summary table xmp""".split()
    )
)

# Scope boundaries: a tag inside one of these never closes an element outside it.
_SCOPE_TAGS = ("table", "td", "th", "caption", "template", "button", "object", "svg")

# Maps a start tag to (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    "a": (("a",), ("any block",)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("tr", "caption", "colgroup"), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELL_TAGS, ((*CELL_TAGS, "caption", "colgroup"), ("table",))),
    **dict.fromkeys((*ROW_GROUP_TAGS, "caption"), (TABLE_PART_TAGS, ("table",))),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
       | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Truncate long numeric entities: no code point has eight digits, and Python rejects integers with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile("&#0*([0-9]{8})[0-9]*")


class Element:
    """An HTML element with a tag, attributes and children (elements or text)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse any string as HTML and return its root element and stylesheets, skipping comments and declarations."""
    builder, offset = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, offset):
        builder.text(html[offset : markup.start()])
        offset = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if tag in RAW_TEXT_TAGS and builder.stack[-1].tag == tag:
                end_match = _RAW_TEXT_ENDS[tag].search(html, offset)
                start = offset
                offset = end_match.start() if end_match else len(html)
                builder.text(
                    html[start:offset], has_references=tag in ("textarea", "title")
                )
    builder.text(html[offset:])
    return builder.stack[0], builder.sheets


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexing their depths by tag to avoid scanning the stack."""

    def __init__(self):
        self.stack = [Element("html", {})]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.sheets: list[Element] = []

    def text(self, text: str, has_references: bool = True) -> None:
        if has_references and "&" in text:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if text:
            self.stack[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        # These elements are implicit in every page, and head content is hidden wherever it appears.
        if tag in ("html", "head", "body"):
            return
        if tag in TABLE_PART_TAGS and not self.depths["table"]:
            self.start("table")
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._pop()
        if tag in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr")

        # For duplicate attributes, keep the first occurrence.
        element = Element(
            tag,
            {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
            },
        )
        self.stack[-1].children.append(element)
        if tag == "style" and not self.depths["template"]:
            self.sheets.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in ("svg", "math") or self._innermost(("svg", "math"))
        )
        if tag not in VOID_TAGS and not is_self_closing:
            for name in _get_tag_keys(tag):
                self.depths[name].append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if (
            tag == "br"
            or tag == "p"
            and self._innermost(("p",)) <= self._innermost(_SCOPE_TAGS)
        ):
            self.start(tag)
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "template":
            boundary_tags = ()
        elif tag == "table" or tag in TABLE_PART_TAGS:
            boundary_tags = ("table", "template")
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or tag in ("a", "audio", "canvas", "video")
        ):
            boundary_tags = ("table", "td", "th", "caption", "template")
        else:
            boundary_tags = ("any block",)
        if depth and depth >= self._innermost(boundary_tags):
            self._pop_to(depth)

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        while (depth := self._innermost(tags)) and depth > self._innermost(
            boundary_tags
        ):
            self._pop_to(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._pop()

    def _pop(self) -> None:
        for name in _get_tag_keys(self.stack.pop().tag):
            self.depths[name].pop()


def _get_tag_keys(tag: str) -> tuple[str, ...]:
    return (
        (tag, "any block")
        if tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag == "template"
        else (tag,)
    )
