"""Parse real-world HTML into a tree of visible content.

Tags implied by the HTML standard are inserted, unmatched end tags are ignored, and hidden content
is dropped. Any input produces a tree, and the cost of each step is independent of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from buyerlens.llm.html_style import StyleRules


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADINGS = _names("h1 h2 h3 h4 h5 h6")
LISTS = _names("dir menu ol ul")
CELLS = _names("td th")
ROW_GROUPS = _names("thead tbody tfoot")
_TABLE_PARTS = CELLS | ROW_GROUPS | _names("caption tr")
_ENDS_PARAGRAPH = (HEADINGS | LISTS) | _names(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main nav p pre search section summary table
    xmp"""
)
BLOCKS = _ENDS_PARAGRAPH | _TABLE_PARTS | _names("legend optgroup option")
_VOID_TAGS = _names(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _names(
    """annotation audio canvas datalist desc iframe noembed noframes noscript rp script style
    template title video"""
)
_PREFORMATTED_TAGS = _names("listing pre textarea xmp")
_IMPLIED_TAGS = _names("html head body colgroup")
_HEAD_CONTENT = _names("base link meta noscript script style title")
_SCOPE = CELLS | _names("caption object table template")
_TABLE_SCOPE = _names("table template")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"option", "optgroup"}, _SCOPE),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = True
    is_displayed: bool = True
    is_visible: bool = True
    keeps_spaces: bool = False


def parse(html: str) -> Element:
    """Parse a page into a tree of its displayed elements and visible text."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    styles = StyleRules()
    builder = _build_tree(html, styles)
    # A stylesheet also applies to the elements before it, which requires a second pass.
    return (_build_tree(html, styles) if builder.has_late_styles else builder).root


def _build_tree(html: str, styles: StyleRules) -> "_TreeBuilder":
    builder, position = _TreeBuilder(styles), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if markup["slash"]:
            builder.end(tag)
        elif builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.I).search(
                html, position
            )
            content = html[position : end_tag.start()]
            position = end_tag.start()
            if tag == "style":
                builder.add_style_sheet(content, position)
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
    builder.add_text(_decode_entities(html[position:]))
    return builder


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long references: int() rejects thousands of digits, and eight already exceed Unicode.
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, styles: StyleRules) -> None:
        self.root = Element("body")
        self.has_late_styles = False
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._styles = styles
        self._is_in_body = False

    def add_text(self, text: str) -> None:
        if text and self._open[-1].is_visible and self._shows(""):
            self._open[-1].children.append(text)

    def add_style_sheet(self, css: str, position: int) -> None:
        """Register the rules of the ``style`` element that was just opened."""
        media = self._open[-1].attributes.get("media", "")
        if not self._depths["template"] and self._styles.add_sheet(
            css, media, position
        ):
            self.has_late_styles |= self._is_in_body

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether it left an element open."""
        if tag in _TABLE_PARTS and not self._depths["table"]:
            self.add_text(" ")
            return False
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        if tag == "a":
            self.end(tag)
        if tag in _TABLE_PARTS:
            self._close_from(self._innermost(_TABLE_PARTS | _TABLE_SCOPE) + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")
            elif tag == "tr" and self._open[-1].tag not in ROW_GROUPS:
                self.start("tbody")

        self._is_in_body |= tag not in _HEAD_CONTENT
        element = self._styled(tag, raw_attributes)
        if element.is_displayed:
            self._open[-1].children.append(element)
        is_foreign = (
            tag in ("svg", "math") or self._depths["svg"] or self._depths["math"]
        )
        if tag in _VOID_TAGS or (is_foreign and raw_attributes.endswith("/")):
            return False
        self._depths[tag].append(len(self._open))
        if tag in BLOCKS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _HIDDEN_TAGS:
            self._close({tag}, ())
        elif tag in BLOCKS or tag in ("button", "object", "select"):
            if (
                not self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif tag == "br":
            self.start(tag)
        elif depth := self._innermost({tag}):
            # Ignore an inline end tag inside a nested block, unless that would hide later content.
            element = self._open[depth]
            if depth > self._block_depths[-1] or not (
                element.is_displayed and element.is_visible
            ):
                self._close({tag}, _SCOPE)

    def _styled(self, tag: str, raw_attributes: str) -> Element:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            name.lower(): _decode_entities("".join(value)) for name, *value in matches
        }
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        style = (
            {"display": "none"} if "hidden" in attributes or is_closed_dialog else {}
        )
        style.update(self._styles.style_of(tag, attributes))

        parent = self._open[-1]
        display = style.get("display", "block" if tag in BLOCKS else "inline")
        visibility = style.get("visibility", "inherit")
        white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
        )
        return Element(
            tag,
            attributes,
            is_block=not display.startswith(("inline", "contents")),
            is_displayed=display != "none"
            and tag not in _HIDDEN_TAGS
            and self._shows(tag),
            is_visible=(
                parent.is_visible
                if visibility == "inherit"
                else visibility not in ("hidden", "collapse")
            ),
            keeps_spaces=(
                parent.keeps_spaces
                if white_space == "inherit"
                else white_space.startswith("pre")
            ),
        )

    def _shows(self, tag: str) -> bool:
        parent = self._open[-1]
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        return parent.is_displayed and (not is_collapsed or tag == "summary")

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags, scope) -> bool:
        """Close the innermost of ``tags``, unless an element of ``scope`` is open inside it."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCKS:
                self._block_depths.pop()
