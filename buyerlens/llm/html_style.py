"""Resolve the subset of CSS that controls text visibility and whitespace handling.

Supports compound selectors of a tag, classes and an id, such as ``div.tab.active``. Rules with
combinators, pseudo-classes or viewport-dependent media queries are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

_COMMENT = re.compile(r"(?s)/\*.*?(?:\*/|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_SELECTOR = re.compile(r"([\w-]*+)((?:[.#][\w-]++)*+)")
_ANY_SCREEN = re.compile(
    r"\A\s*+\Z|(?:\A|,)\s*+(?:only\s++)?(?:all|screen)\s*+(?:,|\Z)", re.I
)

# Specificity is compared as (inline style, ids, classes, tags).
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. For each property, the one that sorts last takes precedence."""

    is_important: bool
    specificity: tuple[int, ...]
    order: tuple[int, ...]
    name: str
    value: str


@dataclass(slots=True)
class _Selector:
    """A trie node holding a selector's declarations. Each child adds one tag, class or id."""

    declarations: dict[str, _Declaration] = field(default_factory=dict)
    narrower: dict[str, "_Selector"] = field(default_factory=dict)


class StyleRules:
    """A page's stylesheet rules, indexed in a trie so lookups only visit matching selectors."""

    def __init__(self) -> None:
        self._root = _Selector()
        self._names: set[str] = set()
        self._matched: dict[frozenset[str], dict[str, _Declaration]] = {}

    def add_sheet(self, css: str, media: str, position: int) -> bool:
        """Add the stylesheet at ``position`` in the page and return whether any rule changed."""
        if not _ANY_SCREEN.search(media):
            return False
        changed = False
        for rule_index, (selectors, block) in enumerate(_parse_top_level_rules(css)):
            declarations = _resolve_cascade(
                _parse_declarations(block, (), (position, rule_index))
            )
            for selector in selectors.split(",") if declarations else ():
                changed |= self._add_rule(selector.strip(), declarations.values())
        if changed:
            self._matched.clear()
        return changed

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded property values from stylesheets and its inline style."""
        declarations = self._matching(tag, attributes) if self._names else {}
        if "style" in attributes:
            inline = _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, ())
            declarations = _resolve_cascade([*declarations.values(), *inline])
        return {name: declaration.value for name, declaration in declarations.items()}

    def _add_rule(self, selector: str, declarations: Iterable[_Declaration]) -> bool:
        if not selector or not (match := _SELECTOR.fullmatch(selector)):
            return False
        tag, qualifiers = match[1].lower(), match[2]
        specificity = (0, qualifiers.count("#"), qualifiers.count("."), int(bool(tag)))
        node = self._root
        for name in sorted({tag, *re.findall("[.#][^.#]+", qualifiers)} - {""}):
            node = node.narrower.setdefault(name, _Selector())
            self._names.add(name)
        previous = node.declarations
        incoming = (
            declaration._replace(specificity=specificity)
            for declaration in declarations
        )
        node.declarations = _resolve_cascade([*previous.values(), *incoming])
        return node.declarations != previous

    def _matching(
        self, tag: str, attributes: Mapping[str, str]
    ) -> dict[str, _Declaration]:
        classes = (f".{name}" for name in attributes.get("class", "").split())
        names = frozenset({tag, f"#{attributes.get('id', '')}", *classes} & self._names)
        if names not in self._matched:
            matching_nodes = [self._root]
            for node in matching_nodes:
                smaller, larger = sorted((names, node.narrower), key=len)
                matching_nodes += [
                    node.narrower[name] for name in smaller if name in larger
                ]
            candidates = (
                decl for node in matching_nodes for decl in node.declarations.values()
            )
            self._matched[names] = _resolve_cascade(candidates)
        return self._matched[names]


def _parse_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each top-level rule."""
    tokens = re.split("([{}])", _COMMENT.sub("", css))
    depth = 0
    for prelude, brace, block in zip(tokens[0::2], tokens[1::2], tokens[2::2]):
        if brace == "{" and depth == 0:
            yield prelude.rpartition(";")[2], block
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_declarations(
    block: str, specificity: tuple[int, ...], order: tuple[int, ...]
) -> Iterator[_Declaration]:
    for index, (name, value, important) in enumerate(
        _DECLARATION.findall(block.lower())
    ):
        yield _Declaration(bool(important), specificity, (*order, index), name, value)


def _resolve_cascade(declarations: Iterable[_Declaration]) -> dict[str, _Declaration]:
    return {declaration.name: declaration for declaration in sorted(declarations)}
