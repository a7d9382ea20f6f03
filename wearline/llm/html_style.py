"""Resolve the CSS properties that control text visibility and layout from ``style`` elements and attributes.

The cascade supports selectors made of a tag, a single class or id, or both. Rules with other selectors or media
conditions may or may not apply. They can prevent an element from being hidden but never hide one, so text is kept
in ambiguous cases.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

from wearline.llm.html_tree import Element

# Values that hide an element, keyed by CSS property.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_SPECIFICITY = {"": 0, ".": 10, "#": 100}
_INLINE_SPECIFICITY = 1000

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"([A-Za-z][\w-]*+|)([.#][\w-]++|)")
_ARGUMENTS = re.compile(r"\[[^\[\]]*+\]|\([^()]*+\)")


class Cascade:
    """A page's CSS rules, indexed so that resolving an element's style takes one lookup per candidate selector."""

    def __init__(self, stylesheets: Iterable[Element]):
        self.rules: dict[str, dict[str, tuple]] = defaultdict(dict)
        self.maybe_shown: dict[str, set[str]] = {
            name: set() for name in HIDDEN_STYLE_VALUES
        }
        self.order = count()
        for stylesheet in stylesheets:
            applies_to_screen = stylesheet.attributes.get(
                "media", ""
            ).strip().lower() in ("", "all", "screen")
            for selectors, block, is_nested in _parse_rules(
                "".join(stylesheet.children)
            ):
                if declarations := self._declared(block):
                    for selector in _ARGUMENTS.sub(":", selectors).split(","):
                        self._add(
                            selector.strip(),
                            declarations,
                            applies_to_screen and not is_nested,
                        )

    def style_of(self, element: Element) -> dict[str, str]:
        """Resolve each property of an element by ``!important``, then specificity, then latest declaration."""
        attributes = element.attributes
        if not self.rules and "style" not in attributes:
            return {}
        qualifiers = [
            "",
            "#" + attributes.get("id", ""),
            *("." + name for name in attributes.get("class", "").split()),
        ]
        selectors = {
            tag + qualifier for tag in ("", element.tag) for qualifier in qualifiers
        }
        ignored_values = {
            name: HIDDEN_STYLE_VALUES[name]
            for name, visible_selectors in self.maybe_shown.items()
            if not visible_selectors.isdisjoint(selectors)
        }
        candidates = [
            (*priority, name, value)
            for selector in selectors
            for name, (*priority, value) in self.rules.get(selector, {}).items()
            if value not in ignored_values.get(name, ())
        ]
        for name, (important, order, value) in self._declared(
            attributes.get("style", "")
        ).items():
            candidates.append((important, _INLINE_SPECIFICITY, order, name, value))
        return {name: value for *_, name, value in sorted(candidates)}

    def _declared(self, block: str) -> dict[str, tuple[bool, int, str]]:
        """Return ``(important, order, value)`` for each property's highest-priority declaration in a block."""
        declarations = {}
        for name, value, important in _DECLARATION.findall(block.lower()):
            declarations[name] = max(
                declarations.get(name, ()), (bool(important), next(self.order), value)
            )
        return declarations

    def _add(
        self,
        selector: str,
        declarations: dict[str, tuple[bool, int, str]],
        always_applies: bool,
    ) -> None:
        subject = _SIMPLE_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])
        tag, qualifier = subject[1].lower(), subject[2]
        # Never hide the root element: pages that do so reveal it again with a script.
        is_supported = (
            always_applies
            and subject[0] == selector
            and tag + qualifier not in ("", "html")
        )
        for name, (important, order, value) in declarations.items():
            if is_supported:
                rule = self.rules[tag + qualifier]
                rule[name] = max(
                    rule.get(name, ()),
                    (important, _SPECIFICITY[qualifier[:1]] + bool(tag), order, value),
                )
            elif name in HIDDEN_STYLE_VALUES and value not in HIDDEN_STYLE_VALUES[name]:
                self.maybe_shown[name].add(tag + qualifier)


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, declaration block and whether it is nested in another rule, such as ``@media``."""
    open_rules = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            open_rules.append(text.rpartition(";")[2])
        elif open_rules:
            yield open_rules.pop(), text, bool(open_rules)
