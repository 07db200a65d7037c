"""Parse and apply the rules in a page's embedded CSS that affect text visibility and line breaks.

Compound selectors (tag, classes and id) are matched exactly. All other rules depend on DOM context, the device or user
interaction. Those rules can only unhide an element, so text is kept when its visibility is uncertain.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_PROPERTIES = ("display", "visibility", "white-space", "text-align")
_HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_UNIVERSAL_SELECTOR = "*"

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?|<!--|-->""",
    re.DOTALL,
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
_CLASS_OR_ID = re.compile(r"[.#][\w-]+")


class Declaration(NamedTuple):
    name: str
    value: str
    is_important: bool


class _Rule(NamedTuple):
    """A declaration for elements that match every simple selector in ``marks`` (tag, ``.class`` or ``#id``)."""

    precedence: tuple
    marks: frozenset[str]
    is_certain: bool
    declaration: Declaration


def parse_declarations(style: str) -> Iterator[Declaration]:
    """Parse a ``style`` attribute or rule body into lowercase declarations."""
    for declaration in style.lower().split(";"):
        name, _, rest = declaration.partition(":")
        value, _, priority = rest.partition("!")
        if value.strip():
            yield Declaration(
                name.strip(), value.strip(), priority.strip() == "important"
            )


class StyleSheet:
    """CSS rules indexed by one of their simple selectors, so each element is checked only against candidate rules."""

    def __init__(self, css: str = ""):
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        for source_order, (selectors, body, is_nested) in enumerate(
            _parse_rule_blocks(css)
        ):
            declarations = [
                declaration
                for declaration in parse_declarations(body)
                if declaration.name in _PROPERTIES
            ]
            for selector in (
                _ARGUMENTS.sub(":", selectors).split(",") if declarations else ()
            ):
                self._add(selector.strip(), declarations, source_order, is_nested)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def apply(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Merge matching rules with an element's attributes and inline style, which only ``!important`` overrides."""
        simple_selectors = {
            _UNIVERSAL_SELECTOR,
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        matching_rules = (
            rule
            for selector in simple_selectors
            for rule in self._rules.get(selector, ())
            if rule.marks <= simple_selectors
        )
        properties = dict(attributes)
        for rule in sorted(matching_rules, key=lambda rule: rule.precedence):
            name, value, is_important = rule.declaration
            if name in attributes and not is_important:
                continue
            unhides_element = (name, properties.get(name)) in _HIDING_DECLARATIONS and (
                name,
                value,
            ) not in _HIDING_DECLARATIONS
            if rule.is_certain or unhides_element:
                properties[name] = value
        return properties

    def _add(
        self,
        selector: str,
        declarations: list[Declaration],
        source_order: int,
        is_nested: bool,
    ) -> None:
        compounds = _COMBINATOR.split(selector)
        subject = _COMPOUND.match(compounds[-1])
        simple_selectors = [
            subject[1].lower() or _UNIVERSAL_SELECTOR,
            *_CLASS_OR_ID.findall(subject[2]),
        ]
        is_certain = bool(selector) and subject[0] == selector and not is_nested
        n_tags = sum(compound[:1].isalpha() for compound in compounds)
        specificity = (
            selector.count("#"),
            selector.count(".") + selector.count(":"),
            n_tags,
        )
        for index, declaration in enumerate(declarations):
            precedence = (declaration.is_important, specificity, source_order, index)
            self._rules[simple_selectors[-1]].append(
                _Rule(precedence, frozenset(simple_selectors), is_certain, declaration)
            )


def _parse_rule_blocks(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors and body, and whether it is nested in another block such as ``@media``."""
    preludes = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes and not (prelude := preludes.pop()).startswith("@"):
            yield prelude, text, bool(preludes)
