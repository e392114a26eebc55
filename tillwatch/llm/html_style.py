"""Resolve element visibility from a page's embedded style sheets.

A rule is static if it is outside any at-rule and uses only tag, class and ID selectors. Other rules depend on
the device, user interaction or other elements. Those are applied only when they would make an element visible,
so potentially visible text is never dropped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tillwatch.llm.html_tree import Element, parse_declarations

# Supported CSS properties, mapped to the values that hide an element and those that restore default rendering.
_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_VISIBLE_VALUES = {"display": "revert", "visibility": "visible"}
_INLINE_SPECIFICITY = (1, 0, 0, 0)

_COMMENT_OR_STRING = re.compile(
    r"""(?s)/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?|<!--|-->"""
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SELECTOR_ARGUMENTS = re.compile(r"(?<!\\)(?:\[[^\]]*+\]?|\([^)]*+\)*+)")
_COMPOUND_SELECTOR = re.compile(r"(?:\\.|[^\s>+~])++")
_SIMPLE_SELECTOR = re.compile(r"[.#:]?(?:[\w-]|\\.)++")
_SUPPORTED_SELECTOR = re.compile(rf"\*?(?:(?!:){_SIMPLE_SELECTOR.pattern})*+")


class _Declaration(NamedTuple):
    """A CSS declaration ordered by cascade precedence: for a given property, the greatest tuple applies."""

    is_important: bool
    specificity: tuple[int, int, int, int]
    order: int
    value: str


_Rules = dict[frozenset[str], dict[str, _Declaration]]


def apply_style_sheets(body: Element, sheets: list[Element]) -> None:
    """Resolve the cascade for `sheets` and set `display` and `visibility` on the descendants of `body`."""
    rules = _parse_rules(sheets)
    if not rules:
        return
    # Index each rule by its least frequent simple selector to minimize the candidates checked per element.
    selector_counts = Counter(name for subject in rules for name in subject)
    rule_index = defaultdict(list)
    for subject in rules:
        rule_index[min(subject, key=selector_counts.get)].append(subject)
    for element in _descendants(body):
        selectors = {"*", element.tag, "#" + element.attributes.get("id", "")}
        selectors.update(
            "." + name for name in element.attributes.get("class", "").split()
        )
        matched_rules = [
            rules[subject]
            for name in selectors
            for subject in rule_index.get(name, ())
            if subject <= selectors
        ]
        for name, value, is_important in parse_declarations(
            element.attributes.get("style", "")
        ):
            matched_rules.append(
                {
                    name: _Declaration(
                        is_important, _INLINE_SPECIFICITY, len(matched_rules), value
                    )
                }
            )
        for name in _HIDDEN_VALUES:
            if candidates := [
                declarations[name]
                for declarations in matched_rules
                if name in declarations
            ]:
                element.style[name] = max(candidates).value


def _descendants(element: Element) -> Iterator[Element]:
    stack = list(element.children)
    while stack:
        if isinstance(node := stack.pop(), Element):
            stack += node.children
            yield node


def _parse_rules(sheets: list[Element]) -> _Rules:
    """Map each selector subject (a set of simple selectors) to its highest-precedence declaration per property."""
    rules: _Rules = defaultdict(dict)
    sheet_declarations = (
        (selectors, is_unconditional, declaration)
        for sheet in sheets
        for selectors, block, is_unconditional in _iter_rule_blocks(sheet)
        for declaration in _effective_declarations(block)
    )
    for order, (selectors, is_unconditional, (name, value, is_important)) in enumerate(
        sheet_declarations
    ):
        for selector in filter(
            None,
            map(str.strip, _SELECTOR_ARGUMENTS.sub(":argument", selectors).split(",")),
        ):
            is_static = is_unconditional and _SUPPORTED_SELECTOR.fullmatch(selector)
            if is_static or value not in _HIDDEN_VALUES[name]:
                declarations = rules[_selector_subject(selector)]
                candidate = _Declaration(
                    is_important,
                    _specificity(selector),
                    order,
                    value if is_static else _VISIBLE_VALUES[name],
                )
                declarations[name] = max(declarations.get(name, candidate), candidate)
    return rules


def _effective_declarations(block: str) -> list[tuple[str, str, bool]]:
    """Return the last normal and last `!important` declaration for each supported property."""
    return list(
        {
            (decl[0], decl[2]): decl
            for decl in parse_declarations(block)
            if decl[0] in _HIDDEN_VALUES
        }.values()
    )


def _iter_rule_blocks(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selector list, declaration block, and whether it applies unconditionally on screen media."""
    applies_to_all_screens = sheet.attributes.get("media", "").strip().lower() in (
        "",
        "all",
        "screen",
    )
    preludes: list[str] = []
    for text, brace in _UP_TO_BRACE.findall(
        _COMMENT_OR_STRING.sub("", "".join(sheet.children))
    ):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes and not (selectors := preludes.pop()).startswith("@"):
            yield selectors, text, applies_to_all_screens and not preludes


def _selector_subject(selector: str) -> frozenset[str]:
    """Return the tag, `.class` and `#id` parts of the rightmost compound selector, or `*` if there are none."""
    names = (
        name
        for name in _SIMPLE_SELECTOR.findall(
            "".join(_COMPOUND_SELECTOR.findall(selector)[-1:])
        )
        if name[0] != ":"
    )
    return frozenset(
        name.replace("\\", "") if name[0] in ".#" else name.lower() for name in names
    ) or frozenset("*")


def _specificity(selector: str) -> tuple[int, int, int, int]:
    counts = Counter(
        name[0] if name[0] in "#.:" else "tag"
        for name in _SIMPLE_SELECTOR.findall(selector)
    )
    return 0, counts["#"], counts["."] + counts[":"], counts["tag"]
