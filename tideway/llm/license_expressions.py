"""Evaluating licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

import re
from enum import IntEnum


class Restriction(IntEnum):
    """License restriction levels, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    LIMITED_USE = 4
    UNKNOWN = 5
    RESERVED = 6


# License families, keyed by SPDX identifier prefix.
FAMILIES = {
    family: restriction
    for restriction, families in {
        Restriction.PUBLIC_DOMAIN: ("0bsd", "cc0", "unlicense"),
        Restriction.PERMISSIVE: ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"),
        Restriction.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
        Restriction.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl"),
        Restriction.LIMITED_USE: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    }.items()
    for family in families
}
OTHER = "other"

# SPDX identifier prefixes of the exceptions that allow linking without propagating copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "ecos-exception",
    "fltk-exception",
    "gcc-exception",
    "gnat-exception",
    "ocaml-lgpl-linking-exception",
    "wxwindows-exception",
)

_FAMILY_PATTERN = re.compile(
    f"(?:{'|'.join(sorted(FAMILIES, key=len, reverse=True))})(?![a-z0-9])"
)
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}


def evaluate(text: str, start: int = 0) -> tuple[Restriction, set[str], int] | None:
    """Return the restriction, license families and end offset of the expression at ``start`` in lowercase ``text``.

    In order of increasing precedence: ``or`` takes the less restrictive operand, ``and`` takes the more
    restrictive one, and ``with`` applies an exception. A linking exception reduces copyleft to weak copyleft.
    The expression ends where no operator follows. Returns None if it is malformed.
    """
    postfix, end = _to_postfix(text, start)
    if end is None:
        return None
    families: set[str] = set()

    def resolve_operand(operand: str | Restriction) -> Restriction:
        if isinstance(operand, Restriction):
            return operand
        families.add(family := _get_family(operand))
        return FAMILIES.get(family, Restriction.UNKNOWN)

    operands: list[str | Restriction] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "with":
            operands.append(
                (min if token == "or" else max)(
                    resolve_operand(left), resolve_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            base = resolve_operand(left)
            weakens_copyleft = base == Restriction.COPYLEFT and right.startswith(
                LINKING_EXCEPTIONS
            )
            operands.append(Restriction.WEAK_COPYLEFT if weakens_copyleft else base)
        else:
            return None
    return resolve_operand(operands[0]), families, end


def extract_families(text: str, start: int = 0) -> set[str]:
    """Return the license families in an expression, up to its end or the first syntax error."""
    return {
        _get_family(token)
        for token in _to_postfix(text, start)[0]
        if token not in _PRECEDENCE
    }


def _get_family(identifier: str) -> str:
    return match[0] if (match := _FAMILY_PATTERN.match(identifier)) else OTHER


def _to_postfix(text: str, position: int) -> tuple[list[str], int | None]:
    """Return postfix tokens and the end offset (None if malformed). Uses shunting-yard, safe at any nesting depth."""
    output, operator_stack = [], []
    depth, expects_operand = 0, True
    while token_match := _TOKEN_PATTERN.match(text, position):
        token = token_match[1]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif not expects_operand and _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            break
        position = token_match.end()
    return output + operator_stack[::-1], None if expects_operand or depth else position
