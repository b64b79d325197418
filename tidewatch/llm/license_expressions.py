"""Parsing and evaluation of SPDX license expressions.

Example: ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``.
"""

import re
from dataclasses import dataclass

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "cc0": 0.05,
    "public-domain": 0.05,
    "unlicense": 0.05,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache-2": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.45,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN = "unknown"
_UNKNOWN_RESTRICTION_SCORE = 0.8
# A WITH exception grants extra permissions, so it scales the license's score by this factor.
_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)


@dataclass(frozen=True)
class Terms:
    """The license families in an expression and its overall restriction score."""

    labels: frozenset[str]
    restriction: float

    @classmethod
    def of(cls, label: str) -> "Terms":
        return cls(
            frozenset([label]),
            RESTRICTION_SCORES.get(label, _UNKNOWN_RESTRICTION_SCORE),
        )


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase license identifier by longest prefix match."""
    matches = (
        name for name in RESTRICTION_SCORES if re.match(rf"{name}($|[-.+])", identifier)
    )
    return max(matches, key=len, default=UNKNOWN)


def to_postfix(text: bytes, start: int = 0, end: int | None = None) -> list[str]:
    """Convert the expression at ``start`` to postfix tokens with the shunting-yard algorithm.

    Parsing stops at the first unexpected token, so trailing prose is allowed. A dangling operator
    is dropped and unclosed parentheses are closed. Returns an empty list if there is no identifier.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expect_operand = True
    while match := _TOKEN_PATTERN.match(text, start, len(text) if end is None else end):
        token, start = match[1].decode().lower(), match.end()
        if expect_operand:
            if token == ")" or token in _PRECEDENCE:
                break
            (operator_stack if token == "(" else output).append(token)
            expect_operand = token == "("
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        else:
            break
    while expect_operand and operator_stack:
        expect_operand = operator_stack.pop() == "("
    return output + [token for token in reversed(operator_stack) if token != "("]


def evaluate(postfix: list[str]) -> Terms:
    """Evaluate a postfix expression: OR takes the lower score, AND the higher, WITH reduces it."""
    stack: list[Terms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(Terms.of(get_license_family(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(Terms(left.labels, left.restriction * _EXCEPTION_FACTOR))
        else:
            combine = max if token == "and" else min
            stack.append(
                Terms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack[0] if stack else Terms.of(UNKNOWN)
