"""Parse and evaluate licence expressions.

Example: ``(mit or gpl-2.0 with classpath-exception-2.0) and bsd``.
"""

import re
from collections.abc import Sequence

from yearmark.llm.license_catalog import (
    LINKING_EXCEPTIONS,
    UsageCategory,
    get_usage_category,
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(
    rb"[ \t:]*([()]|[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?)", re.IGNORECASE
)


def tokenize_expression(text: bytes, position: int) -> list[str]:
    """Return lower-case tokens from ``position`` to the end of the line or expression."""
    tokens, expects_operator = [], False
    while match := TOKEN_PATTERN.match(text, position):
        token = match[1].decode().lower()
        position = match.end()
        if expects_operator != (token in PRECEDENCE or token == ")"):
            break
        tokens.append(token)
        expects_operator = token not in PRECEDENCE and token != "("
    return tokens


def licenses_in(tokens: Sequence[str]) -> list[str]:
    """Return the licence identifiers, skipping operators, parentheses and exceptions."""
    return [
        token
        for previous, token in zip(["", *tokens], tokens)
        if token not in (*PRECEDENCE, "(", ")") and previous != "with"
    ]


def to_postfix(tokens: Sequence[str]) -> list[str] | None:
    """Convert to postfix with the shunting-yard algorithm; None if parentheses are unbalanced."""
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                return None
            operator_stack.pop()
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return None if "(" in operator_stack else output + operator_stack[::-1]


def evaluate(tokens: Sequence[str]) -> UsageCategory:
    """Return the usage category of an expression, or UNKNOWN if it is malformed.

    ``or`` takes the more permissive operand and ``and`` takes the more restrictive one.
    """
    operands: list[tuple[UsageCategory, str]] = []
    for token in to_postfix(tokens) or []:
        if token not in PRECEDENCE:
            operands.append((get_usage_category(token), token))
            continue
        if len(operands) < 2:
            return UsageCategory.UNKNOWN
        (right, right_token), (left, _) = operands.pop(), operands.pop()
        if token == "with":
            has_linking_exception = (
                left == UsageCategory.COPYLEFT
                and right_token.startswith(LINKING_EXCEPTIONS)
            )
            operands.append(
                (UsageCategory.WEAK_COPYLEFT if has_linking_exception else left, "")
            )
        else:
            operands.append(
                (max(left, right) if token == "or" else min(left, right), "")
            )
    return operands[0][0] if len(operands) == 1 else UsageCategory.UNKNOWN
