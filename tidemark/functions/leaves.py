"""The single values of a JSON document, each with its place."""

from __future__ import annotations

import json
from collections.abc import Iterator


class Integer(str):
    """The text of a JSON number without fraction or exponent."""


class Fraction(str):
    """The text of any other JSON number."""


def read_json(text: str):
    """A JSON text in which numbers keep the form that they were written in."""
    return json.loads(text, parse_int=Integer, parse_float=Fraction)


def leaves(document) -> Iterator[tuple[list[str | None], list[int], str, str]]:
    """Steps, list positions, kind and text of each value that is not null, an object or a list.

    Steps are field names, with None for a place in a list. ``kind`` is the narrowest of
    boolean, bigint, double and string that holds the value.
    """
    waiting = [(document, [], [])]
    while waiting:
        node, steps, positions = waiting.pop()
        if isinstance(node, dict):
            waiting.extend((value, [*steps, name], positions) for name, value in node.items())
        elif isinstance(node, list):
            waiting.extend((value, [*steps, None], [*positions, at]) for at, value in enumerate(node))
        elif isinstance(node, bool):
            yield steps, positions, "boolean", "true" if node else "false"
        elif isinstance(node, Integer):
            yield steps, positions, "bigint" if len(node) <= 20 and -2 ** 63 <= int(node) < 2 ** 63 else "double", node
        elif node is not None:
            yield steps, positions, "double" if isinstance(node, Fraction) else "string", node


def pointer(steps: list[str | None]) -> str:
    """The JSON Pointer (RFC 6901) of steps, with ``*`` for every place in a list."""
    return "".join("/" + ("*" if step is None else step.replace("~", "~0").replace("/", "~1")) for step in steps)
