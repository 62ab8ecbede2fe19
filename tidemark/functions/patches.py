"""Changes of single fields, applied to a JSON document."""

from __future__ import annotations

import json

SET, REMOVE, CUT = 0, 1, 2
"""Kinds of field changes: a new value, a removal, and an array cut to a size."""


def _child(node, name: str):
    if isinstance(node, dict):
        return node.get(name)
    return node[int(name)] if isinstance(node, list) and name.isdecimal() and int(name) < len(node) else None


def _put(node, name: str, value) -> None:
    if isinstance(node, dict):
        node[name] = value
    elif name.isdecimal():
        node.extend([None] * (int(name) + 1 - len(node)))
        node[int(name)] = value


def change_field(document: dict, kind: int, path: str, size: int | None, value) -> None:
    """Apply one change in place. Dots part the names of a path, and numbers index arrays.

    What is missing on the way to a new value becomes an object. Removing an array's element
    leaves null in its place, so that the others keep theirs.
    """
    *parents, name = path.split(".")
    node = document
    for parent in parents:
        child = _child(node, parent)
        if not isinstance(child, (dict, list)):
            if kind != SET:
                return
            child = {}
            _put(node, parent, child)
        node = child
    if kind == SET:
        _put(node, name, value)
    elif kind == CUT:
        if isinstance(_child(node, name), list):
            del _child(node, name)[size:]
    elif isinstance(node, dict):
        node.pop(name, None)
    elif _child(node, name) is not None:
        node[int(name)] = None


def patched(document: str, changes: list[dict]) -> str:
    """The document's JSON text after changes (kind, path, size and a JSON value), in their order."""
    whole = json.loads(document)
    for c in changes:
        change_field(whole, c["kind"], c["path"], c["size"], None if c["value"] is None else json.loads(c["value"]))
    return json.dumps(whole, ensure_ascii=False)
