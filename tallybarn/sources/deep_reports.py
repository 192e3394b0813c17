"""Flatten the rare report that exceeds the nesting limit of Spark's JSON parser into an equivalent shallow one."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_JSON_TOKEN_PATTERN = re.compile(
    r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++', re.DOTALL
)


def shallow_report(body: str) -> str:
    """Flatten a report below its first two levels, wrapping each deeper leaf in a section with its inherited headers.

    A body that is not valid JSON is returned unchanged.
    """
    try:
        report = _parse_json_iteratively(body)
    except ValueError:
        return body

    def build_top_level_section(node: object) -> dict:
        header = _resolve_header(node, {})
        children = [
            _build_section(child, _flatten_section(child, header))
            for child in _get_children(node)
        ]
        return _build_section(node, children)

    return json.dumps(
        {
            "Rows": {
                "Row": [build_top_level_section(node) for node in _get_children(report)]
            }
        }
    )


def _parse_json_iteratively(text: str) -> object:
    """Parse JSON without recursion, one container at a time, with nested containers replaced by references."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def resolve_reference(value: object) -> object:
        return containers[int(value[0])] if isinstance(value, list) else value

    def parse(tokens: list[str]) -> object:
        return json.loads(
            "".join(tokens),
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )

    containers, stack = [], [[]]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            parsed = parse(stack.pop())
            is_list = isinstance(parsed, list)
            containers.append(
                list(map(resolve_reference, parsed))
                if is_list
                else {key: resolve_reference(parsed[key]) for key in parsed}
            )
            stack[-1].append(f"[{len(containers) - 1}]")
    if len(stack) > 1:
        raise ValueError("a container is not closed")
    return resolve_reference(parse(stack[0]))


def _get_field(node: object, *path: str, kind: type) -> object:
    for name in path:
        node = node.get(name) if isinstance(node, dict) else None
    return node if isinstance(node, kind) else None


def _cell(cell: object) -> dict | None:
    return (
        {name: _get_field(cell, name, kind=str) for name in ("value", "id")}
        if isinstance(cell, dict)
        else None
    )


def _get_header_cell(node: object) -> dict | None:
    return _cell(
        next(iter(_get_field(node, "Header", "ColData", kind=list) or []), None)
    )


def _resolve_header(node: object, parent_header: dict) -> dict:
    """Return the nearest header's value and the nearest non-empty header id."""
    header = _get_header_cell(node)
    return (
        {"value": header["value"], "id": header["id"] or parent_header.get("id")}
        if header
        else parent_header
    )


def _is_leaf(node: object) -> bool:
    return _get_field(node, "type", kind=str) == "Data"


def _get_children(node: object) -> list:
    return [] if _is_leaf(node) else _get_field(node, "Rows", "Row", kind=list) or []


def _build_section(node: object, children: Iterator[dict] | list[dict]) -> dict:
    if _is_leaf(node):
        return {
            "type": "Data",
            "ColData": [
                _cell(cell) for cell in _get_field(node, "ColData", kind=list) or []
            ],
        }
    return {
        "Header": {"ColData": [_get_header_cell(node)]},
        "Rows": {"Row": list(children)},
    }


def _flatten_section(section: object, parent_header: dict) -> Iterator[dict]:
    stack = [(section, parent_header)]
    while stack:
        node, header = stack.pop()
        if _is_leaf(node):
            yield {
                "Header": {"ColData": [header]},
                "Rows": {"Row": [_build_section(node, [])]},
            }
        else:
            resolved_header = _resolve_header(node, header)
            stack.extend(
                (child, resolved_header) for child in reversed(_get_children(node))
            )
