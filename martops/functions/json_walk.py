"""Pure-Python walk of one JSON document, run inside Arrow-batched UDFs.

An event object is flattened into bare key names in document order, depth
first: each key yields its whole value, and when that value is an object its
own keys follow before the next sibling. Arrays are not entered. The last
occurrence of a name wins unless ``precedence='top'``, where the shallowest
(then first) occurrence wins. Values are re-encoded with Python's default
``json.dumps`` (separators ``', '`` and ``': '``, non-ASCII escaped), the text
form the loaded event table stores.
"""

from __future__ import annotations

import json
import re


class JsonObject(dict):
    """A parsed object that remembers all its pairs, repeated keys too."""

    def __init__(self, pairs: list) -> None:
        super().__init__(pairs)
        self.pairs = pairs


def pairs_of(value: dict):
    """An object's pairs in text order."""
    return value.pairs if isinstance(value, JsonObject) else value.items()


class _Number(str):
    """A number as its text."""


def json_text(value) -> str:
    """JSON text of a value parsed by ``item_texts``."""
    if isinstance(value, JsonObject):
        return "{" + ", ".join(f"{json.dumps(k)}: {json_text(v)}" for k, v in value.pairs) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value)


_LONG_NUMBER = re.compile(r"\d{4000}")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _whole_number(text: str):
    """An integer; one too long for Python to convert stays as its text."""
    return _Number(text) if _LONG_NUMBER.search(text) else int(text)


def _writer(text: str | None):
    """How to write values of a text: numbers that were kept as text need the slower way."""
    return json_text if _LONG_NUMBER.search(text or "") else json.dumps


def _parse(text: str | None, **numbers):
    """The parsed text; None for a text that is no JSON or nested too deeply to be read."""
    try:
        return json.loads(text or "", object_pairs_hook=JsonObject, parse_constant=_no_constant, **numbers)
    except (ValueError, RecursionError):
        return None


def _items(page) -> list | None:
    items = page.get("items") if isinstance(page, JsonObject) else None
    return items if isinstance(items, list) else None


def item_texts(body: str | None) -> list[str] | None:
    """The entries of a page body's ``items`` as JSON texts; None unless the body is one JSON object with such an array."""
    items = _items(_parse(body, parse_int=_Number, parse_float=_Number))
    try:
        return None if items is None else [json_text(item) for item in items]
    except RecursionError:
        return None


def walk_pairs(obj: dict):
    """Yield (name, value, depth) for every key at any depth, pre-order."""
    stack = [(iter(pairs_of(obj)), 0)]
    while stack:
        items, depth = stack[-1]
        nxt = next(items, None)
        if nxt is None:
            stack.pop()
            continue
        key, value = nxt
        yield key, value, depth
        if isinstance(value, dict):
            stack.append((iter(pairs_of(value)), depth + 1))


def flatten(doc, precedence: str = "last", fields: frozenset | None = None, text=json.dumps) -> tuple[bool, list[str] | None, list[str] | None]:
    """Flatten one parsed value; see ``flatten_text``. ``fields`` names the only ones wanted, ``text`` writes values."""
    if not isinstance(doc, dict):
        return False, None, None
    flat: dict = {}
    depths: dict = {}
    for key, value, depth in walk_pairs(doc):
        if fields is not None and key not in fields:
            continue
        if precedence == "last" or depth < depths.get(key, depth + 1):
            depths[key] = depth
            flat[key] = value
    # Half of a surrogate pair is no text outside JSON.
    names = [k if k.isascii() else k.encode("utf-8", "replace").decode() for k in flat]
    if len(set(names)) < len(names):
        flat = dict(zip(names, flat.values(), strict=True))
        names = list(flat)
    return True, names, [text(v) for v in flat.values()]


def flatten_text(text: str | None, precedence: str = "last"):
    """Flatten one JSON text.

    Returns (is_object, names, values): ``is_object`` is False when the text
    is NULL, not JSON, or not a JSON object; then names and values are None.
    """
    try:
        return flatten(_parse(text, parse_int=_whole_number), precedence, text=_writer(text))
    except RecursionError:
        return False, None, None


def page_events(body: str | None, precedence: str = "last", fields: frozenset | None = None) -> list[tuple] | None:
    """Every entry of a page body's ``items``, flattened; None as for ``item_texts``."""
    items, write = _items(_parse(body, parse_int=_whole_number)), _writer(body)
    try:
        return None if items is None else [flatten(item, precedence, fields, write) for item in items]
    except RecursionError:
        return None
