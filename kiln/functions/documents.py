"""Rows as documents."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column | str) -> Column:
    """The text as ``map<string,variant>`` when it is exactly one JSON object, else NULL.

    Reading a bare text accepts whatever follows the first value. As the only
    item of a list, anything after the object breaks the list or adds an item,
    unless it closes the list first; such texts must also be the only value of
    an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", _STRICT_JSON)
    value = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "map<string,variant>", _STRICT_JSON)
    may_close_the_list = text.rlike(r"\}\s*\]")
    return F.when((F.size(items) == 1) & (~may_close_the_list | (F.size(value) == 1)), F.get(items, 0))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_object(text: str | None) -> dict | None:
    """The same rule inside Python stages: the object a text holds, or None."""
    try:
        found = json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def row_to_document(columns: Sequence[str]) -> Column:
    """A JSON object of the named columns, in order, NULL fields kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
