"""Strict JSON validation (RFC 8259: one value, optional white space around it)."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def strict_decoder() -> json.JSONDecoder:
    """A decoder that rejects ``NaN``/``Infinity`` and control characters in strings.

    Numbers stay text, as Python refuses to convert very long ones."""
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=str, parse_float=str, strict=True)


_TOKEN = re.compile(
    r'''[ \t\r\n]*(?:([\[\]{},:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'''
    r'''|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)'''
)


def is_deep_json(text: str) -> bool:
    """True when ``text`` is one JSON value, nested to any depth (the decoder recurses)."""
    at, open_, before = 0, [], ""  # the containers around this place, and what came last in it
    while match := _TOKEN.match(text, at):
        at = match.end()
        mark, string = match[1], match[2]
        inside = open_[-1] if open_ else ""
        if mark in ("]", "}"):
            if inside != ("[" if mark == "]" else "{") or before not in ("value", "open"):
                return False
            open_.pop()
            before = "value"
        elif mark == ",":
            if not inside or before != "value":
                return False
            before = ","
        elif mark == ":":
            if before != "key":
                return False
            before = ":"
        elif inside == "{" and before in ("open", ","):
            if not string:
                return False
            before = "key"
        elif before not in ("", "open", ",", ":"):
            return False
        elif mark:
            open_.append(mark)
            before = "open"
        else:
            before = "value"
    return before == "value" and not open_ and at == len(text)


def is_json(data: bytes, decoder: json.JSONDecoder | None = None) -> bool:
    """True when ``data`` is valid UTF-8 holding exactly one JSON value.

    ``NaN``/``Infinity``, a byte-order mark, control characters inside strings and anything
    after the value other than space, tab, CR or LF make it invalid; empty text is invalid.
    """
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return False
    if text.startswith("\ufeff"):
        return False
    stripped = text.strip(" \t\r\n")
    if not stripped:
        return False
    try:
        _, end = (decoder or strict_decoder()).raw_decode(stripped)
    except RecursionError:
        return is_deep_json(stripped)
    except ValueError:
        return False
    return end == len(stripped)


def _is_json_array(values: pa.Array) -> pa.Array:
    decoder = strict_decoder()
    return pa.array(
        [None if v is None else is_json(v, decoder) for v in values.to_pylist()], type=pa.bool_()
    )


_is_json_udf = F.arrow_udf(_is_json_array, T.BooleanType())


def is_json_text(col):
    """Boolean column: the bytes are one valid JSON value (null for null)."""
    return _is_json_udf(F.col(col) if isinstance(col, str) else col)
