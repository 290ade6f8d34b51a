"""Parse JSON Lines text into canonical string fields, keeping every line.

Spark's ``from_json`` rewrites non-string values (``21.50`` becomes ``21.5``, ``NaN``
becomes ``"NaN"``) and accepts trailing junk, so it cannot keep a value's exact JSON
text. This module scans each line with Python's C-accelerated JSON scanner inside an
Arrow-batched pandas UDF: a line parses when it is exactly one JSON object, with optional
surrounding white space and the bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens.
String values are kept decoded and unchanged; any other value keeps its JSON text as it
appears in the line; ``null`` and missing keys give NULL.
"""

from __future__ import annotations

import json
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE = " \t\n\r"
_SCANNER = json.JSONDecoder().scan_once


def _skip(line: str, i: int) -> int:
    n = len(line)
    while i < n and line[i] in _WHITESPACE:
        i += 1
    return i


def _clean(text: str) -> str:
    if text.isascii():
        return text
    # Lone surrogates from escapes such as "\ud800" cannot be encoded as UTF-8.
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


# Numbers and the tokens NaN and Infinity stay the text they were written as.
_SCAN_TEXTS = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=str).scan_once


def _text(value):
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _clean(value)


def read_object(line: str | None, keys) -> list | None:
    """The values of ``keys`` as text for a line holding exactly one JSON object, else None.

    Fast path: the C decoder, whose number and constant hooks keep the exact source text.
    A nested object or array among ``keys`` needs its text as written, so such lines take
    the exact scan of :func:`scan_object`.
    """
    if line is None:
        return None
    line = line.strip(_WHITESPACE)
    try:
        obj, end = _SCAN_TEXTS(line, 0)
    except (ValueError, StopIteration, RecursionError):
        return None
    if end != len(line) or not isinstance(obj, dict):
        return None
    values = [obj.get(k) for k in keys]
    if any(isinstance(v, (dict, list)) for v in values):
        exact = scan_object(line)
        return None if exact is None else [exact.get(k) for k in keys]
    return [_text(v) for v in values]


def scan_object(line: str | None) -> dict | None:
    """Return ``{key: text or None}`` for a line holding exactly one JSON object, else None.

    Every value keeps its JSON text as written; later repeats of a key win, as in Python's
    ``json``.
    """
    if line is None:
        return None
    try:
        i = _skip(line, 0)
        if i >= len(line) or line[i] != "{":
            return None
        out: dict = {}
        i = _skip(line, i + 1)
        if i < len(line) and line[i] == "}":
            end = i + 1
        else:
            while True:
                if i >= len(line) or line[i] != '"':
                    return None
                key, i = scanstring(line, i + 1)
                i = _skip(line, i)
                if i >= len(line) or line[i] != ":":
                    return None
                i = _skip(line, i + 1)
                value, stop = _SCANNER(line, i)
                if value is None:
                    out[key] = None
                elif isinstance(value, str):
                    out[key] = _clean(value)
                else:
                    out[key] = _clean(line[i:stop])
                i = _skip(line, stop)
                if i < len(line) and line[i] == ",":
                    i = _skip(line, i + 1)
                    continue
                if i < len(line) and line[i] == "}":
                    end = i + 1
                    break
                return None
        if _skip(line, end) != len(line):
            return None
        return out
    except (ValueError, StopIteration, IndexError, RecursionError):
        return None


def line_fields_udf(keys: tuple[str, ...], names: tuple[str, ...]):
    """A pandas UDF mapping a line to ``struct<names..., parse_ok>``.

    ``keys[i]`` is the JSON key read into output field ``names[i]``.
    """
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField("parse_ok", T.BooleanType(), False)]
    )

    @F.pandas_udf(schema)
    def parse_lines(lines: pd.Series) -> pd.DataFrame:
        unparsed = [None] * len(keys)
        found = [read_object(line, keys) for line in lines]
        # Built by column: from rows, pandas would take as long as the parsing.
        columns = zip(*(values or unparsed for values in found)) if found else unparsed
        fields = {n: pd.Series(c, dtype=object) for n, c in zip(names, columns)}
        return pd.DataFrame(fields | {"parse_ok": pd.Series([v is not None for v in found], dtype=bool)})

    return parse_lines


def parse_line_fields(line: Column, keys: tuple[str, ...], names: tuple[str, ...]) -> Column:
    """Column of ``struct<names..., parse_ok>`` parsed from a JSON line column."""
    return line_fields_udf(tuple(keys), tuple(names))(line)
