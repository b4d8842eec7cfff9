"""The exact JSON text of single results in a response body.

Spark's JSON functions write numbers anew and lose digits beyond a double.
These helpers only find where each result starts and ends, so all other text
stays as it was.  They are meant for the few bodies that a request names.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")
# Numbers stay text: they are skipped, and very long ones would not convert.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str)


def _next(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def result_spans(body: str) -> list[tuple[int, int]]:
    """Start and end of each element of ``results`` in a readable JSON object."""
    spans: list[tuple[int, int]] = []
    at = _next(body, _next(body, 0) + 1)
    while body[at] != "}":
        name, at = _DECODER.raw_decode(body, at)
        at = _next(body, _next(body, at) + 1)
        if name == "results" and body[at] == "[":
            spans = []
            at = _next(body, at + 1)
            while body[at] != "]":
                end = _DECODER.raw_decode(body, at)[1]
                spans.append((at, end))
                at = _next(body, end)
                at = _next(body, at + 1) if body[at] == "," else at
            at += 1
        else:
            at = _DECODER.raw_decode(body, at)[1]
        at = _next(body, at)
        at = _next(body, at + 1) if body[at] == "," else at
    return spans


def _without(body: str | None, positions) -> str | None:
    if body is None:
        return None
    spans = result_spans(body)
    for position in sorted(positions, reverse=True):
        start, end = spans[position]
        body = f"{body[:start]}{{}}{body[end:]}"
    return body


def without_results(body: Column, positions: Column) -> Column:
    """The body with the results at the given positions (from 0) turned into ``{}``; NULL stays NULL."""
    @F.pandas_udf("string")
    def emptied(bodies: pd.Series, chosen: pd.Series) -> pd.Series:
        return pd.Series([_without(b, c) for b, c in zip(bodies, chosen)], dtype=object)
    return emptied(body, positions)


def result_at(body: Column, position: Column) -> Column:
    """The text of the result at a position (from 0)."""
    @F.pandas_udf("string")
    def picked(bodies: pd.Series, chosen: pd.Series) -> pd.Series:
        return pd.Series([b[slice(*result_spans(b)[c])] for b, c in zip(bodies, chosen)], dtype=object)
    return picked(body, position)
