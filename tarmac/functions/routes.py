"""Route text to a list of segment ids.

Feeds deliver routes as a JSON array, a comma-separated list, or blank text.
The rule, after trimming spaces, tabs and line breaks:

* NULL or empty gives an empty list;
* text in square brackets must be a JSON array of strings and numbers; it
  gives the elements in order, repeats kept, strings unescaped and numbers
  exactly as written;
* any other text is split on commas, each item trimmed, empty items dropped;
* bracketed text that is not such an array, and text in braces, is rejected.

Everything is a built-in expression, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.columns import col_, strip_ws

# Repeated groups are possessive: they neither backtrack nor recurse, so a route may be of any length.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_ELEMENT = f"(?:{_STRING}|{_NUMBER})"
_WS = r"[ \t\r\n]*+"
JSON_ARRAY_OF_SCALARS = f"^\\[{_WS}(?:{_ELEMENT}{_WS}(?:,{_WS}{_ELEMENT}{_WS})*+)?+\\]$"
_TOKEN = f"({_STRING}|{_NUMBER})"


def route_parts(raw) -> tuple[Column, Column]:
    """Return ``(route, rejected)`` expressions for a raw route text column."""
    text = strip_ws(col_(raw))
    bracketed = text.startswith("[") & text.endswith("]")
    braced = text.startswith("{") & text.endswith("}")
    parsed = F.from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    valid_array = text.rlike(JSON_ARRAY_OF_SCALARS) & parsed.isNotNull()
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)
    as_written = F.zip_with(parsed, tokens,
                            lambda p, t: F.when(t.startswith('"'), p).otherwise(t))
    split_items = F.filter(F.transform(F.split(text, ","), lambda s: strip_ws(s)),
                           lambda s: s != "")
    rejected = F.coalesce((bracketed & ~valid_array) | braced, F.lit(False))
    empty = F.array().cast("array<string>")
    route = (F.when(text.isNull() | (text == ""), empty)
             .when(rejected, F.lit(None).cast("array<string>"))
             .when(bracketed, as_written)
             .otherwise(split_items))
    return route, rejected


def normalize_route(raw) -> Column:
    """The route list; NULL for rejected text."""
    return route_parts(raw)[0]


def route_or_empty(raw) -> Column:
    """The route list, with rejected text listing nothing (as the reports read routes)."""
    return F.coalesce(normalize_route(raw), F.array().cast("array<string>"))
