"""Payloads cut off in the middle: what a JSON array still holds for certain.

The scanner reads a text token by token, and keeps the brackets that are open.  Where the text ends inside a
token, it checks that the token can still be finished.  So it tells a cut array from text that never
was one.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code to Python workers, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"[ \t\n\r]*")
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))'
_STRING = re.compile(rf'"{_CHARACTER}*+"')
_OPEN_STRING = re.compile(rf'"{_CHARACTER}*+(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?')
_NUMBER = re.compile(r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?", re.ASCII)
_OPEN_NUMBER = re.compile(r"-?(?:(?:0|[1-9]\d*)(?:\.\d*|(?:\.\d+)?[eE][+-]?\d*)?)?", re.ASCII)
# Words that are values; the last three are numbers that some encoders write.
_WORDS = ("true", "false", "null", "NaN", "Infinity", "-Infinity")


def repaired_array(text: str | None) -> str | None:
    """The elements of a cut JSON array that can't change however the text goes on, as a whole array.

    None if the text is a whole array already, or if no continuation makes it one.  A number at the very end
    may have more digits and is left out.  A word at the end can only be finished in one way.
    """
    if text is None:
        return None
    end, at = len(text), _SPACE.match(text).end()
    elements: list[str] = []
    open_brackets: list[str] = []
    start, expected = at, "array"  # where the current element starts, and what may come next
    while at < end:
        char = text[at]
        if expected in ("value", "first value", "array") and char in "[{" and (expected != "array" or char == "["):
            if len(open_brackets) == 1:
                start = at
            open_brackets.append(char)
            expected = "first value" if char == "[" else "first key"
            at = _SPACE.match(text, at + 1).end()
            continue
        if char in "]}" and expected in (("comma", "first value") if char == "]" else ("comma", "first key")):
            if {"]": "[", "}": "{"}[char] != open_brackets.pop():
                return None
            at += 1
            if not open_brackets:
                return None  # a whole array, or one with something after it
        elif char == "," and expected == "comma":
            expected = "value" if open_brackets[-1] == "[" else "key"
            at = _SPACE.match(text, at + 1).end()
            continue
        elif char == ":" and expected == "colon":
            expected, at = "value", _SPACE.match(text, at + 1).end()
            continue
        elif expected in ("value", "first value", "key", "first key"):
            if len(open_brackets) == 1:
                start = at
            is_key = "key" in expected
            word = next((w for w in _WORDS if text.startswith(w, at)
                         or (end - at < len(w) and w.startswith(text[at:]) and text[at:] != "-")), None)
            if char == '"':
                token = _STRING.match(text, at)
                if token is None:
                    return _closed(elements) if _OPEN_STRING.fullmatch(text, at) else None
                at = token.end()
            elif is_key:
                return None
            elif word:
                if at + len(word) > end:
                    return _closed([*elements, word] if len(open_brackets) == 1 else elements)
                at += len(word)
            else:
                if _OPEN_NUMBER.fullmatch(text, at):
                    return _closed(elements)
                token = _NUMBER.match(text, at)
                if token is None:
                    return None
                at = token.end()
            if is_key:
                expected, at = "colon", _SPACE.match(text, at).end()
                continue
        else:
            return None
        if len(open_brackets) == 1:
            elements.append(text[start:at])
        expected, at = "comma", _SPACE.match(text, at).end()
    return _closed(elements)


def _closed(elements: list[str]) -> str:
    return f"[{','.join(elements)}]"


@F.pandas_udf(StringType())
def repaired_arrays(texts: pd.Series) -> pd.Series:
    """`repaired_array` for a text column."""
    return texts.map(repaired_array, na_action="ignore")
