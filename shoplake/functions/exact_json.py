"""JSON decoding that keeps to the text: one whole object per value, and
numbers as they were written.

The module is pickled by value, so Python workers need only the standard
library and pandas, not this package.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def one_object(text: str, schema: str) -> Column:
    """Decode a column that must hold exactly one JSON object; anything else,
    also text after the object or quotes that JSON doesn't know, gives null.

    The decoder stops after the first value of a text, so the text is decoded
    as the only element of an array.  The outer array has it decoded once, however
    often the result is looked at.
    """
    rows = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(rows), lambda decoded: F.when(F.size(decoded) == 1, decoded[0]))[0]


class _Number(str):
    """The text of a JSON number."""


def _text(value) -> str:
    """A JSON value as text, with every number as it was written."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_text(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _whole(text: str) -> str:
    """Half a surrogate pair is no character: ``?`` takes its place, as in the
    JVM's decoder."""
    return text.encode("utf-8", "replace").decode()


def _image_text(img):
    if not isinstance(img, dict):
        return {}
    return {_whole(k): _whole(v if isinstance(v, str) else _text(v)) for k, v in img.items() if v is not None}


def decode_images(values: pd.Series) -> pd.DataFrame:
    """``before``/``after`` images as dicts of key to text with JSON nulls
    omitted and every number's text kept exactly as written."""
    before, after = [], []
    for text in values:
        try:
            obj = json.loads(text, parse_float=_Number, parse_int=_Number)
        except (TypeError, ValueError):
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        before.append(_image_text(obj.get("before")))
        after.append(_image_text(obj.get("after")))
    return pd.DataFrame({"before": before, "after": after})


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
