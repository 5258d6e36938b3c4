"""JSON document helpers built on Spark's variant type.

Documents are parsed once with ``try_parse_json``: malformed text gives
null, and a repeated key keeps its last value (the session setting
``spark.sql.variant.allowDuplicateKeys``). Top-level members are read as a
``map<string, variant>``, which keeps a JSON null apart from an absent key.
The parser takes texts nested up to 998 levels deep; deeper ones count as
malformed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, MapType, StringType


def parse(doc: Column) -> Column:
    """Variant of a JSON text; null when the text is not valid JSON.

    The parser ignores what follows a value, so the text is read as the first
    element of an array that ends with the text's own hash, which no text can
    hold by design.
    """
    own = F.xxhash64(doc)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), doc, F.lit(","), own.cast("string"), F.lit("]"))),
                             "$", "array<variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "bigint") == own)
    return F.when(whole, F.get(pair, F.lit(0)))


def is_object(value: Column) -> Column:
    """True when a parsed document is a JSON object."""
    return F.schema_of_variant(value).startswith("OBJECT")


def members(value: Column) -> Column:
    """Top-level members of an object as map<string, variant>; null otherwise."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def field(value: Column, name: str, type_: str) -> Column:
    """A top-level field converted to a Spark type; null if missing or unconvertible."""
    return F.try_variant_get(value, f"$['{name}']", type_)


def checked_field(value: Column, name: str, type_: str, form: str) -> Column:
    """A top-level field whose text, without padding, has the given form, converted; else null."""
    text = F.trim(field(value, name, "string"))
    return F.when(text.rlike(form), text.try_cast(type_))


def has_member(value: Column, name: str) -> Column:
    """Whether an object has a top-level member ``name`` (a JSON null counts).

    Null when the value is not an object.
    """
    return F.array_contains(F.map_keys(members(value)), F.lit(name))


class _Raw(str):
    """A number kept as its JSON text."""


def _number(text: str) -> _Raw:
    """The exact value without needless zeros; an exponent only where many zeros would follow or lead.

    Works on the text alone, so numbers of any size keep their value.
    """
    mantissa, _, power = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    kept = (whole + fraction).lstrip("0")
    if not kept:
        return _Raw("0")
    if len(power) > 4000:
        # Too long an exponent to be read as an integer.
        return _Raw(text)
    exponent = int(power or 0) - len(fraction)
    exponent += len(kept) - len(kept := kept.rstrip("0"))
    point = len(kept) + exponent
    if exponent > 20 or point < -5:
        out = kept[0] + ("." + kept[1:] if kept[1:] else "") + f"e{point - 1}"
    elif exponent >= 0:
        out = kept + "0" * exponent
    else:
        out = (kept[:point] or "0") + "." + kept[point:] if point > 0 else "0." + "0" * -point + kept
    return _Raw("-" * text.startswith("-") + out)


def _written(value, indent: str = "", ordered: bool = True) -> str:
    """The JSON text of a parsed value, of any depth; with ``indent``, a line for each member and element."""
    out: list[str] = []
    # Open objects and arrays: their members left to write, and how they end.
    opened: list[tuple[Iterator, str]] = []

    def write(item) -> None:
        if item and isinstance(item, dict):
            out.append("{")
            opened.append((iter(sorted(item.items()) if ordered else item.items()), "}"))
        elif item and isinstance(item, list):
            out.append("[")
            opened.append((iter(item), "]"))
        else:
            out.append(str(item) if isinstance(item, _Raw) else json.dumps(item, ensure_ascii=False))

    write(value)
    while opened:
        members, end = opened[-1]
        first = out[-1] in ("{", "[")
        for item in members:
            out.append("" if first else ",")
            if indent:
                out.append("\n" + indent * len(opened))
            if end == "}":
                name, item = item
                out.append(json.dumps(name, ensure_ascii=False) + (": " if indent else ":"))
            write(item)
            break
        else:
            opened.pop()
            if indent:
                out.append("\n" + indent * len(opened))
            out.append(end)
    # Half of a surrogate pair has no UTF-8 form and stays an escape.
    return "".join(out).encode("utf-8", "backslashreplace").decode()


def canonical_text(text: str | None) -> str | None:
    """A valid JSON text with sorted keys, no white space and exact numbers."""
    if text is None:
        return None
    return _written(json.loads(text, parse_int=_number, parse_float=_number))


@pandas_udf(StringType())
def canonical(texts: pd.Series) -> pd.Series:
    """Canonical form of valid JSON texts, in Arrow batches."""
    return texts.map(canonical_text)


def _exact_value(text: str):
    return json.loads(text, parse_int=_Raw, parse_float=_Raw)


@pandas_udf(MapType(StringType(), StringType()))
def member_texts(texts: pd.Series) -> pd.Series:
    """JSON text of every top-level member of JSON objects, numbers kept verbatim."""
    return texts.map(lambda t: None if t is None else {k: _written(v) for k, v in _exact_value(t).items()})


@pandas_udf(StringType())
def replace_members(texts: pd.Series, names: pd.Series, values: pd.Series) -> pd.Series:
    """JSON objects with the named top-level members replaced whole by, or added as, the given JSON texts."""
    def one(text, keys, new):
        if text is None:
            return None
        return _written(_exact_value(text) | dict(zip(keys, map(_exact_value, new))))

    return pd.Series([one(*row) for row in zip(texts, names, values)], dtype=object)


def pretty_text(text: str | None) -> str | None:
    """Indent a valid JSON text by four spaces per level, numbers kept verbatim."""
    if text is None:
        return None
    return _written(_exact_value(text), indent="    ", ordered=False)


@pandas_udf(StringType())
def pretty(texts: pd.Series) -> pd.Series:
    """Arrow-batched pretty printer for canonical JSON texts."""
    return texts.map(pretty_text)


def _repeats_key(text: str | None) -> bool | None:
    if text is None:
        return None
    found = False

    def hook(pairs):
        nonlocal found
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            found = True
        return None

    try:
        json.loads(text, object_pairs_hook=hook)
    except ValueError:
        return None
    return found


@pandas_udf(BooleanType())
def repeats_key(texts: pd.Series) -> pd.Series:
    """Whether any object in a JSON text, at any depth, repeats a member name."""
    return texts.map(_repeats_key)
