"""Typed access to top-level fields of a JSON payload held as text.

The payload is parsed once into a struct of the wanted fields.  Text fields keep a JSON
string exactly as written and a number or boolean as its JSON text; objects, arrays,
JSON null and absent keys give NULL.  Number fields take JSON numbers and booleans
(``true`` is 1, ``false`` 0); a JSON string such as ``"1"`` is not a number.  If a key is
repeated, its last value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false"}


def marked_array(text: Column) -> Column:
    """``text`` in a JSON array, before a number that follows from it.

    Spark's JSON parsers stop after the first value and ignore what follows.  In this array
    the number is the second element only if ``text`` is one whole JSON value.
    """
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))


def is_whole_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; keys may repeat."""
    parts = F.from_json(marked_array(text), "array<string>", STRICT_JSON)
    whole = F.get(parts, F.lit(1)) == F.xxhash64(text).cast("string")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def parse_payload(text: Column | str, texts: Sequence[str], numbers: Sequence[str] = ()) -> Column:
    """The named top-level fields of a JSON object, unread; NULL unless ``text`` is one whole object."""
    col = F.col(text) if isinstance(text, str) else text
    fields = ", ".join([*(f"{name} string" for name in texts), *(f"{name} variant" for name in numbers)])
    return F.when(is_whole_object(col), F.from_json(col, fields, STRICT_JSON))


def _top_level(text: Column) -> Column:
    """The keys and plain values of a JSON object, without its string values and what lies in inner containers."""
    string = r'"(?:[^"\\]|\\.)*+"'
    bare = F.regexp_replace(F.regexp_replace(text, rf"({string}\s*:)|{string}", "$1"), r"^\s*\{|\}\s*$", "")
    containers = F.length(bare) - F.length(F.translate(bare, "{[", ""))
    innermost = lambda rest, _: F.regexp_replace(rest, r"[{\[][^{}\[\]]*+[}\]]", "null")
    return F.aggregate(F.sequence(F.lit(0), containers), bare, innermost)


def text_field(payload: Column, key: str, text: Column) -> Column:
    """A top-level field as text: strings verbatim, scalars as JSON text, containers NULL.

    Only a value that looks like a container or a fraction is read again from ``text``: to see
    whether it was a string, and for the spelling of a fraction, which parsing loses. An absent
    field is never looked for again.
    """
    value = payload[key]
    is_string = F.schema_of_variant(F.from_json(text, f"{key} variant", STRICT_JSON)[key]) == "STRING"
    spelled = F.regexp_extract_all(_top_level(text), F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return (F.when(value.isNull() | ~value.rlike(r"^(?:[{\[]|-?[0-9]+(?=[.eE])[0-9.eE+-]*$)"), value).when(is_string, value)
            .when(~value.rlike(r"^[{\[]"), F.coalesce(F.try_element_at(spelled, F.lit(-1)), value)))


def number_field(payload: Column, key: str) -> Column:
    """A top-level field as a double when it is a JSON number or boolean, else NULL."""
    value = F.try_variant_get(payload[key], "$", "double")
    return F.when(value.isNotNull() & (F.schema_of_variant(payload[key]) != F.lit("STRING")), value)
