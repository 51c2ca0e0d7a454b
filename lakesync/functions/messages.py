"""Text and JSON helpers for message values.

JSON is parsed with Spark's variant type: ``try_parse_json`` accepts only
well-formed JSON (no single quotes, no truncated text), and the variant keeps
each value's JSON type, so a field can be required to be a string, a number
or a boolean rather than coerced.  All of it runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str = "value") -> Column:
    """A binary message value as UTF-8 text."""
    return _col(value).cast("string")


def embedded_json(text: Column | str) -> Column:
    """The longest part starting with ``{`` and ending with ``}``, line breaks included.

    The empty string when there is none.  Nothing is trimmed or re-encoded.
    """
    return F.regexp_extract(_col(text), r"(?s)\{.*\}", 0)


def json_object(text: Column | str) -> Column:
    """The text parsed as exactly one JSON object (a variant), NULL for anything else.

    The parser stops after the first value, so the text is parsed as the
    first item of a list that its own hash ends: text after the object would
    move or remove the hash.  An object that repeats a name is not valid.
    """
    mark = F.sha2(_col(text), 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    alone = (F.try_variant_get(parsed, "$[1]", "string") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def quoted_numbers(text: Column | str) -> Column:
    """A valid JSON object with the numbers in its fields as strings, so that their text stays as written."""
    # Every string is matched whole, with its colon if it is a name and the number that follows.  The mark
    # cannot occur in JSON; two in a row stand where no number followed.
    token = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*:\s*)?+)(-?[0-9][-+.0-9eE]*+)?+'
    marked = F.regexp_replace(_col(text), token, "$1\u0001$2\u0001")
    return F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')


def field_text(obj: Column, name: str) -> Column:
    """A top-level field as text: a string's text, any other value's JSON text."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _typed_value(v: Column, kind: str) -> Column:
    t = F.schema_of_variant(v)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    if kind in ("float", "double"):
        return F.when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "string").cast(kind))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    raise ValueError(f"unsupported field kind {kind!r}")


def with_typed_fields(
    df: DataFrame, text: Column, fields: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns, ``_obj`` (the parsed object or NULL) and each typed field.

    Built as stacked projections -- parse once, pick each field once, type
    it -- so the optimizer never repeats the expensive parse per field.
    """
    parsed = df.select(*keep, json_object(text).alias("_obj"))
    picked = parsed.select(*keep, "_obj", *[_field(F.col("_obj"), n).alias(f"_f_{n}") for n, _ in fields])
    return picked.select(*keep, "_obj", *[_typed_value(F.col(f"_f_{n}"), k).alias(n) for n, k in fields])
