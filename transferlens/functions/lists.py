"""Lists stored as loosely formatted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_list(text: Column) -> Column:
    """Text to a list of strings, whatever form it was stored in.

    Null or empty text gives []. A JSON array gives its elements (strings
    unquoted, other values as JSON text). Other valid JSON gives a one-element
    list (a JSON string unquoted). Anything else is split on commas, pieces
    trimmed and blanks dropped.
    """
    # Wrapped in brackets so that only text that is exactly one JSON value
    # parses ("6 transfers ..." must not read as the number 6).
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.coalesce(F.size(F.try_variant_get(wrapped, "$", "array<variant>")), F.lit(0)) == 1
    v = F.when(one, F.try_variant_get(wrapped, "$[0]", "variant"))
    kind = F.schema_of_variant(v)
    as_array = F.try_variant_get(v, "$", "array<variant>")
    elem_text = lambda e: F.when(
        F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")
    ).otherwise(F.to_json(e))
    from_array = F.transform(as_array, elem_text)
    single = F.array(
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    )
    pieces = F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(v.isNotNull() & kind.startswith("ARRAY"), from_array)
        .when(v.isNotNull(), single)
        .otherwise(pieces)
    )
