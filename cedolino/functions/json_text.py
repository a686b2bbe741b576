"""Strict reading of JSON texts into variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The one JSON value that makes up all of ``text``, else null.

    Parsing ignores what follows a value, so the text is parsed as the only
    element of an array and as the value of an object: no text but a single
    value fits both.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"w":'), text, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))
