"""Strict reading of JSON texts.

Spark's parsers ignore whatever follows the first JSON value.  So a text is read
as the first element of an array that ends with the text's own hash: anything
after the value then breaks the syntax or adds elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_elements(text: Column) -> Column:
    """``text`` and its hash as the elements of one array, for :func:`strict_json`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))).try_cast("array<variant>")


def strict_json(elements: Column, text: Column) -> Column:
    """The VARIANT of a text that is exactly one JSON value, else NULL.

    ``elements`` is the column made by :func:`json_elements` of ``text``.
    """
    whole = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, 1), "$", "string") == F.md5(text))
    return F.when(whole, F.get(elements, 0))


#: A number as Spark writes it when it reads one as text.
_NUMBER = r"^-?[0-9]+(\.[0-9]+(E-?[0-9]+)?)?$"


def whole_object(text: Column) -> Column:
    """``text`` if nothing follows its JSON object, else NULL.

    As the first of two elements, the object must be followed by the second.
    """
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, text)


def as_written(value: Column, text: Column, key: str) -> Column:
    """``value``, which ``json_tuple`` read from ``key`` of ``text``, with a
    number's digits as they stand in the text (1.50, not 1.5)."""
    digits = F.regexp_extract(text, rf'(?<!\\)"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}}]', 1)
    same = digits.try_cast("double") == value.try_cast("double")
    # Nested, so that only numbers are searched for in the text.
    return F.when(value.rlike(_NUMBER), F.when(same, digits).otherwise(value)).otherwise(value)
