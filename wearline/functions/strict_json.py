"""Strict, standards-compliant parsing of a single JSON object member, entirely in the JVM.

By default, ``from_json`` ignores text after the first value, accepts single quotes and NaN, and returns
partial results when some fields have the wrong type.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

# The name is random, so input documents cannot collide with the envelope or spoof it.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

# Matches the opening quote of a string that starts like a number, Infinity, NaN, array or object, even if escaped.
_AMBIGUOUS_STRING = r'"(?=[+\-0-9IN\[{]|\\u00(?i:2b|2d|3[0-9]|49|4e|5b|7b))'
_QUOTED_NUMBER = r'"(-?[0-9][^"]*)"'


def parse_member_strict(
    document: Column, member_name: str, data_type: str, allow_infinity: bool = False
) -> Column:
    """Parse ``member_name``, returning null unless the document is one valid JSON object and the type fully matches.

    The document is wrapped in an array and followed by a sentinel, so trailing text invalidates the envelope.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), document, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{member_name} {data_type}, {_SENTINEL} boolean>>, fault string"
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_infinity),
        "columnNameOfCorruptRecord": "fault",
    }

    def extract_member(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_valid = (
            parsed["fault"].isNull()
            & (size(elements) == 2)
            & get(elements, 1)[_SENTINEL]
        )
        return when(is_valid, get(elements, 0)[member_name])

    # Bind the parsed envelope to a lambda variable so Spark does not reparse it for each reference.
    return transform(array(from_json(envelope, schema, options)), extract_member)[0]


def mark_strings(document: Column) -> Column:
    """Prefix ambiguous strings with ``?`` to distinguish them from other types, as reading them as text drops quotes."""
    return regexp_replace(document, _AMBIGUOUS_STRING, '"?')


def rebuild_json(members: Column) -> Column:
    """Rebuild JSON from a struct of members read as text after :func:`mark_strings`, unquoting the numbers."""
    return regexp_replace(to_json(members), _QUOTED_NUMBER, "$1")
