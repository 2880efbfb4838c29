"""Strict validation and permissive parsing of JSON and XML text.

Spark's parsers stop at the end of the first value and return partial results on error. To reject truncated or
concatenated bodies, a sentinel is appended, which the parser reaches only if everything before it is
well-formed.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    from_xml,
    get,
    lit,
    ltrim,
    regexp_replace,
    size,
    transform,
    when,
)

from tremorline.functions import as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that it cannot collide with the content of a body.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Matches, in order: the prolog, the root tag name, a self-closing root or one with content, any trailing comments,
# and the first unexpected character after them.
_CONTENT_AFTER_XML_ROOT = r"""(?sx)
    \A \x{FEFF}? (?: \s | <\?.*?\?> | <!--.*?--> | <!DOCTYPE[^>]*+> )*+
    < ([^\s/>]++)
    (?: (?: [^>"']++ | "[^"]*+" | '[^']*+' )*+ (?<=/) >
      | (?: [^<]++ | <!\[CDATA\[.*?\]\]> | <!--.*?--> | <(?!/?\1[\s>]) )*+ </\1\s*> )
    (?: \s | <\?.*?\?> | <!--.*?--> )*+
    .
"""


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    The text is wrapped in an array that ends with a sentinel. The sentinel is the second and last element
    only if exactly one complete value precedes it. Objects, the common case, are skipped without being copied.
    """
    wrapped = concat(lit("["), text, lit(f",{_SENTINEL_JSON}]"))

    def ends_with_sentinel(elements: Column, sentinel: object) -> Column:
        return F.slice(elements, 2, 2).eqNullSafe(lit([sentinel]))

    sentinels = from_json(
        wrapped, f"array<struct<{_SENTINEL_KEY}: boolean>>", _STRICT_JSON_OPTIONS
    )[_SENTINEL_KEY]
    is_single_value = ends_with_sentinel(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), _SENTINEL_JSON
    )
    return when(
        as_column(text).startswith("{"), ends_with_sentinel(sentinels, True)
    ).otherwise(is_single_value)


def parse_json_fast_path(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` in a single pass; return null unless the text is one JSON object matching that schema."""
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_JSON}]}}"))
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, unparsed string"

    def extract_if_valid(parsed: Column) -> Column:
        elements = parsed[_SENTINEL_KEY]
        is_valid = (
            (size(elements) == 2)
            & get(elements, 1)[_SENTINEL_KEY]
            & parsed["unparsed"].isNull()
        )
        return when(is_valid, get(elements, 0))

    return _apply_once(
        from_json(
            wrapped,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"},
        ),
        extract_if_valid,
    )


def parse_xml_fast_path(text: Column | str, root: str, fields: str) -> Column:
    """Parse ``fields`` in a single pass; return null unless the XML is well-formed and ends by closing ``root``."""
    with_sentinel = regexp_replace(
        text,
        rf"</{root}>[ \t\r\n]*+\z",
        f"<{_SENTINEL_KEY}>true</{_SENTINEL_KEY}></{root}>",
    )
    parsed = parse_xml(
        with_sentinel, f"{fields}, {_SENTINEL_KEY} boolean, unparsed string"
    )
    return _apply_once(
        parsed,
        lambda document: when(
            document[_SENTINEL_KEY] & document["unparsed"].isNull(), document
        ),
    )


def _apply_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it repeatedly."""
    return transform(array(value), fn)[0]


def parse_json_records(elements: Column, schema: str) -> Column:
    """Parse each element of an ``array<string>`` column as JSON.

    If the array were parsed as ``array<struct>``, one schema mismatch would make the entire array null.
    """
    return transform(elements, lambda element: from_json(element, schema))


def quote_numbers(text: Column | str, key: str) -> Column:
    """Quote the numeric values of ``key`` in JSON text, so that parsing preserves formatting such as ``5.10``."""
    return regexp_replace(text, rf'("{key}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')


def parse_xml(text: Column | str, schema: str) -> Column:
    """Parse the children of the root element, keeping namespace prefixes and ignoring attributes."""
    return from_xml(ltrim(text, lit(_BYTE_ORDER_MARK)), schema, _XML_OPTIONS)


def is_xml(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed XML document."""
    root_is_complete = parse_xml(text, "unparsed string")["unparsed"].isNull()
    return root_is_complete & ~as_column(text).rlike(_CONTENT_AFTER_XML_ROOT)
