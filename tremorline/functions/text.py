"""String normalization for codes, names and manually entered lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    split,
    substring,
    transform,
    upper,
    when,
)

from tremorline.functions import as_column

# The characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation that marks a word boundary in a name. Apostrophes and digits are not delimiters.
WORD_DELIMITERS = r'[](){}/|\<>!?@"^#$&~_,.:;*%+-'


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase the text to normalize codes and actors for comparison."""
    # Nearly all codes start and end with a letter, and checking for that is four times faster than trimming.
    first = F.ascii(text)
    last = F.ascii(substring(text, -1, 1))
    is_trimmed = (least(first, last) > ord(" ")) & (greatest(first, last) <= ord("~"))
    return upper(when(is_trimmed, as_column(text)).otherwise(trimmed(text)))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def sql_literal(value: str | float) -> str:
    """Format a Spark SQL literal. Strings are escaped to printable ASCII, which any catalog stores unchanged."""
    if not isinstance(value, str):
        return str(value)
    return (
        "'"
        + re.sub(
            r"[\x00-\x1f\x7f-\uffff'\\$]",
            lambda match: f"\\u{ord(match[0]):04x}",
            value,
        )
        + "'"
    )


def clean_code_sql(text: str) -> str:
    """Return the SQL equivalent of ``clean_code``, for use in a catalog view."""
    is_trimmed = f"ascii({text}) BETWEEN 33 AND 126 AND ascii(right({text}, 1)) BETWEEN 33 AND 126"
    return f"upper(if({is_trimmed}, {text}, btrim({text}, {sql_literal(WHITESPACE)})))"


def title_case_sql(text: str) -> str:
    """Return SQL that title-cases the text. Unlike Spark's initcap, it also treats punctuation as a word boundary."""
    word_start = sql_literal(rf"(?U)(?<=[\s{re.escape(WORD_DELIMITERS)}])")
    words = f"transform(split({text}, {word_start}), word -> upper(left(word, 1)) || lower(substr(word, 2)))"
    return f"if({text} RLIKE '[^A-Za-z ]', array_join({words}, ''), initcap({text}))"


def list_entries(text: Column | str) -> Column:
    """Split a comma-separated list into its distinct, trimmed, non-empty entries."""
    return array_remove(array_distinct(transform(split(text, ","), trimmed)), "")
