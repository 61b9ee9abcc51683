"""Strict parsing of text fields.

Spark's casts are too permissive for a validated load: they accept ``1d``, ``nan`` and control
characters around a number. These expressions return null for anything but plain ASCII numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from pairscope.functions.vectors import is_finite

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
# For strings limited to these characters, the cast succeeds only on valid decimal numbers.
_DECIMAL_CHARS_PATTERN = r"\A[0-9.eE+\- ]*+\z"


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters don't re-evaluate it.

    The optimizer inlines a projected expression into every predicate that uses it, but it
    doesn't push those predicates down past a generator.
    """
    return explode(array(value))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse ASCII digits with optional sign and space padding; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional exponent and space padding; null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_CHARS_PATTERN) & is_finite(value), value)


def parse_decimals(texts: Column, type_name: str = "double") -> Column:
    """Parse an array of decimal strings. The result passes ``all_finite`` only if all are valid."""
    has_valid_chars = array_join(texts, "").rlike(_DECIMAL_CHARS_PATTERN)
    return when(has_valid_chars, texts.try_cast(f"array<{type_name}>"))


def split_plain(line: Column, delimiter: str = "\t") -> Column:
    """Split a line on ``delimiter``, keeping trailing empty fields."""
    return split(line, _escape_regex_char(delimiter), -1)


def split_quoted(line: Column, delimiter: str = "\t", quote: str = '"') -> Column:
    """Split a line of optionally quoted fields, where embedded quotes are escaped by doubling.

    Only a quote at the start of a field opens quoting, and backslashes are literal. Returns
    null if a quoted field is unterminated or if text follows its closing quote.
    """
    sep_re = _escape_regex_char(delimiter)
    quote_re = _escape_regex_char(quote)
    quoted_field_re = (
        f"{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re}"
    )
    field_re = f"({quoted_field_re}|(?!{quote_re})[^{sep_re}]*+){sep_re}"
    terminated = concat(line, lit(delimiter))

    def unquote(text: Column) -> Column:
        inner = substring(text, 2, length(text) - 2)
        unescaped = replace(inner, lit(quote * 2), lit(quote))
        return when(text.startswith(quote), unescaped).otherwise(text)

    fields = transform(regexp_extract_all(terminated, lit(field_re), 1), unquote)
    well_formed = terminated.rlike(rf"\A(?:{field_re})++\z")
    return when(~line.contains(quote), split_plain(line, delimiter)).when(
        well_formed, fields
    )


def quote_if_needed(text: Column, delimiter: str = "\t", quote: str = '"') -> Column:
    """Quote and escape ``text`` where needed so that it round-trips through ``split_quoted``."""
    escaped = replace(text, lit(quote), lit(quote * 2))
    needs_quotes = text.contains(delimiter) | text.contains(quote)
    return when(needs_quotes, concat(lit(quote), escaped, lit(quote))).otherwise(text)


def _escape_regex_char(character: str) -> str:
    """Escape a character for use in a Java regex, inside or outside a character class."""
    return character if character.isalnum() else f"\\{character}"
