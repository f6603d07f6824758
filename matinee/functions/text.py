"""Strict string parsing. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.numbers import is_finite

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INTEGER = r"\A[+-]?[0-9]++\z"
_PADDING = r"[\x00-\x20]*+"
_DECIMAL = rf"\A{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}\z"
_TOKEN_SEPARATORS = "| \t\n\x0b\x0c\r"


def trim_whitespace(text: Column | str) -> Column:
    """Remove spaces and control characters (U+0000 to U+0020) from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Unlike a cast, this rejects whitespace."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double (``4``, ``4.``, ``.5``, ``4E-1``), allowing surrounding whitespace."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(value), value)


def tokenize_list(text: Column | str) -> Column:
    """Lowercase a pipe-delimited list and split it on pipes and ASCII whitespace.

    Trailing empty tokens are dropped; other empty tokens are kept. An empty string returns one
    empty token. Null or separator-only input returns an empty array.
    """
    trimmed = F.rtrim(F.lower(text), F.lit(_TOKEN_SEPARATORS))
    has_tokens = (F.length(text) == 0) | (trimmed != "")
    empty_array = F.array().cast("array<string>")
    return F.when(has_tokens, F.split(trimmed, f"[{_TOKEN_SEPARATORS}]")).otherwise(
        empty_array
    )
