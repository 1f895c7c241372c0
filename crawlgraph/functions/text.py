"""String and binary column helpers shared by the other function modules."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHAR = "\ufffd"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    A Column referenced twice is duplicated in the query plan, and Spark does not eliminate common subexpressions
    inside lambdas or ``when`` branches. Binding keeps plan size and run time linear for nested expressions. It is
    implemented as an ``aggregate`` over an empty array, so only the initial value and finish function are evaluated.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def replace(text: Column, old: str, new: str = "") -> Column:
    """Replace a literal substring. This operates on bytes, so invalid UTF-8 is preserved."""
    return F.replace(text, F.lit(old), F.lit(new))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the given capture group from every match of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def map_matches(text: Column, pattern: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each match of ``pattern`` in ``text`` and concatenate the results."""
    return F.array_join(
        F.transform(find_all(text, pattern), lambda match: func(match)), ""
    )


def trim_space(text: Column) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_none_of(text: Column, char_class: str) -> Column:
    """Return whether ``text`` has no characters from a regex character class. This is faster than searching for one."""
    return text.rlike(rf"\A(?>[^{char_class}]*)\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_case(text: Column) -> Column:
    """Lowercase text, avoiding ``F.lower`` for ASCII capitals as it takes seconds to load its tables in a new JVM."""
    return F.when(
        text.rlike(r"[^\x00-\x7f](?<!\p{IsLowercase})"), F.lower(text)
    ).otherwise(ascii_lower(text))


def bytes_as_latin1(data: Column) -> Column:
    """Decode bytes as Latin-1 (one character per byte) so that regexes can match individual bytes."""
    return F.decode(data, "ISO-8859-1")


def scrub_utf8(data: Column) -> Column:
    """Convert binary or string data to valid UTF-8, dropping invalid sequences but preserving any existing U+FFFD."""

    def drop_invalid_bytes(text: Column) -> Column:
        # Spark can only replace invalid bytes with U+FFFD, so temporarily escape existing ones with a NUL prefix.
        escaped = replace(replace(text, "\0", "\0z"), REPLACEMENT_CHAR, "\0r")
        cleaned = replace(F.make_valid_utf8(escaped), REPLACEMENT_CHAR)
        restored = replace(replace(cleaned, "\0r", REPLACEMENT_CHAR), "\0z", "\0")
        return F.when(F.is_valid_utf8(text), text).otherwise(restored)

    return bind(data.cast("string"), drop_invalid_bytes)


def unescape_bytes(text: Column, escape: str = "%") -> Column:
    """Convert ``text`` to bytes, decoding each ``escape`` followed by two hex digits as a single byte."""
    escape_pattern = f"(?:{escape}[0-9A-Fa-f]{{2}})++"

    def to_hex(token: Column) -> Column:
        return F.when(
            token.rlike(f"^{escape_pattern}"), replace(token, escape)
        ).otherwise(F.hex(token))

    def unescape_value(value: Column) -> Column:
        hex_digits = map_matches(
            value, f"[^{escape}]+|{escape_pattern}|{escape}", to_hex
        )
        return F.when(value.contains(escape), F.unhex(hex_digits)).otherwise(
            value.cast("binary")
        )

    return bind(text, unescape_value)
