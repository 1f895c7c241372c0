"""Native Spark expressions that decode HTML entities according to the WHATWG rules."""

from __future__ import annotations

import json
from collections.abc import Iterable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.functions.text import REPLACEMENT_CHAR, bind, map_matches

# Names that are also valid without a semicolon, sorted longest first so the regex prefers the longest match.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY_PATTERN = f"&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"

# Spark map lookups are linear scans, so the HTML 4 names, which are the most common, come first.
_ENTITY_NAMES = sorted(
    html5, key=lambda name: name2codepoint.get(name.rstrip(";"), 0x110000)
)

# Numeric entities in the C1 range map to the corresponding windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_C1_REPLACEMENTS = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char for char in _C1_CONTROLS
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in a single pass.

    In an attribute, a name without a semicolon is left unchanged when followed by ``=``, a letter or a digit,
    which preserves query strings such as ``?a=1&copy=2``.
    """
    legacy_pattern = (
        _LEGACY_ENTITY_PATTERN + "(?![A-Za-z0-9=])"
        if in_attribute
        else _LEGACY_ENTITY_PATTERN
    )
    token_pattern = (
        f"[^&]+|&[A-Za-z0-9]++;|&#[0-9]+;?|&#[xX][0-9A-Fa-f]+;?|{legacy_pattern}|&"
    )

    def decode_token(token: Column) -> Column:
        candidates = [F.try_element_at(_table(_ENTITY_NAMES), token)]
        if not in_attribute:
            prefix = F.try_element_at(
                _table(_LEGACY_ENTITY_NAMES),
                F.regexp_extract(token, _LEGACY_ENTITY_PATTERN, 0),
            )
            candidates.append(
                F.concat(prefix, F.regexp_replace(token, _LEGACY_ENTITY_PATTERN, ""))
            )
        return (
            F.when(~token.startswith("&") | (token == "&"), token)
            .when(
                token.startswith("&#"),
                bind(_parse_code_point(token), _code_point_to_char),
            )
            .otherwise(F.coalesce(*candidates, token))
        )

    return bind(
        text,
        lambda value: F.when(
            value.contains("&"), map_matches(value, token_pattern, decode_token)
        ).otherwise(value),
    )


def _table(names: Iterable[str]) -> Column:
    entities_json = json.dumps(
        {f"&{name}": html5[name] for name in names},
        ensure_ascii=False,
        separators=(",", ":"),
    )
    return F.from_json(F.lit(entities_json), "map<string, string>")


def _parse_code_point(entity: Column) -> Column:
    # Read at most eight significant digits: that is already out of range in either base, and cannot overflow.
    digits = F.regexp_extract(entity, "&#[xX]?0*([0-9A-Fa-f]{1,8})", 1)
    return (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("long")
    )


def _code_point_to_char(code_point: Column) -> Column:
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )
    return (
        F.when(
            ~code_point.between(1, 0x10FFFF) | code_point.between(0xD800, 0xDFFF),
            REPLACEMENT_CHAR,
        )
        .when(
            code_point.between(0x80, 0x9F),
            F.translate(character, _C1_CONTROLS, _C1_REPLACEMENTS),
        )
        .otherwise(character)
    )
