"""Validation, normalization and resolution of URLs, as JVM expressions.

Spark's ``parse_url`` and ``url_decode`` reject or alter many URLs found in real crawls (spaces in
paths, underscores in hosts, non-UTF-8 escapes), so URLs are parsed with regexes based on RFC 3986
instead. Repeated groups are possessive to avoid JVM stack overflows on very long URLs.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgraph.functions.text import (
    bind,
    find_all,
    lower_case,
    map_matches,
    replace,
    scrub_utf8,
    trim_space,
    unescape_bytes,
)

# Regex character class contents for the characters that normalization leaves unescaped. Letters are listed
# individually because Java checks a list with a single table lookup but needs a method call per range.
_UNRESERVED = ascii_letters + digits + r"._~\-"
_SUB_DELIMITERS = "!$&'()*+,;="
_PATH_SAFE = _UNRESERVED + _SUB_DELIMITERS + r"/:@\[\]"
_QUERY_VALUE_SAFE = _UNRESERVED + "/?"

_SCHEME = rf"[{ascii_letters}][{ascii_letters}{digits}+.\-]*:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*)?+"
_OPAQUE = rf"{_SCHEME}(?!/)"
_PART_END = r"(?![^/?#])"
_CONTROL = "".join(rf"\x{code:02x}" for code in (*range(0x20), 0x7F))
_BAD_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def _valid_escapes_pattern(stop_chars: str) -> str:
    """Build a regex that matches up to the first of ``stop_chars`` or an invalid percent-escape."""
    return rf"(?:[^%{stop_chars}]+|%[0-9A-Fa-f]{{2}})*+"


# Grammar used by :func:`is_url`. An authority with only unreserved characters needs no further validation.
_BRACKETED_HOST = r"\[[^/?#]*\](?::[0-9]*+)?"
_NAMED_HOST = rf"(?!\[|[^/?#]*\[[^\[\]/?#]*+{_PART_END})(?:[^/?#:]*+|[^/?#]*:[0-9]*+)"
_AUTHORITY = (
    rf"//[{_UNRESERVED}]*{_PART_END}|//(?:{_valid_escapes_pattern('/?#@')}@)*+"
    rf"(?=(?:{_BRACKETED_HOST}|{_NAMED_HOST}){_PART_END}){_valid_escapes_pattern('/?# ')}{_PART_END}"
)
_HIERARCHICAL = (
    rf"(?:{_SCHEME}|(?![^/?#:]*:))(?>{_AUTHORITY}|(?!//)){_valid_escapes_pattern('?#')}"
)
_VALID_URL = rf"\A(?=(?>[^{_CONTROL}#]*)(?![^#]))(?:{_HIERARCHICAL}|{_OPAQUE}[^?#]*+)(?:\?[^#]*)?+(?:#{_valid_escapes_pattern('')})?+\z"

# Fast path: before the query, most URLs only need the scheme replaced and a trailing slash stripped.
# A single match detects these URLs and captures the part to keep.
_PLAIN_HOST = rf"(?>[{ascii_lowercase}{digits}._\-]+)"
_PLAIN_SEGMENT = (
    rf"/(?!\.)(?:[{_UNRESERVED}{_SUB_DELIMITERS}:@]+|%(?:20|[89A-F][0-9A-F]))++"
)
_PLAIN_DOCUMENT = (
    rf"\Ahttps?(://{_PLAIN_HOST}(?::[0-9]{{4,}})?(?:{_PLAIN_SEGMENT})*+)/?(?![^?#])"
)
_PLAIN_PAIR = rf"(?>[{_UNRESERVED}]+=[{_QUERY_VALUE_SAFE}+]*)"


def sanitize_url(url: Column) -> Column:
    """Trim whitespace and remove line breaks, tabs and backspaces. Null becomes an empty string."""
    return F.regexp_replace(trim_space(F.coalesce(url, F.lit(""))), r"[\n\t\r\x08]", "")


def is_url(url: Column) -> Column:
    """Check whether a string is a valid absolute or relative URL.

    A URL is invalid if it has a control character before the fragment, an invalid percent-escape
    outside the query, a non-digit in the port, a space or unclosed bracket in the host, or no
    scheme and a colon in the first path segment.
    """
    return url.rlike(_VALID_URL)


def normalize_url(url: Column) -> Column:
    """Return the normalized URL used by the link store, or null if the URL is invalid.

    Lowercases the scheme and host and rewrites https to http. Removes default ports, dot segments, the
    fragment and one trailing slash. Sorts query parameters and normalizes percent-encoding. Not
    idempotent, because each call strips only one trailing slash.
    """
    return bind(
        url,
        lambda value: F.when(is_url(value), _normalize_parsed_url(value, rooted=False)),
    )


def url_base(url: Column) -> Column:
    """Split a page URL into a struct of the prefixes that :func:`resolve_url` prepends to each type of href."""
    document_pattern = rf"\A{_ORIGIN}[^?#]*+"
    directory = F.regexp_extract(url, rf"\A{_ORIGIN}(?:[^?#]*/)?", 0)
    return F.struct(
        F.regexp_extract(url, rf"\A{_SCHEME}", 0).alias("scheme"),
        F.regexp_extract(url, rf"\A{_ORIGIN}", 0).alias("origin"),
        F.regexp_replace(directory, rf"\A(?:{_SCHEME})?+//[^/]*+\z", "$0/").alias(
            "folder"
        ),
        F.regexp_extract(url, document_pattern, 0).alias("document"),
        F.substring_index(url, "#", 1).alias("page"),
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a valid ``href`` against a :func:`url_base` (RFC 3986, section 5.2) and normalize the result."""
    return bind(
        _join_with_base(base, href),
        lambda url: F.when(url.isNotNull(), _normalize_parsed_url(url, rooted=True)),
    )


def is_resolvable(base: Column, href: Column) -> Column:
    """Check that ``href`` is valid and :func:`resolve_url` would return a non-empty URL, without normalizing it."""

    def is_non_empty(url: Column) -> Column:
        path = bind(F.regexp_extract(url, "[^?#]*", 0), _remove_dot_segments)
        return url.rlike(rf"\A(?:{_SCHEME}|//|[^?#]*\?[^#])") | ~path.isin("", "/")

    return is_url(href) & (
        (base["origin"] != "") | bind(_join_with_base(base, href), is_non_empty)
    )


def url_fragment(url: Column) -> Column:
    """Return the percent-decoded text after the first ``#``, or an empty string if there is none."""
    fragment = F.regexp_extract(url, "(?s)#(.*)", 1)
    return F.when(url.contains("#"), scrub_utf8(unescape_bytes(fragment))).otherwise("")


def reversed_host(url: Column) -> Column:
    """Return the host with its labels in reverse order, preserving case and port."""
    host = F.regexp_extract(url, rf"\A(?:{_SCHEME})?+//(?:[^/?#@]*+@)*+([^/?#]*+)", 1)
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def url_host(url: Column) -> Column:
    """Return the host of a normalized ``http://`` URL without userinfo or port, or an empty string for other URLs."""
    return F.regexp_extract(
        url, r"\Ahttp://(?:[^/?]*@)??((?:[^/?:@]+|:(?![0-9]*+(?![^/?])))*+)(?!@)", 1
    )


def restore_percent_escapes(url: Column, escape_char: str) -> Column:
    """Replace ``escape_char`` with ``%`` in the URL components that get percent-decoded."""
    prefix_pattern = rf"\A(?:{_OPAQUE}[^?#]*+|{_ORIGIN})"
    return F.concat(
        F.regexp_extract(url, prefix_pattern, 0),
        replace(F.regexp_replace(url, prefix_pattern, ""), escape_char, "%"),
    )


def _join_with_base(base: Column, href: Column) -> Column:
    """Prepend the components of the base URL that ``href`` does not override."""
    prefix = (
        F.when(href.startswith("//"), base["scheme"])
        .when(href.startswith("/"), base["origin"])
        .when(
            href.startswith("http://")
            | href.startswith("https://")
            | href.rlike(rf"\A{_SCHEME}"),
            "",
        )
        .when(href.startswith("?"), base["document"])
        .when(href.startswith("#") | (href == ""), base["page"])
        .otherwise(base["folder"])
    )
    return F.concat(prefix, href)


def _normalize_parsed_url(url: Column, rooted: bool) -> Column:
    """Normalize a valid URL. If ``rooted`` is set, add a leading slash to a path that lacks one."""
    path = F.regexp_extract(url, rf"\A{_ORIGIN}([^?#]*)", 1)
    fallback = F.concat(
        bind(F.regexp_extract(url, rf"\A{_ORIGIN}", 0), _normalize_origin),
        F.when(url.rlike(rf"\A{_OPAQUE}"), path).otherwise(
            _normalize_path(path, rooted)
        ),
    )
    document = bind(
        F.regexp_extract(url, _PLAIN_DOCUMENT, 1),
        lambda fast_match: F.when(
            fast_match != "", F.concat(F.lit("http"), fast_match)
        ).otherwise(fallback),
    )
    query = bind(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), _normalize_query)
    return F.concat(document, F.when(url.contains("?"), query).otherwise(""))


def _normalize_origin(origin: Column) -> Column:
    """Lowercase the scheme and host, drop a default port and rewrite https to http."""

    def lowercase_unless_userinfo(part: Column) -> Column:
        return F.when(part.endswith("@"), part).otherwise(lower_case(part))

    lowercased = map_matches(
        origin, r"(?s)\A[^@]*\z|\A[^/]*//|.*@|.+", lowercase_unless_userinfo
    )
    fallback = F.regexp_replace(
        lowercased, r"(?s)\Ahttp(?:(://.*):80\z|s(://.*):443\z|s(?=:))", "http$1$2"
    )
    return F.when(
        origin.rlike(rf"\Ahttps?://{_PLAIN_HOST}\z"), replace(origin, "https:", "http:")
    ).otherwise(fallback)


def _normalize_path(path: Column, rooted: bool) -> Column:
    path = bind(path, _remove_dot_segments)
    if rooted:
        path = bind(
            path,
            lambda text: F.when(text.startswith("/"), text).otherwise(
                F.concat(F.lit("/"), text)
            ),
        )
    without_trailing_slash = F.regexp_extract(path, r"(?s)\A.*(?<!/(?!.))", 0)
    return _reescape(without_trailing_slash, _PATH_SAFE)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments (RFC 3986, section 5.2.4).

    Treats the path as a stack: a named segment pushes a level and ``..`` pops one. A named segment is
    kept if it is the last push or pop at its level, which a single sort determines. The level of the
    n-th push or pop is derived from n and its position in the path.
    """

    def resolve_segments(indexed_segments: Column) -> Column:
        def assign_levels(
            is_parent_ref: bool, level_fn: Callable[[Column, Column], Column]
        ) -> Column:
            matching = F.filter(
                indexed_segments,
                lambda segment: (segment["text"] == "/..") == is_parent_ref,
            )
            return F.transform(
                matching,
                lambda segment, n: F.struct(
                    level_fn(segment["place"], n).alias("level"), segment.alias("step")
                ),
            )

        def join_last_per_level(sorted_ops: Column) -> Column:
            last_ops = F.filter(
                sorted_ops,
                lambda op, n: ~F.get(sorted_ops, n + 1)["level"].eqNullSafe(
                    op["level"]
                ),
            )
            return F.array_join(F.array_remove(last_ops["step"]["text"], "/.."), "")

        pushes = assign_levels(False, lambda pos, n: 2 * n - pos)
        pops = assign_levels(True, lambda pos, n: pos - 2 * n - 1)
        return bind(F.sort_array(F.concat(pushes, pops)), join_last_per_level)

    terminated_path = F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/")
    segments = F.array_remove(
        find_all(
            F.regexp_replace(terminated_path, r"\A(?:\.\.?/)++", ""), "/[^/]*|[^/]+"
        ),
        "/.",
    )
    indexed_segments = F.transform(
        segments, lambda text, pos: F.struct(pos.alias("place"), text.alias("text"))
    )
    return F.when(
        path.rlike(r"\.(?<![^/]\.)\.?(?![^/])"),
        bind(indexed_segments, resolve_segments),
    ).otherwise(path)


def _reescape(text: Column, safe_chars: str) -> Column:
    """Normalize percent-encoding: write ``safe_chars`` literally and encode every other byte in uppercase hex."""

    def normalize_token(token: Column) -> Column:
        byte = F.unhex(F.substring(token, 2, 2))
        decoded = F.when(token.startswith("%"), byte.cast("string")).otherwise(token)
        return bind(
            decoded,
            lambda raw: F.when(raw.rlike(f"^[{safe_chars}]"), raw).otherwise(
                percent_encode(raw)
            ),
        )

    def percent_encode(raw: Column) -> Column:
        return F.regexp_replace(F.hex(raw), "..", "%$0")

    def reencode(value: Column) -> Column:
        reencoded = map_matches(
            value, f"[{safe_chars}]+|%..|[^%{safe_chars}]+", normalize_token
        )
        return F.when(value.rlike(rf"\A(?>[{safe_chars}]*)\z"), value).otherwise(
            reencoded
        )

    return bind(text, reencode)


def _normalize_query(query: Column) -> Column:
    """Return the query with its leading ``?`` and its parameters sorted by decoded bytes.

    Parameters with invalid percent-escapes are dropped, unless that would leave the query empty.
    """

    def parse_pair(pair: Column) -> Column:
        value = F.regexp_extract(pair, "(?s)=(.*)", 1)
        decoded = F.transform(
            F.array(F.substring_index(pair, "=", 1), value),
            lambda part: unescape_bytes(part),
        )
        return F.struct(
            decoded.alias("decoded"), _reescape(value, _QUERY_VALUE_SAFE).alias("value")
        )

    def format_pair(pair: Column) -> Column:
        return F.concat(
            pair["decoded"][0].cast("string"),
            F.lit("="),
            replace(pair["value"], "%20", "+"),
        )

    pairs = F.filter(
        find_all(replace(query, "+", " "), "[^&]+"),
        lambda pair: ~pair.rlike(_BAD_ESCAPE),
    )
    joined = scrub_utf8(
        F.array_join(
            F.transform(F.sort_array(F.transform(pairs, parse_pair)), format_pair), "&"
        )
    )
    # Fast path: plain pairs can be sorted as strings once "=" is replaced with a character that sorts first.
    sorted_plain = replace(
        F.array_join(F.sort_array(F.split(replace(query, "=", " "), "&")), "&"),
        " ",
        "=",
    )
    normalized = F.when(
        query.rlike(rf"\A{_PLAIN_PAIR}(?:&{_PLAIN_PAIR})*+\z"), sorted_plain
    ).otherwise(bind(joined, lambda text: F.when(text == "", query).otherwise(text)))
    return F.when(query == "", "").otherwise(F.concat(F.lit("?"), normalized))
