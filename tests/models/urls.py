"""Plain-Python reference model for URL handling. Invalid bytes are represented in strings as lone surrogates."""

import re
from urllib.parse import quote, unquote_to_bytes

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def to_bytes(text):
    return text.encode("utf-8", "surrogateescape")


def drop_invalid_utf8(text):
    return (text if isinstance(text, bytes) else to_bytes(text)).decode(
        "utf-8", "ignore"
    )


def sanitize(url):
    return "".join(c for c in (url or "").strip(WHITESPACE) if c not in "\n\t\r\b")


def split(url):
    """Return scheme, authority, path, query and fragment; missing components are None."""
    rest, has_fragment, fragment = url.partition("#")
    rest, has_query, query = rest.partition("?")
    scheme = authority = None
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", rest):
        scheme, _, rest = rest.partition(":")
    if rest.startswith("//"):
        authority, slash, rest = rest[2:].partition("/")
        rest = slash + rest
    return (
        scheme,
        authority,
        rest,
        query if has_query else None,
        fragment if has_fragment else None,
    )


def has_invalid_escape(text):
    return any(
        not re.match("[0-9A-Fa-f]{2}", part) for part in (text or "").split("%")[1:]
    )


def is_opaque(scheme, authority, path):
    return scheme is not None and authority is None and not path.startswith("/")


def is_valid(url):
    scheme, authority, path, _, fragment = split(url)
    if any(c < " " or c == "\x7f" for c in url.partition("#")[0]) or has_invalid_escape(
        fragment
    ):
        return False
    if is_opaque(scheme, authority, path):
        return True
    if (
        has_invalid_escape(path)
        or has_invalid_escape(authority)
        or (scheme is None and ":" in path.split("/")[0])
    ):
        return False
    host = (authority or "").rpartition("@")[2]
    if " " in host or host.rfind("[") > host.rfind("]"):
        return False
    if host.startswith("["):
        return bool(re.fullmatch("(:[0-9]*)?", host.rpartition("]")[2]))
    return ":" not in host or bool(re.fullmatch("[0-9]*", host.rpartition(":")[2]))


def remove_dot_segments(path):
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output.rpartition("/")[0]
        elif path in (".", ".."):
            path = ""
        else:
            end = path.find("/", 1) if "/" in path[1:] else len(path)
            output, path = output + path[:end], path[end:]
    return output


def normalize_query(query):
    pairs = []
    for pair in (query or "").split("&"):
        if pair and not has_invalid_escape(pair):
            key, _, value = to_bytes(pair.replace("+", " ")).partition(b"=")
            pairs.append((unquote_to_bytes(key), unquote_to_bytes(value)))
    encoded = [
        drop_invalid_utf8(key) + "=" + quote(value, safe="/? ").replace(" ", "+")
        for key, value in sorted(pairs)
    ]
    query = "&".join(encoded) or query
    return "?" + query if query else ""


def build_url(scheme, authority, path, query, rooted=False):
    if not is_opaque(scheme, authority, path):
        path = remove_dot_segments(path)
        if rooted and path and not path.startswith("/"):
            path = "/" + path
        path = quote(
            unquote_to_bytes(to_bytes(path.removesuffix("/"))), safe="/:@!$&'()*+,;=[]"
        )
    scheme = scheme and scheme.lower()
    url = "" if scheme is None else "http:" if scheme == "https" else scheme + ":"
    if authority is not None:
        userinfo, separator, host = authority.rpartition("@")
        url += (
            "//"
            + userinfo
            + separator
            + host.lower().removesuffix(
                {"http": ":80", "https": ":443"}.get(scheme, "")
            )
        )
    return drop_invalid_utf8(url + path + normalize_query(query))


def normalize(url):
    return build_url(*split(url)[:4]) if is_valid(url) else None


def resolve(base_url, href):
    """Resolve an href against a base URL and return the normalized link and decoded fragment."""
    if not is_valid(href):
        return "", ""
    base_scheme, base_authority, base_path, base_query, _ = split(base_url)
    scheme, authority, path, query, fragment = split(href)
    if scheme is None:
        scheme = base_scheme
        if authority is None:
            authority = base_authority
            if not path:
                path = base_path
                query = base_query if query is None else query
            elif not path.startswith("/"):
                base_dir = (
                    "/"
                    if authority is not None and not base_path
                    else base_path[: base_path.rfind("/") + 1]
                )
                path = base_dir + path
    return build_url(scheme, authority, path, query, rooted=True), drop_invalid_utf8(
        unquote_to_bytes(to_bytes(fragment or ""))
    )


def reversed_host(url):
    return ".".join(reversed((split(url)[1] or "").rpartition("@")[2].split(".")))


def host(url):
    if not url.startswith("http://"):
        return ""
    return re.sub(r":[0-9]*\Z", "", re.split("[/?]", url[7:])[0].rpartition("@")[2])
