"""Label lookup and decoding for the encodings of the WHATWG Encoding standard, using Python codecs.

Spark natively decodes only Unicode and ISO-8859-1, so tasks call :func:`decode_page` for other encodings.
"""

from __future__ import annotations

import codecs
import re

# When UTF-8 was guessed rather than declared, a raw byte is escaped as this noncharacter plus two hex digits.
RAW_BYTE_MARKER = "\ufdd0"

_ISO_PARTS = (2, 3, 4, 5, 6, 7, 8, 10, 13, 14, 15, 16)
_ISO_SUPERSETS = {1: "windows-1252", 9: "windows-1254", 11: "windows-874"}
_WINDOWS_CODE_PAGES = range(1250, 1259)

# Canonical encoding names mapped to Python codec names.
_SINGLE_BYTE_CODECS = {
    **{f"iso-8859-{part}": f"iso8859_{part}" for part in _ISO_PARTS},
    **{f"windows-{page}": f"cp{page}" for page in (874, *_WINDOWS_CODE_PAGES)},
    "ibm866": "cp866",
    "iso-8859-8-i": "iso8859_8",
    "koi8-r": "koi8_r",
    "koi8-u": "koi8_u",
    "macintosh": "mac_roman",
    "x-mac-cyrillic": "mac_cyrillic",
    "x-user-defined": "ascii",
}
_MULTI_BYTE_CODECS = {
    "utf-8": "utf-8",
    "utf-16be": "utf-16-be",
    "utf-16le": "utf-16-le",
    "big5": "big5hkscs",
    "euc-jp": "euc_jp",
    "euc-kr": "cp949",
    "gb18030": "gb18030",
    "gbk": "gb18030",
    "iso-2022-jp": "iso2022_jp_ext",
    "shift_jis": "cp932",
}

# Bytes that the standard decodes differently from the Python codec.
_CODEC_OVERRIDES = {
    "koi8-u": {0xAE: "\u045e", 0xBE: "\u040e"},
    "windows-1255": {0xCA: "\u05ba"},
    "x-user-defined": {byte: chr(0xF700 + byte) for byte in range(0x80, 0x100)},
}

# Invalid sequences that become one U+FFFD in the CJK codecs: a lead byte plus its trail byte, unless that is ASCII.
_BAD_SEQUENCES = {
    "big5hkscs": rb"[\x81-\xfe][\x80-\xff]",
    "cp932": rb"[\x81-\x9f\xe0-\xfc][\x80-\xff]",
    "cp949": rb"[\x81-\xfe][\x80-\xff]",
    "euc_jp": rb"\x8f[\xa1-\xfe][\x80-\xff]|[\x8e\x8f\xa1-\xfe][\x80-\xff]",
    "gb18030": rb"[\x81-\xfe](?:[\x80-\xff]|[0-9](?:[\x81-\xfe][0-9]|[\x81-\xfe]?\Z))",
}

# Labels from the standard that cannot be generated from a numbering pattern.
_ALIASES = {
    "utf-8": "utf8 unicode-1-1-utf-8 unicode11utf8 unicode20utf8 x-unicode20utf8",
    "utf-16be": "unicodefffe",
    "utf-16le": "utf-16 ucs-2 unicode unicodefeff csunicode iso-10646-ucs-2",
    "big5": "big5-hkscs cn-big5 csbig5 x-x-big5",
    "euc-jp": "x-euc-jp cseucpkdfmtjapanese",
    "euc-kr": "korean windows-949 ks_c_5601-1987 ks_c_5601-1989 ksc5601 ksc_5601 cseuckr csksc56011987 iso-ir-149",
    "gbk": "gb2312 gb_2312 gb_2312-80 x-gbk chinese csgb2312 csiso58gb231280 iso-ir-58",
    "ibm866": "866 cp866 csibm866",
    "iso-2022-jp": "csiso2022jp",
    "iso-8859-2": "iso_8859-2:1987 iso-ir-101",
    "iso-8859-3": "iso_8859-3:1988 iso-ir-109",
    "iso-8859-4": "iso_8859-4:1988 iso-ir-110",
    "iso-8859-5": "cyrillic csisolatincyrillic iso_8859-5:1988 iso-ir-144",
    "iso-8859-6": "arabic asmo-708 ecma-114 csisolatinarabic iso_8859-6:1987 iso-ir-127 "
    "iso-8859-6-e iso-8859-6-i csiso88596e csiso88596i",
    "iso-8859-7": "greek greek8 ecma-118 elot_928 sun_eu_greek csisolatingreek iso_8859-7:1987 iso-ir-126",
    "iso-8859-8": "hebrew visual csisolatinhebrew iso_8859-8:1988 iso-ir-138 iso-8859-8-e csiso88598e",
    "iso-8859-8-i": "logical csiso88598i",
    "iso-8859-10": "iso-ir-157",
    "iso-8859-15": "l9 csisolatin9",
    "koi8-r": "koi koi8 koi8_r cskoi8r",
    "koi8-u": "koi8-ru",
    "macintosh": "mac x-mac-roman csmacintosh",
    "replacement": "hz-gb-2312 iso-2022-cn iso-2022-cn-ext iso-2022-kr csiso2022kr",
    "shift_jis": "shift-jis sjis x-sjis ms932 ms_kanji windows-31j csshiftjis",
    "windows-874": "tis-620 dos-874",
    "windows-1252": "ascii us-ascii ansi_x3.4-1968 cp819 ibm819 iso_8859-1:1987 iso-ir-100",
    "windows-1254": "iso_8859-9:1989 iso-ir-148",
    "x-mac-cyrillic": "x-mac-ukrainian",
}


def get_encoding_labels() -> dict[str, str]:
    """Return a mapping from each lowercase label to its canonical encoding name."""

    def get_iso_name(part: int) -> str:
        return _ISO_SUPERSETS.get(part, f"iso-8859-{part}")

    labels = {
        name: name for name in (*_MULTI_BYTE_CODECS, *_SINGLE_BYTE_CODECS, *_ALIASES)
    }
    for part in (*range(1, 12), 13, 14, 15):
        labels |= {
            f"{prefix}{part}": get_iso_name(part)
            for prefix in ("iso-8859-", "iso8859-", "iso8859")
        }
    labels |= {f"iso_8859-{part}": get_iso_name(part) for part in (*range(1, 10), 15)}
    for latin_number, part in enumerate((1, 2, 3, 4, 9, 10), start=1):
        labels |= {
            f"{prefix}{latin_number}": get_iso_name(part)
            for prefix in ("latin", "l", "csisolatin")
        }
    labels |= {
        f"{prefix}{page}": f"windows-{page}"
        for page in _WINDOWS_CODE_PAGES
        for prefix in ("cp", "x-cp")
    }
    return labels | {
        alias: name for name, aliases in _ALIASES.items() for alias in aliases.split()
    }


def _build_single_byte_table(encoding: str) -> str:
    def decode_byte(byte: int) -> str:
        fallback = chr(byte) if byte < 0xA0 else "\ufffd"
        return bytes([byte]).decode(_SINGLE_BYTE_CODECS[encoding], "ignore") or fallback

    return "".join(
        _CODEC_OVERRIDES.get(encoding, {}).get(byte) or decode_byte(byte)
        for byte in range(256)
    )


_SINGLE_BYTE_TABLES = {
    name: _build_single_byte_table(name) for name in _SINGLE_BYTE_CODECS
}


def decode_page(body: bytes, charset: str, guessed: bool) -> str:
    """Decode a body that has no BOM. Invalid bytes become U+FFFD, or raw-byte escapes if UTF-8 was guessed."""
    if charset in _SINGLE_BYTE_TABLES:
        return codecs.charmap_decode(body, "strict", _SINGLE_BYTE_TABLES[charset])[0]
    if charset == "replacement":
        return "\ufffd" if body else ""
    if guessed:
        return re.sub(
            f"[\udc80-\udcff{RAW_BYTE_MARKER}]",
            _escape_raw_bytes,
            body.decode("utf-8", "surrogateescape"),
        )
    codec = _MULTI_BYTE_CODECS[charset]
    if codec not in _BAD_SEQUENCES:
        return body.decode(codec, "replace")
    codecs.register_error("crawlgraph", _replace_bad_sequence)
    text = body.decode(codec, "crawlgraph")
    # Python's cp932 decodes four unassigned bytes as private-use characters.
    return re.sub("[\uf8f0-\uf8f3]", "\ufffd", text) if codec == "cp932" else text


def _escape_raw_bytes(match: re.Match[str]) -> str:
    return "".join(
        f"{RAW_BYTE_MARKER}{byte:02X}"
        for byte in match[0].encode("utf-8", "surrogateescape")
    )


def _replace_bad_sequence(error: UnicodeDecodeError) -> tuple[str, int]:
    if error.encoding == "gb18030" and error.object[error.start] == 0x80:
        return "\u20ac", error.start + 1
    match = re.compile(_BAD_SEQUENCES[error.encoding]).match(error.object, error.start)
    return "\ufffd", match.end() if match else error.start + 1
