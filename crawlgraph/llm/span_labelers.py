"""Candidate PII spans and the labeling functions that vote on them.

Each entity kind has high-recall patterns that generate candidate spans. Five labelers then vote for (1) or against
(-1) a span, or abstain (0): two check its format, one looks it up in :mod:`gazetteers`, and two check its context.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlgraph.llm import gazetteers as lists

LABELERS = ("layout", "validity", "gazetteer", "cue", "setting")

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W_]+")
_NON_DIGIT = re.compile("[^0-9]")
# A span is embedded in a longer value if it is attached to a word or is part of a sequence of numbers.
_GLUED_BEFORE = re.compile(r"(?:\w[-./]?|[0-9][ ,;|\t]+)\Z")
_GLUED_AFTER = re.compile(r"[-./]?\w|[ ,;|\t]+[0-9]")

Labeler = Callable[[str], int]


class PatternMatcher:
    """Finds the leftmost non-overlapping matches of a pattern in linear time.

    ``run`` is the character class the pattern starts with. If the pattern fails at the start of a run of these
    characters, it is not retried within that run.
    """

    def __init__(self, pattern: str, run: str = "") -> None:
        self.pattern = pattern
        self._here = re.compile(pattern)
        self._later = re.compile(f"(?<![{run}])(?:{pattern})" if run else pattern)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._here.match(text, pos) or self._later.search(text, pos):
            yield match.span()
            pos = match.end()


def _abstain(value: str) -> int:
    return 0


class EntityKind(NamedTuple):
    """The patterns and labelers for one kind of entity.

    A match of ``rule`` is PII regardless of the model's prediction, unless ``validity`` votes against it. A labeler
    that checks only a necessary condition never votes in favor, since it would otherwise accept nearly everything.
    """

    name: str
    rule: PatternMatcher | None = None
    guess: PatternMatcher | None = None
    layout: Labeler = _abstain
    validity: Labeler = _abstain
    gazetteer: Labeler = _abstain


class Candidate(NamedTuple):
    """A span of code points with its index in ``KINDS``, each labeler's vote, and its hashed features."""

    start: int
    kind: int
    end: int
    by_rule: bool
    votes: list[int]
    features: list[int]


class Coverage:
    """A mask of the code points covered by a set of spans."""

    def __init__(self, spans: Iterable[Candidate] = ()) -> None:
        self._covered = bytearray()
        for span in spans:
            self.add(span)

    def add(self, span: Candidate) -> None:
        self._covered += bytes(max(span.end - len(self._covered), 0))
        self._covered[span.start : span.end] = b"\1" * (span.end - span.start)

    def overlaps(self, span: Candidate) -> bool:
        return self._covered.find(1, span.start, span.end) >= 0

    def blanked(self, text: str) -> str:
        """Mask the covered code points with newlines, which no pattern can match across."""
        runs = (run.span() for run in re.finditer(b"\0+|\1+", self._covered))
        segments = (
            "\n" * (end - start) if self._covered[start] else text[start:end]
            for start, end in runs
        )
        return "".join(segments) + text[len(self._covered) :]


def _vote(is_positive: object, is_negative: object = True) -> int:
    return 1 if is_positive else -1 if is_negative else 0


def _format_labeler(pattern: str) -> Labeler:
    return lambda value: _vote(re.fullmatch(pattern, value))


def _extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def _vote_ip_address(value: str) -> int:
    if ":" in value:
        return _vote(
            value.count("::") == 1 or value.count(":") == 7 and "::" not in value
        )
    return _vote(
        all(
            (len(octet), octet) <= (3, "255")
            for octet in (octet.lstrip("0") for octet in value.split("."))
        )
    )


def _vote_luhn(value: str) -> int:
    digits = _extract_digits(value)[::-1]
    checksum_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return _vote(12 <= len(digits) <= 19 and sum(checksum_terms) % 10 == 0)


def _vote_mod_97(value: str) -> int:
    compact = value.replace(" ", "")
    return _vote(
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _vote_randomness(value: str) -> int:
    num_transitions = len(re.findall("[A-Za-z][0-9]|[0-9][A-Za-z]", value))
    return _vote(num_transitions >= 3, num_transitions == 0)


def _vote_known_mailbox(value: str) -> int:
    mailbox, _, host = value.partition("@")
    return (
        -1
        if mailbox in lists.ROLE_MAILBOXES
        else _vote(host.partition(".")[0] in lists.MAIL_PROVIDERS, False)
    )


def _vote_known_person(value: str) -> int:
    words = value.split()
    is_known = words[0] in lists.GIVEN_NAMES or words[-1] in lists.SURNAMES
    return _vote(is_known, False) if lists.NON_PERSON_WORDS.isdisjoint(words) else -1


_LOCAL_PART = "A-Za-z0-9._%+-"
_LETTERS = "A-Za-zÀ-ÿ"
_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_NAME_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{2,}"
_DOMAIN_LABEL = "[A-Za-z0-9-]+"
_MARKED_AT = r" ?[\[({](?i:at)[\])}] ?| @ "
_SPELLED_DOT = r" ?[\[({](?i:dot)[\])}] ?| (?i:dot) "
# A bare "at" is treated as an ordinary word unless a spelled-out "dot" follows.
_OBFUSCATED_HOST = rf"(?:(?:{_MARKED_AT}){_DOMAIN_LABEL}\.|(?:{_MARKED_AT}| (?i:at) ){_DOMAIN_LABEL}(?:{_SPELLED_DOT})){_DOMAIN_LABEL}"
_US_PHONE_NUMBER = r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
_GROUPED_PHONE_NUMBER = (
    r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){1,3}"
)

KINDS = (
    EntityKind(
        "email",
        rule=PatternMatcher(
            rf"[{_LOCAL_PART}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _LOCAL_PART
        ),
        guess=PatternMatcher(
            rf"[{_LOCAL_PART}]+{_OBFUSCATED_HOST}(?:(?:\.|{_SPELLED_DOT}){_DOMAIN_LABEL})*",
            _LOCAL_PART,
        ),
        layout=lambda value: _vote(value[-2:].isalpha()),
        gazetteer=_vote_known_mailbox,
    ),
    EntityKind(
        "ip",
        rule=PatternMatcher(r"[0-9]+(?:\.[0-9]+){3}", "0-9"),
        guess=PatternMatcher("[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", "0-9A-Fa-f"),
        layout=_format_labeler(
            r"(?:(?:0|[1-9][0-9]?|[12][0-9]{2})(?:\.|\Z)){4}|[23]...:.*"
        ),
        validity=_vote_ip_address,
        gazetteer=lambda value: _vote(False, value.startswith(lists.LOCAL_NETWORKS)),
    ),
    EntityKind(
        "card",
        rule=PatternMatcher("[0-9](?:[ -]?[0-9]){11,}"),
        guess=PatternMatcher("[0-9]{13,}|[0-9]{4}(?:[ .-][0-9]{4}){3}", "0-9"),
        layout=_format_labeler(
            r"[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        ),
        validity=_vote_luhn,
        gazetteer=lambda value: _vote(value.startswith(lists.CARD_PREFIXES), False),
    ),
    EntityKind(
        "phone",
        rule=PatternMatcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        guess=PatternMatcher(f"{_US_PHONE_NUMBER}|{_GROUPED_PHONE_NUMBER}", "0-9"),
        layout=_format_labeler(r"[+0(].*|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"),
        validity=lambda value: _vote(False, not 9 <= len(_extract_digits(value)) <= 15),
        gazetteer=lambda value: _vote(value.startswith(lists.CALLING_CODES), False),
    ),
    EntityKind(
        "iban",
        guess=PatternMatcher("[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        validity=_vote_mod_97,
        gazetteer=lambda value: _vote(
            lists.IBAN_LENGTHS.get(value[:2]) == len(value.replace(" ", "")), False
        ),
    ),
    EntityKind(
        "ssn",
        guess=PatternMatcher("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        validity=_format_labeler("(?!000|666|9)...-(?!00)..-(?!0000)...."),
    ),
    EntityKind(
        "secret",
        guess=PatternMatcher("[A-Za-z0-9_-]{20,}", "A-Za-z0-9_-"),
        layout=_vote_randomness,
        gazetteer=lambda value: _vote(value.startswith(lists.KEY_PREFIXES), False),
    ),
    EntityKind(
        "address",
        guess=PatternMatcher(
            rf"[0-9]{{1,5}},?(?: rue| avenue)?(?: {_CAPITALIZED}){{2,4}}", "0-9"
        ),
        gazetteer=lambda value: _vote(not lists.STREET_WORDS.isdisjoint(value.split())),
    ),
    EntityKind(
        "birth_date",
        guess=PatternMatcher(
            "[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}",
            "0-9",
        ),
    ),
    EntityKind(
        "name",
        guess=PatternMatcher(
            rf"{_NAME_WORD}(?: [A-Z]\.)?(?: {_NAME_WORD}){{1,2}}", _LETTERS
        ),
        layout=lambda value: _vote(False, len(set(value.split())) < len(value.split())),
        gazetteer=_vote_known_person,
    ),
)


def candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield each text's candidates: the spans confirmed by rules, plus the matches found after masking those spans.

    Masking ensures that a number is still proposed when its match would extend into an adjacent confirmed span.
    Texts are pre-filtered with Arrow's much faster regex engine, so Python only scans those that contain a match.
    """
    matchers = [
        (kind_id, matcher)
        for kind_id, kind in enumerate(KINDS)
        for matcher in (kind.rule, kind.guess)
        if matcher
    ]
    match_matrix = np.column_stack(
        [pc.match_substring_regex(texts, matcher.pattern) for _, matcher in matchers]
    )
    for text, match_mask, has_match in zip(
        texts, match_matrix, match_matrix.any(axis=1)
    ):
        yield (
            _find_candidates(
                text.as_py(), [matchers[i] for i in np.flatnonzero(match_mask)]
            )
            if has_match
            else []
        )


def _find_candidates(
    text: str, matchers: list[tuple[int, PatternMatcher]]
) -> list[Candidate]:
    rules = [
        (kind_id, matcher)
        for kind_id, matcher in matchers
        if matcher is KINDS[kind_id].rule
    ]
    matches = (
        _build_candidate(text, *span, kind_id, True)
        for kind_id, matcher in rules
        for span in matcher.spans(text)
    )
    confirmed = [span for span in matches if span.by_rule]
    masked_text = Coverage(confirmed).blanked(text)
    proposed = dict.fromkeys(
        (*span, kind_id)
        for kind_id, matcher in matchers
        for span in matcher.spans(masked_text)
    )
    return confirmed + [
        _build_candidate(masked_text, *span, False) for span in proposed
    ]


def _build_candidate(
    text: str, start: int, end: int, kind_id: int, is_rule: bool
) -> Candidate:
    kind, value = KINDS[kind_id], text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    words = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
    is_embedded = _GLUED_BEFORE.search(before) or _GLUED_AFTER.match(after)
    validity = kind.validity(value)
    votes = [
        kind.layout(value),
        validity,
        kind.gazetteer(value.lower()),
        _vote(
            not lists.CONTEXT_CUES[kind.name].isdisjoint(words),
            not lists.NON_PII_CUES.isdisjoint(words),
        ),
        _vote(False, is_embedded),
    ]
    features = [
        zlib.crc32(f"{kind.name} {feature}".encode()) >> 1
        for feature in _span_features(value, before, words, after)
    ]
    return Candidate(start, kind_id, end, is_rule and validity >= 0, votes, features)


def _span_features(
    value: str, before: str, words_before: list[str], after: str
) -> Iterator[str]:
    shape = re.sub(
        "[0-9]+", "0", re.sub("[A-ZÀ-Þ]+", "A", re.sub("[a-zß-ÿ]+", "a", value))
    )
    words = _WORD.findall(value.lower())
    yield from (
        f"shape {shape}",
        f"length {len(value).bit_length()}",
        f"digits {len(_extract_digits(value))}",
    )
    yield from (
        f"first {words[:1]}",
        f"last {words[-1:]}",
        f"edges {before[-1:]} {after[:1]}",
    )
    yield from (
        f"previous {words_before[-1:]}",
        f"next {_WORD.findall(after.lower())[:1]}",
    )
    yield from (f"near {word}" for word in words_before)
