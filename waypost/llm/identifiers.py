"""Detect PII in a single text: matches of four fixed rules, plus other candidate identifiers."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match starts at the beginning of a character run. The lookbehind keeps the search linear on long runs.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

# Matches groups of digits, or a single token containing a digit or an @.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@])(?:\+?\(?[0-9]{1,20}(?:[ ().-]{1,2}[0-9]{1,20}){1,7}"
    r"|(?=[\w.%+-]{0,64}?[0-9@])[\w@][\w.%+@-]{0,126}\w)(?![\w@])"
)
_MIN_CANDIDATE_CHARS = 6


class Span(NamedTuple):
    """A half-open range of code points in a text."""

    kind: str | None
    start: int
    end: int


def _find_emails(text: str) -> Iterator[re.Match]:
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign and (
        match := _EMAIL_PATTERN.match(text, position)
        or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position)
    ):
        yield match
        position = match.end()


def _is_ip(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match[0])
    weighted_digits = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start and then in ``PII_KINDS`` order.

    An IPv4 address has octets up to 255, a card number 14 to 19 digits with a Luhn check digit, and an
    international phone number 10 to 15 digits. An invalid match is dropped, and its substrings are not retried.
    """
    matches_by_kind = (
        _find_emails(text),
        filter(_is_ip, _IP_PATTERN.finditer(text)),
        filter(_is_card, _CARD_PATTERN.finditer(text)),
        filter(_is_phone, _PHONE_PATTERN.finditer(text)),
    )
    spans = (
        Span(kind, *match.span())
        for kind, matches in zip(PII_KINDS, matches_by_kind)
        for match in matches
    )
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, rule_spans: list[Span]) -> Iterator[Span]:
    """Yield identifier-like spans that do not overlap ``rule_spans``, with ``kind`` set to ``None``.

    An address that the ASCII rule only partly matches, e.g. due to an accented letter, is yielded in full as an email.
    """
    starts = [span.start for span in rule_spans]
    max_end_spans = list(
        accumulate(
            rule_spans,
            lambda acc, current: max(acc, current, key=lambda span: span.end),
        )
    )
    for match in _CANDIDATE_PATTERN.finditer(text):
        n_before = bisect_left(starts, match.end())
        overlapping_span = (
            max_end_spans[n_before - 1]
            if n_before and max_end_spans[n_before - 1].end > match.start()
            else None
        )
        if overlapping_span is None and len(match[0]) >= _MIN_CANDIDATE_CHARS:
            yield Span(None, *match.span())
        elif (
            overlapping_span
            and overlapping_span.kind == "email"
            and "@" in match[0]
            and not match[0].isascii()
        ):
            yield Span("email", *match.span())
