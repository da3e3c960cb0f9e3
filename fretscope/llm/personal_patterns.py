"""Detect fixed-format PII with regexes: email addresses, IP addresses, card numbers and international phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every IP address, card number and phone number falls within a single match of this pattern.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    Spans are sorted by start, then in `PATTERN_KINDS` order. Substrings of a match that fails validation are not
    retried. Runs in time linear in the length of the text.
    """
    spans = list(_find_emails(text))
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: (span.start, PATTERN_KINDS.index(span.kind)))


def is_card(number: str) -> bool:
    """Return whether `number` has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(number) if digit in string.digits]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards from its @. A left-to-right search would be quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
