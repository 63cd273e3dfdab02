"""Pattern-based detection of personally identifiable information (PII). Each pattern runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches; it only avoids retrying at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Matches the domain first and scans backward for the local part, since a forward search is quadratic on long words.
    """
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def find_pii(text: str) -> list[tuple[str, int, int]]:
    """Return ``(type, start, end)`` for each PII match, grouped by type and then ordered by start offset.

    Matches of different types may overlap. Matching is leftmost-longest. A match that fails validation is
    discarded entirely; its substrings are not retried.
    """
    matches = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        for pii_type, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            matches += [
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return matches
