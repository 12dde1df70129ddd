"""Detection of structured PII: email and IP addresses, payment card numbers and international phone numbers."""

import re

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# The email and IP patterns also consume non-matching runs, which keeps the scan linear on long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in a text."""
    return re.sub("[^0-9]", "", text)


def _is_ip(match: re.Match) -> bool:
    return bool(match[1]) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    digits = extract_digits(match[0])
    luhn_terms = (
        sum(divmod(int(digit) << (i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans with code point offsets, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without checking its
    substrings.
    """
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        spans += [
            ("ip", *match.span()) for match in _IP.finditer(text) if _is_ip(match)
        ]
        spans += [
            ("card", *match.span()) for match in _CARD.finditer(text) if _is_card(match)
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ]
    return spans
