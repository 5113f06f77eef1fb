"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re

# Matches every text that contains an identifier, so Arrow can filter out non-matching texts up front.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]|[0-9][ -]?[0-9][ -]?[0-9]|\+[0-9]"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalise_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalise_ip_address(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return digits if 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0 else None


def _normalise_phone_number(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 10 <= len(digits) <= 15 else None


# Maps each identifier type to its regex and a normaliser that returns None for invalid matches. To run in linear
# time, the email pattern also consumes local parts without a domain, and the IP pattern never starts mid-number.
IDENTIFIER_MATCHERS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _normalise_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _normalise_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _normalise_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalise_phone_number),
}


def find_identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """Return (type, start, end, normalised value) for the valid leftmost non-overlapping matches of each type."""
    return [
        (identifier_type, *match.span(), value)
        for identifier_type, (pattern, normalise) in IDENTIFIER_MATCHERS.items()
        for match in pattern.finditer(text)
        if (value := normalise(match[0]))
    ]
