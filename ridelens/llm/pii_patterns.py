"""Regex detection and validation of email addresses, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Callable


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match.group())


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match.group().split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each kind to (prefilter, pattern, validator). No valid match is possible unless the prefilter matches. The email
# and IP suffixes are optional and validated afterwards, so a long run of letters or digits is scanned only once.
_DETECTORS: dict[str, tuple[re.Pattern, re.Pattern, Callable[[re.Match], object]]] = {
    kind: (re.compile(prefilter), re.compile(pattern), validator)
    for kind, prefilter, pattern, validator in (
        (
            "email",
            "@",
            r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
            lambda match: match.group(1),
        ),
        ("ip", r"\.[0-9]", r"[0-9]+(?:(?:\.[0-9]+){3})?", _is_ip),
        ("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
        (
            "phone",
            r"\+",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(_extract_digits(match)) <= 15,
        ),
    )
}

PATTERN_KINDS = tuple(_DETECTORS)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return each detector's valid leftmost matches as ``(kind, start, end)``, sorted by start, then detector order."""
    spans = [
        (kind, *match.span())
        for kind, (prefilter, pattern, validator) in _DETECTORS.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if validator(match)
    ]
    return sorted(spans, key=lambda span: span[1])
