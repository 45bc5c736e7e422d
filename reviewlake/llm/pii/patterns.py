"""PII entity types, with their regex patterns and match validators."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """An entity detected in a text. Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int


class EntityDetector(NamedTuple):
    """Detector for one entity type. `is_valid` validates regex matches, and `is_plausible` tagger predictions."""

    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    is_plausible: Callable[[str], bool]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str, fewest_digits: int = 14) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return fewest_digits <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", text)]
    return (
        len(octets) == 4
        and text.count(".") == 3
        and all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _make_matcher(pattern: str) -> Callable[[str], bool]:
    return lambda text: re.fullmatch(pattern, text, re.IGNORECASE) is not None


# All patterns run in linear time because none rescans a long run of letters or digits from every position.
# To achieve this, the email pattern also matches runs without a domain, which its validator then rejects.
ENTITY_DETECTORS = {
    "email": EntityDetector(
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda text: "@" in text,
        _make_matcher(
            r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| ?[(\[](?:dot|\.)[)\]] ?)[\w-]+)+"
        ),
    ),
    "ip": EntityDetector(
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
        lambda text: _is_ip(text)
        or _make_matcher(r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}")(text),
    ),
    "card": EntityDetector(
        re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
        _is_card,
        lambda text: _is_card(text, fewest_digits=13),
    ),
    "phone": EntityDetector(
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
        lambda text: 9 <= len(_extract_digits(text)) <= 15
        and _make_matcher(r"[+(0-9][\x20()./0-9-]+")(text),
    ),
}

# Every match of every pattern contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches for each entity type.

    Substrings of a match that fails validation are not retried.
    """
    spans = (
        Span(kind, *match.span())
        for kind, detector in ENTITY_DETECTORS.items()
        if kind != "email" or "@" in text
        for match in detector.pattern.finditer(text)
        if detector.is_valid(match[0])
    )
    return sorted(spans, key=reading_order)


def reading_order(span: Span) -> tuple[int, int]:
    """Return a sort key that orders spans by start offset, then by position in `ENTITY_DETECTORS`."""
    return span.start, list(ENTITY_DETECTORS).index(span.kind)
