"""Detection of known-format PII in a single text, and of candidate identifiers in other formats."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits

PII_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Emails are matched outwards from the @, and numbers only from their first digit, to avoid rescanning a long run of
# letters or digits from each of its characters.
_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is a string of letters, digits and separators that contains a digit, @ or _. Digit groups may be
# separated by spaces. As with emails, it is matched outwards from the first such character.
_CANDIDATE_TAIL = re.compile(
    r"[0-9@_](?:[A-Za-z0-9@_]++|[./-]++(?=[A-Za-z0-9])|(?<=[0-9]) (?=[0-9]))*+"
)
_CANDIDATE_HEAD = ascii_letters + "./-"

_ALPHANUMERIC_RUN = re.compile("[A-Za-z0-9]+")
_CHAR_CLASS_RUN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# A random string switches between words, capitals and digits at nearly half of its positions, and a human-chosen name
# at a third or fewer. A string looks generated if its transitions reach both this share and this count.
GENERATED_SHARE_THRESHOLD = 0.4
GENERATED_FROM_CHANGES = 10

Span = tuple[str, int, int]


def find_known_spans(text: str) -> list[Span]:
    """Return the kind, start and end of each valid PII match, sorted by start and then in ``PII_KINDS`` order.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying a shorter one.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield candidate identifier spans of any length that do not overlap a known span."""
    starts = [span[1] for span in known_spans]
    max_ends = [0, *accumulate((span[2] for span in known_spans), max)]
    scan_start = 0
    for tail in _CANDIDATE_TAIL.finditer(text):
        prefix = text[scan_start : tail.start()]
        start = tail.start() - len(
            prefix[len(prefix.rstrip(_CANDIDATE_HEAD)) :].lstrip("./-")
        )
        scan_start = end = tail.end()
        if (
            _ALPHANUMERIC_RUN.search(text, start, end)
            and max_ends[bisect_left(starts, end)] <= start
        ):
            yield DISCOVERED_KIND, start, end


def shape_of(value: str) -> str:
    """Return an identifier's format signature: its separators, the character classes between them and a length bucket."""
    template = _ALPHANUMERIC_RUN.sub(
        lambda run: "9" if run[0].isdigit() else "a" if run[0].isalpha() else "x", value
    )
    return f"{template} {len(value).bit_length()}"


def looks_generated(value: str) -> bool:
    """Return whether a string is clearly random, like a key or token. Many random strings fail this check by chance."""
    transitions = len(_CHAR_CLASS_RUN.findall(value)) - len(
        _ALPHANUMERIC_RUN.findall(value)
    )
    return transitions >= max(
        GENERATED_FROM_CHANGES, GENERATED_SHARE_THRESHOLD * (len(value) - 1)
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    card_digits = [
        int(character) for character in reversed(match) if character.isdigit()
    ]
    checksum = sum(card_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[1::2]
    )
    return 14 <= len(card_digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
