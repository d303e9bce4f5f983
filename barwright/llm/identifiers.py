"""Detection of identifiers in a single text, covering rule-validated matches and unvalidated candidates.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

_PREFILTER_PATTERN = re.compile(r"[0-9@(\[]")
_CANDIDATE_PATTERN = re.compile(
    r"""
      (?P<address> (?<![\w.%+-]) [\w.%+-]++ (?: @ | \ ?[(\[]at[)\]]\ ? )
                   [\w-]++ (?: (?: \. | \ ?[(\[]dot[)\]]\ ? ) [\w-]++ )*+ )
    | (?P<code>    (?<![\w-]) (?=[\w-]*?[0-9]) (?=[\w-]*?[A-Za-z]) [\w-]{6,}+ )
    | (?P<number>  \+? \(? [0-9] (?: [ ()./-]{0,2} [0-9] ){5,}+ )
    """,
    re.VERBOSE,
)
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 60


def mentions(text: str) -> list[dict]:
    """Return each identifier's ``start``, ``end``, ``value`` and lexical ``patterns``, plus its ``kind`` if validated.

    Unvalidated candidates are addresses with a literal or spelt-out at sign, alphanumeric codes of six or more
    characters, and numbers of six or more digits. Candidates that overlap a validated identifier are excluded.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    validated = sorted(_find_validated_identifiers(text))
    results = [
        _build_mention(text, *span, kind, "address" if kind == "email" else "number")
        for *span, kind in validated
    ]
    running_max_end = list(accumulate((end for _, end, _ in validated), max, initial=0))
    for match in _CANDIDATE_PATTERN.finditer(text):
        if running_max_end[bisect_left(validated, (match.end(),))] <= match.start():
            results.append(_build_mention(text, *match.span(), None, match.lastgroup))
    return results


def _find_validated_identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not truncated."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield email spans by scanning backwards from each domain, which avoids work on words without an at sign."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end(), "email"
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(value: str) -> bool:
    card_digits = _NON_DIGIT_PATTERN.sub("", value)
    if not 16 <= len(card_digits) <= 19:
        return False
    luhn_products = (
        int(digit) << position % 2
        for position, digit in enumerate(reversed(card_digits))
    )
    return sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", value)) <= 15


def _build_mention(
    text: str, start: int, end: int, kind: str | None, placeholder: str
) -> dict:
    """Build a mention whose patterns combine ``placeholder`` with one or two adjacent words on the same line."""
    words_before = _CONTEXT_WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2].lower()
    )
    words_after = _CONTEXT_WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    patterns = [
        " ".join(
            [
                *words_before[len(words_before) - num_before :],
                f"<{placeholder}>",
                *words_after[:num_after],
            ]
        )
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(words_before) and num_after <= len(words_after)
    ]
    return {
        "kind": kind,
        "start": start,
        "end": end,
        "value": text[start:end],
        "patterns": patterns,
    }
