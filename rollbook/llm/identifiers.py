"""Detect identifiers in a text: strict matches validated by format, and candidates that need context to classify."""

import re
import string
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

# Identifier kinds with a strict format, in tie-break order for spans with the same start offset.
STRICT_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so lines and texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Candidate identifiers by family: plain or obfuscated email addresses, alphanumeric codes, and six or more digits.
_CANDIDATE = re.compile(
    r"(?P<address>(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+)"
    r"|(?P<code>(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[A-Za-z0-9][A-Za-z0-9_-]{5,}+)"
    r"|(?P<number>(?<![\w+(])[+(]?[0-9](?:[ ().\-/]{0,2}+[0-9]){5,}+)"
)
_FAMILY_BY_KIND = {
    "email": "address",
    "ip": "number",
    "card": "number",
    "phone": "number",
}

# Long hex strings are as likely to be checksums as keys. They seed patterns but are not reported on format alone.
_LIKELY_SECRET = re.compile(r"[0-9a-fA-F]{32,}")

_PREFILTER_SEARCH = re.compile(PREFILTER_PATTERN).search
_CONTEXT_CHARS = 48
_WORD_AND_SEPARATOR = re.compile(r"\w+\W*")
_SEPARATOR_AND_WORD = re.compile(r"\W*\w*")


class Mention(NamedTuple):
    """One occurrence of an identifier. Offsets are in code points and ``end`` is exclusive.

    ``seed`` is the kind suggested by its format, and ``strict`` is true if the format alone confirms that kind.
    ``instance`` is a hash of the identifier, and ``patterns`` are context patterns built from the surrounding words.
    """

    start: int
    end: int
    seed: str | None
    strict: bool
    instance: int
    patterns: list[str]


def hash_identifier(identifier: str) -> int:
    return int.from_bytes(
        blake2b(identifier.encode(), digest_size=8).digest(), signed=True
    )


def mentions_in(text: str) -> Iterator[Mention]:
    """Yield all strict identifiers and any candidates that do not overlap them. Identifiers never span lines."""
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_SEARCH(line):
            for start, end, family, seed, strict in _find_identifiers(line):
                patterns = _extract_context_patterns(line, start, end, family)
                yield Mention(
                    offset + start,
                    offset + end,
                    seed,
                    strict,
                    hash_identifier(line[start:end]),
                    patterns,
                )
        offset += len(line) + 1


def _find_identifiers(line: str) -> Iterator[tuple[int, int, str, str | None, bool]]:
    masked_chars = list(line)
    for kind, start, end in _find_strict_spans(line):
        masked_chars[start:end] = "\n" * (end - start)
        yield start, end, _FAMILY_BY_KIND[kind], kind, True
    for match in _CANDIDATE.finditer("".join(masked_chars)):
        yield *match.span(), match.lastgroup, (
            "secret" if _LIKELY_SECRET.fullmatch(match[0]) else None
        ), False


def _find_strict_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    # Scanning backwards from each domain takes linear time; a single regex would retry at every letter of a long word.
    min_start = 0
    for domain in _DOMAIN.finditer(line):
        start = min_start + len(line[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + idx % 2), 10))
        for idx, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15


def _extract_context_patterns(
    line: str, start: int, end: int, family: str
) -> list[str]:
    """Build patterns combining the family with the previous word, the previous two words, and one word on each side.

    Punctuation between the words and the identifier is preserved. Neighbouring words that could be identifiers are
    masked, so patterns never contain one.
    """
    before = _WORD_AND_SEPARATOR.findall(
        _mask_context(line[max(0, start - _CONTEXT_CHARS) : start])
    )
    after = _SEPARATOR_AND_WORD.match(_mask_context(line[end : end + _CONTEXT_CHARS]))[
        0
    ]
    contexts = [
        ("".join(before[-1:]), ""),
        ("".join(before[-2:]), ""),
        ("".join(before[-1:]), after),
    ]
    contexts_with_letters = [
        (left, right) for left, right in contexts if any(map(str.isalpha, left + right))
    ]
    return sorted(
        {f"{left} <{family}> {right}".strip() for left, right in contexts_with_letters}
    )


def _mask_context(context: str) -> str:
    return " ".join(
        "_" if _PREFILTER_SEARCH(word) else word for word in context.lower().split()
    )
