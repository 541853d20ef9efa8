"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, digits, URL schemes and
keywords such as "password". At each anchor, small parsers expand to the boundaries of a value and
validate it. They look back only a few characters and resume after the previous match, so the scan
runs in linear time.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.frames import map_texts

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_MAX_STREET_LENGTH = 80

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.I | re.A
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_CARD_LAYOUT = re.compile(
    r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})\b|\d++", re.A
)
_DIGIT_SEPARATOR = re.compile(r"[0-9][ -][0-9]")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]*+")
_PHONE_BEFORE_SPACE = re.compile(r"[0-9](?:[ ().-]{0,2}+[0-9]){8,14}(?= )")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}+[A-Za-z]?(?: [A-Z0-9][a-z0-9]*+){1,3}+ \Z"
)
_URL_CREDENTIALS = re.compile(r"([^\s/@:]++:[^\s/@]++)@\w")
_WALLET_ADDRESS = re.compile(r"\b0x[0-9A-Fa-f]{40}\b")
_ACCESS_KEY = re.compile(r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b")
# Optional text between a keyword and its value, as in "account no.: ".
_KEYWORD_SUFFIX = r"(?i: ?(?:number|no|nr))?[ .:#]{0,4}+"
_PHONE_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"(\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,14}+)(?![0-9])"
)
_IBAN_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}+(?: ?[0-9A-Z]{1,3}\b)?)"
)
_SSN_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"
)
_ACCOUNT_AFTER_KEYWORD = re.compile(
    _KEYWORD_SUFFIX + r"([0-9](?:[ -]?[0-9]){5,19}+)(?![0-9])"
)
_SECRET_AFTER_KEYWORD = re.compile(
    r"""["']?[ ]{0,2}[:=][ ]{0,2}["']?([^\s"',;]{6,}+)"""
)


class ParseResult(NamedTuple):
    """The span a parser matched around an anchor, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool


# Parser arguments: the text, the anchor's start and end, and the lower bound for looking back.
Parser = Callable[[str, int, int, int], ParseResult | None]


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    local_start = _expand_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    local_end = start - text.endswith(" ", 0, start)
    local_start = _expand_left(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end(), True)
        if domain and local_start < local_end
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    parts = [part.lstrip("0").zfill(3) for part in match[0].split(".")]
    are_octets = all(len(part) == 3 and part <= "255" for part in parts)
    return ParseResult(start, match.end(), len(parts) == 4 and are_octets)


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DIGIT_GROUPS.match(text, start)
    return ParseResult(start, match.end(), _is_card(match[0]))


def _parse_adjacent_card(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a standard-format card next to another number; ``_parse_card`` would merge the two."""
    if start and text[start - 1] in string.digits:
        return None
    match = _CARD_LAYOUT.match(text, start)
    is_adjacent = any(
        pos >= 0 and _DIGIT_SEPARATOR.match(text, pos)
        for pos in (start - 2, match.end() - 1)
    )
    return (
        ParseResult(*match.span(), True) if is_adjacent and _is_card(match[0]) else None
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _PHONE_NUMBER.match(text, end)
    if not match:
        return None
    number = match[0].rstrip(" ().-")
    return ParseResult(
        start, end + len(number), 9 <= len(_extract_digits(number)) <= 15
    )


def _parse_adjacent_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a phone number followed by another number that makes it too long for ``_parse_phone``."""
    match = _PHONE_BEFORE_SPACE.match(text, end)
    return match and ParseResult(
        start, match.end(), not _parse_phone(text, start, end, floor).is_valid
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    ip_start = _expand_left(text, start, floor, _IPV6_CHARS)
    ip_end = _HEX_GROUPS.match(text, end).end()
    value = text[ip_start:ip_end]
    adjacent_to_word = (
        text[max(ip_start - 1, 0) : ip_start].isalnum()
        or text[ip_end : ip_end + 1].isalnum()
    )
    # A match with fewer than three groups is more likely a scoped name in code, such as "Face::add".
    if adjacent_to_word or sum(map(bool, value.split(":"))) < 3:
        return ParseResult(ip_start, ip_end, False)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return ParseResult(ip_start, ip_end, False)
    return ParseResult(ip_start, ip_end, True)


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    return match and ParseResult(match.start(), end, not text[end : end + 1].isalpha())


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = re.sub("[ -]", "", value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(value: str) -> bool:
    """Reject plain words, so "password: hunter42" matches but "password: required." does not."""
    return not value.rstrip(".!?)").isalpha()


def _make_prefix_parser(pattern: re.Pattern) -> Parser:
    """Build a parser for values that start with their anchor."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = pattern.match(text, start)
        return match and ParseResult(*match.span(), True)

    return parse


def _make_keyword_parser(
    pattern: re.Pattern, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values that follow their anchor, skipping anchors inside a longer word."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        if start and text[start - 1 : start + 1].isalpha():
            return None
        match = pattern.match(text, end)
        return match and ParseResult(*match.span(1), validator(match[1]))

    return parse


def _case_variants(*words: str) -> set[str]:
    return {
        convert(word)
        for word in words
        for convert in (str, str.upper, str.title, str.capitalize)
    }


# Maps each PII kind to its anchors and parser. Spans are reported in this order.
_PII_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _parse_email),
    "ip": (string.digits, _parse_ipv4),
    "card": (string.digits, _parse_card),
    "phone": ("+", _parse_phone),
    "adjoining_card": (string.digits, _parse_adjacent_card),
    "adjoining_phone": ("+", _parse_adjacent_phone),
    "spelled_email": (_case_variants("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": (":", _parse_ipv6),
    "street_address": (
        ["Street", "Avenue", "Road", "Lane", "Boulevard"],
        _parse_street_address,
    ),
    "local_phone": (
        _case_variants("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(_PHONE_AFTER_KEYWORD),
    ),
    "url_login": (["://"], _make_keyword_parser(_URL_CREDENTIALS)),
    "iban": (
        _case_variants("iban"),
        _make_keyword_parser(_IBAN_AFTER_KEYWORD, _is_iban),
    ),
    "account": (
        _case_variants("account", "acct"),
        _make_keyword_parser(_ACCOUNT_AFTER_KEYWORD),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_keyword_parser(_SSN_AFTER_KEYWORD, _is_ssn),
    ),
    "wallet": (["0x"], _make_prefix_parser(_WALLET_ADDRESS)),
    "access_key": (["AKIA", "ASIA", "ghp_"], _make_prefix_parser(_ACCESS_KEY)),
    "secret": (
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(_SECRET_AFTER_KEYWORD, _is_secret),
    ),
}
PII_KINDS = tuple(_PII_DETECTORS)


class PiiScanner:
    """Reusable scanner that detects and masks PII in text."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind_index, (anchors, parse) in enumerate(_PII_DETECTORS.values()):
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind_index, parse))
        self._anchors = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parsers))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches, resume_at = [], [0] * len(PII_KINDS)
        for last_index, (length, parsers) in self._anchors.iter(text):
            start = last_index + 1 - length
            for kind, parse in parsers:
                result = start >= resume_at[kind] and parse(
                    text, start, last_index + 1, resume_at[kind]
                )
                if result:
                    resume_at[kind] = result.end
                    if result.is_valid:
                        matches.append((kind, result.start, result.end))
        return [(PII_KINDS[kind], start, end) for kind, start, end in sorted(matches)]

    def mask(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII match.

    Offsets are in code points. Spans are sorted in ``PII_KINDS`` order, then by start. Matches of
    the same kind are leftmost and non-overlapping, and a candidate that fails validation is not
    rescanned for a shorter match. Every row, including duplicates, is scanned independently and in
    full, without a shuffle. Null or empty text has no spans, and empty input returns no rows. An
    existing ``spans`` column is overwritten; all other columns are preserved.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner()
        return lambda texts: pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], SPANS_TYPE
        )

    return docs.withColumn("spans", map_texts(make_batch_fn, SPANS_TYPE))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping matches share one tag, and null text becomes an empty string. All rows and columns
    are preserved.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner()
        return lambda texts: pa.array(
            [scanner.mask(text) for text in texts.to_pylist()]
        )

    return docs.withColumn("text", map_texts(make_batch_fn, pa.string()))
