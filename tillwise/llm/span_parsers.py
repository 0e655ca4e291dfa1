"""Deterministic parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset up to which the text has
been consumed for that PII type. It returns ``(start, end, valid)``. Anchors of the same type before ``end`` are
skipped even if the span is invalid, so substrings of a rejected number are never retried and text is not
repeatedly parsed.
"""

from ipaddress import IPv6Address
from string import ascii_letters, ascii_uppercase, digits, hexdigits

ParseResult = tuple[int, int, bool]

# Allowed characters for each part of a span.
DIGITS = frozenset(digits)
ALPHANUMERIC = frozenset(ascii_letters + digits)
MAILBOX_CHARS = ALPHANUMERIC | set("._%+-")
DOMAIN_LABEL_CHARS = ALPHANUMERIC | set("-")
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(hexdigits + ":")
USER_INFO_CHARS = ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
HANDLE_CHARS = ALPHANUMERIC | set("_")
LOGIN_CHARS = ALPHANUMERIC | set("._-")
IBAN = frozenset(ascii_uppercase + digits)
KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

# Words allowed between a keyword and its value, and words that identify a street address.
NUMBER_WORDS = ("number", "no", "nr", "id")
STREET_WORDS = frozenset(
    "street st avenue ave road rd lane ln drive dr boulevard blvd way court square "
    "rue allée chemin calle avenida plaza rua travessa straße strasse weg platz".split()
)
MAX_VALUE_LENGTH = 100


def email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, ``@``, and a domain with at least two labels."""
    start = _skip_back(text, at, MAILBOX_CHARS, floor)
    label_ends = _dotted_run_ends(text, after, DOMAIN_LABEL_CHARS, len(text))
    return (
        (start, label_ends[-1], True)
        if start < at and len(label_ends) > 1
        else (at, after, False)
    )


def ip(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    """Parse a dotted-quad IPv4 address; valid if no octet exceeds 255."""
    ends = _dotted_run_ends(text, start, DIGITS, 4)
    if len(ends) < 4:
        return start, ends[-1], False
    octets = [octet.lstrip("0") for octet in text[start : ends[-1]].split(".")]
    return (
        start,
        ends[-1],
        all(len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets),
    )


def card(text: str, start: int, _after: int, _floor: int) -> ParseResult:
    """Parse a card number: 14 to 19 digits that pass the Luhn check, optionally grouped by single spaces or hyphens."""
    end = _end_of_grouped(text, start, DIGITS, " -")
    number = text[start:end].replace(" ", "").replace("-", "")
    return start, end, 14 <= len(number) <= 19 and _passes_luhn(number)


def phone(text: str, plus: int, after: int, _floor: int) -> ParseResult:
    """Parse an international phone number: ``+`` followed by 10 to 15 digits with optional separators."""
    if text[after : after + 1] not in DIGITS:
        return plus, after, False
    end, digit_count = _scan_phone_digits(text, after)
    return plus, end, 10 <= digit_count <= 15


def local_phone(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits without a country code, after a keyword such as ``tel:``."""
    start = _value_start_after_keyword(text, cue, after)
    if start is None:
        return cue, after, False
    end, digit_count = _scan_phone_digits(text, start)
    return start, end, 7 <= digit_count <= 15


def ipv6(text: str, anchor: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Requires at least three explicit groups to avoid matching ``::`` in source code."""
    start = _skip_back(text, anchor, IPV6_CHARS, floor)
    end = _skip(text, after, IPV6_CHARS)
    candidate = text[start:end]
    try:
        IPv6Address(candidate)
    except ValueError:
        return start, end, False
    return (
        start,
        end,
        sum(map(bool, candidate.split(":"))) >= 3
        and _has_word_boundaries(text, start, end),
    )


def credentials(text: str, _scheme: int, start: int, _floor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and host."""
    end = _skip(text, start, USER_INFO_CHARS)
    return (
        (start, end, True)
        if end > start and text.startswith("@", end)
        else (start, start, False)
    )


def handle(text: str, at: int, after: int, _floor: int) -> ParseResult:
    """Parse an ``@handle`` after a word and a space. Excludes decorators, which start a line or take arguments."""
    end = _skip(text, after, HANDLE_CHARS)
    in_sentence = at > 1 and text[at - 1] == " " and not text[at - 2].isspace()
    is_call_or_dotted = (
        text.startswith("(", end)
        or len(_dotted_run_ends(text, after, HANDLE_CHARS, 2)) > 1
    )
    return (
        at,
        end,
        in_sentence
        and 3 <= end - after <= 30
        and text[after] not in DIGITS
        and not is_call_or_dotted,
    )


def login(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse a login name after a keyword such as ``username`` and a colon or equals sign."""
    start = _value_start_after_keyword(text, cue, after)
    if start is None or not {":", "="} & set(text[after:start]):
        return cue, after, False
    end = start + len(text[start : _skip(text, start, LOGIN_CHARS)].rstrip(".-"))
    return start, end, 3 <= end - start <= MAX_VALUE_LENGTH


def account(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse an account or document number after a keyword.

    A valid number has up to 40 uppercase letters, digits and separators, including at least six digits.
    """
    start = _value_start_after_keyword(text, cue, after)
    if start is None:
        return cue, after, False
    end = _end_of_grouped(text, _skip(text, start, IBAN), DIGITS, " -./")
    is_number = (
        end - start <= 40 and sum(map(DIGITS.__contains__, text[start:end])) >= 6
    )
    return start, end, is_number and _has_word_boundaries(text, start, end)


def iban(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse the longest sequence of groups after a keyword that matches the IBAN format and passes the mod-97 check."""
    start = _value_start_after_keyword(text, cue, after)
    if start is None:
        return cue, after, False
    window = text[start : start + MAX_VALUE_LENGTH]
    groups = window[: _end_of_grouped(window, 0, IBAN, " ")].split(" ")
    while groups:
        code = "".join(groups)
        if (
            15 <= len(code) <= 34
            and code[:2].isalpha()
            and code[2:4].isdigit()
            and _passes_mod_97(code)
        ):
            return start, start + len(" ".join(groups)), True
        groups.pop()
    return cue, after, False


def address(text: str, cue: int, after: int, _floor: int) -> ParseResult:
    """Parse a street address after a keyword, scanning up to six words for a house number and a street type."""
    start = _value_start_after_keyword(text, cue, after)
    if start is None:
        return cue, after, False
    position = start
    has_number = False
    has_street = False
    for token in (
        text[start : start + MAX_VALUE_LENGTH].partition("\n")[0].split(" ")[:6]
    ):
        word = token.rstrip(".,;\r")
        has_number |= word[:1] in DIGITS
        has_street |= word.lower() in STREET_WORDS or word.lower().endswith(
            ("straße", "strasse")
        )
        if has_number and has_street:
            return start, _end_of_street_name(text, position + len(word)), True
        position += len(token) + 1
    return cue, after, False


def _skip(text: str, position: int, allowed: frozenset) -> int:
    while text[position : position + 1] in allowed:
        position += 1
    return position


def _skip_back(text: str, position: int, allowed: frozenset, floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _dotted_run_ends(
    text: str, start: int, allowed: frozenset, max_segments: int
) -> list[int]:
    """Return the end offsets of up to ``max_segments`` non-empty segments separated by single dots."""
    ends = []
    while len(ends) < max_segments and (end := _skip(text, start, allowed)) > start:
        ends.append(end)
        if not text.startswith(".", end):
            break
        start = end + 1
    return ends


def _end_of_grouped(text: str, start: int, allowed: frozenset, separators: str) -> int:
    """Return the end offset of a sequence of character groups delimited by single separators."""
    end = _skip(text, start, allowed)
    while text[end + 1 : end + 2] in allowed and text[end] in separators:
        end = _skip(text, end + 1, allowed)
    return end


def _end_of_street_name(text: str, end: int) -> int:
    """Extend a street name's end offset over following capitalized words and the short particles between them."""
    position = end
    for token in text[end : end + MAX_VALUE_LENGTH].partition("\n")[0].split(" ")[1:5]:
        word = token.rstrip(".,;\r")
        if (
            text[position] != " "
            or not word.isalpha()
            or (word.islower() and len(word) > 3)
        ):
            break
        position += 1 + len(word)
        end = end if word.islower() else position
    return end


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset after a phone number's last digit, and its digit count."""
    number = text[start : _skip(text, start, PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(DIGITS.__contains__, number))


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not (start and text[start - 1].isalnum()) and not text[end : end + 1].isalnum()
    )


def _value_start_after_keyword(text: str, cue: int, after: int) -> int | None:
    """Return the start offset of the value after a keyword, or ``None`` if the keyword is part of a longer word."""
    if not _has_word_boundaries(text, cue, after):
        return None
    start = _skip(text, after, KEYWORD_SEPARATORS)
    word_end = _skip(text, start, ALPHANUMERIC)
    return (
        _skip(text, word_end, KEYWORD_SEPARATORS)
        if text[start:word_end].lower() in NUMBER_WORDS
        else start
    )


def _passes_luhn(number: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _passes_mod_97(code: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )
