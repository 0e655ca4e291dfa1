"""Tests for PII detection, checked against regular expressions. All names, numbers and credentials are made up."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import column_values, create_texts_df, with_conflicting_columns
from tillwise.llm.personal_data import PiiScanner, mask_pii, find_pii_spans

SCANNER = PiiScanner()


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = "@ @ . . - + + ( ) : :: a Z _ % é ٣ 😀 a.b x@y.z".split()
FRAGMENTS += "0 1 7 25 255 256 007 1.2 0.0.0 555 0000000 4111111111111111".split()


def find_spans_by_regex(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, " ", " ", "\n", "tel", "iban", "address", "account", "://"]
        )
    ).map("".join)
)
def test_base_pii_spans_equal_leftmost_regex_matches(text):
    spans = SCANNER.spans(text)
    assert [span for span in spans if span[0] in PATTERNS] == find_spans_by_regex(text)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    "text",
    ["a@b.c@d.e", "a@b.c.@d.e", "a@b@c.d", "999.1.1.1.1", "1.2.3.4.5.6.7.8", "1.2.3..4"]
    + ["1 4111111111111111", "+1+12345678901"],
)
def test_matches_do_not_overlap_and_invalid_matches_are_not_rescanned(text):
    assert SCANNER.spans(text) == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 ana@example.com.", "😀 [EMAIL]."),
        ("+1 (555) 010-0199 or 4111 1111 1111 1111", "[PHONE] or [CARD]"),
        ("root@192.0.2.1", "[EMAIL]"),
        ("Tel: (030) 555 0199.", "Tel: [LOCAL_PHONE]."),
        ("from 2001:db8::8a2e:7334, twice", "from [IPV6], twice"),
        ("ftp://ana:made-up@host/file", "ftp://[CREDENTIALS]@host/file"),
        ("thanks @ana_lopes!", "thanks [HANDLE]!"),
        ('username = "ana.lopes"', 'username = "[LOGIN]"'),
        (
            "Account no. 0012-3456-78 and SSN 000-12-3456",
            "Account no. [ACCOUNT] and SSN [ACCOUNT]",
        ),
        ("IBAN: GB82 WEST 1234 5698 7654 32 EUR", "IBAN: [IBAN] EUR"),
        ("Address: 12 Invented Hill Road, upstairs", "Address: [ADDRESS], upstairs"),
        ("adresse : 3 rue de la Fable et ailleurs", "adresse : [ADDRESS] et ailleurs"),
    ],
)
def test_masks_exact_span_of_each_pii_type(text, expected):
    assert SCANNER.mask(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "see https://example.org/licenses/2.0 at 12:30:45",
        "std::vector and a::b",
        "@property\n    @cached\ndef f(): return a @b(c)",
        "the hotel 5550199 has an account of 1848",
        "please login again and address 3 issues",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "4111111111111112 and 256.1.1.1",
    ],
)
def test_no_false_positives_on_pii_lookalikes(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "1:",
        "1 ",
        "+1",
        "a@",
        "@a.",
        "://a",
        "tel ",
        "login:",
        "iban A",
        "SSN.",
        "address ",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start = time.process_time()
    SCANNER.spans(unit * 50_000)
    assert time.process_time() - start < 5


def test_column_functions_handle_null_empty_duplicate_and_very_long_texts(spark):
    filler = "word " * 400_000
    df = with_conflicting_columns(
        create_texts_df(
            spark, [None, "", "clean", "a@b.c", "a@b.c", filler + "192.0.2.1"]
        )
    )
    email_span = {"kind": "email", "start": 0, "end": 5}
    ip_span = {"kind": "ip", "start": 2_000_000, "end": 2_000_009}
    assert column_values(df, find_pii_spans("text")) == [
        [],
        [],
        [],
        [email_span],
        [email_span],
        [ip_span],
    ]
    assert column_values(df, mask_pii("text")) == [
        None,
        "",
        "clean",
        "[EMAIL]",
        "[EMAIL]",
        filler + "[IP]",
    ]
    assert column_values(df.limit(0), mask_pii("text")) == []
