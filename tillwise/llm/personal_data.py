"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, URL schemes, digits and identifier keywords.
The parsers in ``span_parsers.py`` then inspect only the context around each anchor. Runtime is linear in the
length of the text, and no shuffle is needed.

Null or empty text has no spans, and text is never truncated. Rows are processed independently, so duplicates are
preserved. Both operators return a column expression and do not depend on other columns or their names.
"""

from collections import defaultdict
from string import digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm import span_parsers as parse
from tillwise.llm.tasks import map_texts

# (kind, parser, anchors) for each kind of PII. Spans with the same start offset are returned in this order.
KINDS = (
    ("email", parse.email, ["@"]),
    ("ip", parse.ip, digits),
    ("card", parse.card, digits),
    ("phone", parse.phone, ["+"]),
    (
        "local_phone",
        parse.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
    ),
    ("ipv6", parse.ipv6, ["::", *(f"{digit}:" for digit in digits)]),
    ("credentials", parse.credentials, ["://"]),
    ("handle", parse.handle, ["@"]),
    ("login", parse.login, ["username", "user name", "login"]),
    ("account", parse.account, ["account", "acct", "passport", "ssn", "cpf", "tax id"]),
    ("iban", parse.iban, ["iban"]),
    (
        "address",
        parse.address,
        ["address", "adresse", "dirección", "endereço", "lives at", "ship to"],
    ),
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_pii_spans(text: Column | str) -> Column:
    """Return an array of ``(kind, start, end)`` sorted by start, with zero-based, end-exclusive code point offsets.

    Spans of the same kind never overlap; spans of different kinds may.
    """
    scanner = PiiScanner()

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.spans, texts.to_pylist()), _SPANS_TYPE)

    return map_texts(
        find_spans, "array<struct<kind: string, start: int, end: int>>", text
    )


def mask_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    Overlapping spans share the placeholder of the first, and text without spans is returned unchanged.
    """
    scanner = PiiScanner()

    def mask_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.mask, texts.to_pylist()), pa.string())

    return F.coalesce(map_texts(mask_spans, "string", text), text)


class PiiScanner:
    """Finds and masks PII in individual texts, using an Aho-Corasick automaton over all anchors."""

    def __init__(self):
        kinds_by_anchor = defaultdict(list)
        for kind, (_, _, anchors) in enumerate(KINDS):
            for anchor in anchors:
                for case_variant in {
                    anchor,
                    anchor.capitalize(),
                    anchor.title(),
                    anchor.upper(),
                }:
                    kinds_by_anchor[case_variant].append(kind)
        self._automaton = ahocorasick.Automaton()
        for anchor, kinds in sorted(kinds_by_anchor.items()):
            self._automaton.add_word(anchor, (len(anchor), kinds))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the valid spans in a text, sorted by start and then kind."""
        matches, consumed = [], [0] * len(KINDS)
        for last_idx, (length, kinds) in self._automaton.iter(text):
            anchor_start = last_idx + 1 - length
            for kind in kinds:
                if anchor_start >= consumed[kind]:
                    start, consumed[kind], is_valid = KINDS[kind][1](
                        text, anchor_start, last_idx + 1, consumed[kind]
                    )
                    if is_valid:
                        matches.append((start, kind, consumed[kind]))
        return [(KINDS[kind][0], start, end) for start, kind, end in sorted(matches)]

    def mask(self, text: str) -> str | None:
        """Return the masked text, or ``None`` if it has no spans, to avoid sending unchanged text back to the JVM."""
        parts, position = [], 0
        for kind, start, end in self.spans(text):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None
