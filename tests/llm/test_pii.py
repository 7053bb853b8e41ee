"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodmark.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, read_stored_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+-_ (é😀0",
    "b.c",
    "x@y.z",
    "1.2",
    ".255",
    ".256",
    "4111",
    "1111 1111 1111",
    "+49",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in value if char.isdigit()]
        luhn_digits = [
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        ]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def scan_pii_spans(text):
    (result,) = pii._scan_texts(
        0.5, pii.RECOGNIZERS, pa.array([text.encode()])
    ).to_pylist()
    return [pii.Span(**span) for span in result["pii_spans"]]


@settings(database=None, deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert [
        span[:3] for span in scan_pii_spans(text) if span.kind in REFERENCE_PATTERNS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("pay DE89 3704 0044 0532 0130 00 EUR", ["iban"]),
        ("GB82WEST12345698765432", ["iban"]),
        ("GB83WEST12345698765432", []),
        ("4111-1111-1111-1111", ["card"]),
        ("card 4111-1111-1111-1112", []),
        ("Amex card 3782 822463 10005", ["short_card"]),
        ("Amex card 3782 822463 10006", []),
        ("reference 378282246310005", []),
        ("SSN 219-09-9999", ["ssn"]),
        ("part 219-09-9999", []),
        ("call (212) 555-0147", ["local_phone"]),
        ("call about order 212-555-0147", []),
        ("call +1 (212) 555-0147", ["phone"]),
        ("from 2001:db8::7 at 12:30:45", ["ipv6"]),
        ("version 1.2.3.4, not 1.2.3.256", ["ip"]),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, kinds):
    assert [span.kind for span in scan_pii_spans(text)] == kinds


@pytest.mark.parametrize("after", ["", " 50 EUR", " 2024 10 01", " EUR", " BANK 7"])
@pytest.mark.parametrize(
    "accounts",
    [
        ["ES91 2100 0418 4502 0005 1332"],
        ["SC18 SSCB 1101 0000 0000 0000 1497 USD"],
        ["BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"],
    ],
)
def test_detects_iban_regardless_of_trailing_text(accounts, after):
    text = f"pay {' '.join(accounts)}{after}"
    assert [
        text[span.start : span.end]
        for span in scan_pii_spans(text)
        if span.kind == "iban"
    ] == accounts


def test_only_ibans_are_revalidated_without_trailing_group():
    assert (
        scan_pii_spans("4111 1111 1111 1111 5")
        == scan_pii_spans("ES92 2100 0418 4502 0005 1332 50")
        == []
    )


def test_context_raises_or_lowers_confidence_score():
    scores = [
        scan_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "see", "Client")
    ]
    assert scores == [0.25, 0.6, 0.95]


def test_scans_long_character_runs_in_linear_time():
    start = time.perf_counter()
    texts = [
        "a" * 10**6 + " a@b.c",
        "7" * 10**6 + " 1.2.3.4",
        "0" * 10**5 + ".1.2.3",
        "9" * 10**5,
    ]
    assert [len(scan_pii_spans(text + ".")) for text in texts] == [1, 1, 1, 0]
    assert time.perf_counter() - start < 20


def test_redaction_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    pii_row = (1, "😀 +4915112345678@sms.test or 10.0.0.1.")
    docs_df = documents(spark, [pii_row, *EDGE_CASE_DOCUMENTS])
    expected = sort_rows([(1, "😀 [EMAIL] or [IP]."), *EDGE_CASE_DOCUMENTS])
    assert pii.redact(docs_df).columns == docs_df.columns
    assert sort_rows(pii.redact(docs_df).select("doc_id", "text").collect()) == expected
    detected_df = pii.detect_pii(docs_df)
    assert sort_rows(detected_df.select("doc_id", "redacted").collect()) == expected
    assert detected_df.where("size(pii_spans) > 0").select(
        "pii_spans.start"
    ).collect() == [([2, 29, 2],)]
    assert pii.detect_pii(documents(spark, [])).isEmpty()


def test_personal_data_query_matches_reference(spark, medium_data):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(medium_data, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    actual = queries.personal_data(spark, medium_data).collect()
    assert sort_rows(actual) == sort_rows(expected)
