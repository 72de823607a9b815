"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

from lexitide.llm.pii import BASE_RECOGNIZERS, detect_pii, redact_pii
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_digits = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_recognizers_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(0)
    fragments = [*"a_@.-+ ()7😀\n", "  ", "x@y.zz", "1.2.3.", "0255.", "256", "0."]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+49 30 1234567",
        " version ",
        " isbn ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)),
    ]
    detections = rows(detect_pii(create_documents_df(spark, texts), BASE_RECOGNIZERS))
    assert [[span[:3] for span in spans] for _, spans in detections] == [
        reference_pii_spans(text or "") for text in texts
    ]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "host 10.0.0.1": [("ip", 1.0)],
        "10.0.0.1": [("ip", 0.7)],
        "Version 10.0.0.1": [("ip", 0.5)],
        "ghost 10.0.0.1": [("ip", 0.7)],
        "219-09-9999 is the SSN": [("ssn", 0.65)],
        "part 219-09-9999": [],
        "SSN 666-09-9999": [],
        "call (212) 555-0100": [("local_phone", 0.65)],
        "(212) 555-0100": [],
        'token = "0a1b2c3d4e5f"': [("secret", 0.6)],
        "password: forgotten": [],
        f"dummy AKIA{'X' * 16}": [("access_key", 0.6)],
    }
    detections = rows(detect_pii(create_documents_df(spark, cases)))
    assert [
        [(span.kind, span.score) for span in spans] for _, spans in detections
    ] == list(cases.values())


def test_long_repetitive_inputs_and_many_spans_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "7" * 500_000,
        "x@" + "a." * 100_000 + "a",
        "é a@b.cc" * 30_000,
    ]
    span_stats_df = detect_pii(create_documents_df(spark, texts)).selectExpr(
        "doc_id", "size(spans)", "array_max(spans.end)"
    )
    assert rows(span_stats_df) == [
        (0, 0, None),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 200_003),
        (4, 30_000, 240_000),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "😀 a@b.cc﻿, 1.2.3.4": "😀 [EMAIL]﻿, [IP]",
        "to x@1.2.3.4.example!": "to [EMAIL]!",
        "+1.2.3.4 5678 9012.": "[PHONE].",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_df = redact_pii(
        with_conflicting_columns(create_documents_df(spark, cases))
    )
    assert rows(redacted_df) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in enumerate(cases.values())
    ]
    assert not re.search("Python|Arrow|Exchange", physical_plan(redacted_df))
