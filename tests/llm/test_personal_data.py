# All addresses, numbers and credentials in this file are synthetic or published examples.
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.personal_data import (
    PiiScanner,
    mask_personal_data,
    with_personal_data,
)
from marginbook.llm.queries import BASE_PII_KINDS
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_rows,
    with_conflicting_columns,
)

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@@..+- ()aé019%",
    "255",
    "256",
    "1.2.3",
    "b.org",
    "4111111111111111",
    "+1 555 0100",
]


def scan_matches(text):
    return [(kind, text[start:end]) for kind, start, end in SCANNER.spans(text)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_pii_kinds_match_reference_patterns(text):
    assert [
        s for s in SCANNER.spans(text) if s[0] in BASE_PII_KINDS
    ] == brute_force.find_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mailto:a.b+c@mail.example.com.", [("email", "a.b+c@mail.example.com")]),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("at 10.0.0.000255, not 999.1.2.3.4", [("ip", "10.0.0.000255")]),
        (
            "4111-1111 1111-1111 and 7 4111111111111111",
            [("card", "4111-1111 1111-1111"), ("adjoining_card", "4111111111111111")],
        ),
        ("2024 4111 1111 1111 1111 12 27", [("adjoining_card", "4111 1111 1111 1111")]),
        ("call +1 (202) 555-0100. ", [("phone", "+1 (202) 555-0100")]),
        (
            "+1 (202) 555-0100 10.20.30.40",
            [("ip", "10.20.30.40"), ("adjoining_phone", "+1 (202) 555-0100")],
        ),
        (
            "to jo [at] example [dot] org now",
            [("spelled_email", "jo [at] example [dot] org")],
        ),
        ("host 2001:db8::8a2e:7334.", [("ipv6", "2001:db8::8a2e:7334")]),
        ("to 12B Old Mill Road, left", [("street_address", "12B Old Mill Road")]),
        ("Tel.: (030) 555 0100", [("local_phone", "(030) 555 0100")]),
        ("ftp://jo:hunter2@localhost/x", [("url_login", "jo:hunter2")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("account no.: 12-345678", [("account", "12-345678")]),
        ("SSN 219-09-9999", [("ssn", "219-09-9999")]),
        ("to 0x" + "aB" * 20, [("wallet", "0x" + "aB" * 20)]),
        ("key AKIA" + "EXAMPLE0" * 2, [("access_key", "AKIA" + "EXAMPLE0" * 2)]),
        ('db_password = "hunter42"', [("secret", "hunter42")]),
    ],
)
def test_detects_each_pii_kind_with_exact_boundaries(text, expected):
    assert scan_matches(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45 on 2023-01-05, version 2.0.1, see https://example.com/a?b=1",
        "std::vector, Face::add, @handle, 3 + 4, on Wall Street, 2 Red Roadsters",
        "hotel 12345678, password: required., SSN 000-12-3456, IBAN GB00 WEST 1234 5698 7654 32",
        "hash 0x" + "ab" * 32,
        "row 7 4111111111111112 and 7 94111111111111111",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert scan_matches(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a@", "+1", ":", "a", "://a:", "token=", "(at)"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 50_000 + "@")
    assert time.process_time() - start_time < 5


def test_adds_spans_with_code_point_offsets_to_every_row(spark):
    texts = [*EDGE_CASE_TEXTS, "🙂 a@b.cc", "🙂 a@b.cc", "x " * 50_000 + "10.0.0.1"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts], "spans")
    )
    rows = collect_rows(with_personal_data(docs))
    assert [row["text"] for row in rows] == texts
    assert [[tuple(span.values()) for span in row["spans"]] for row in rows] == [
        brute_force.find_base_spans(text or "") for text in texts
    ]
    assert_conflicting_columns_preserved(rows)
    assert with_personal_data(documents(spark, [])).count() == 0


def test_masks_overlapping_matches_once(spark):
    docs = documents(
        spark, [(1, "write to jo@10.0.0.1 or +44 20 7946 0000!"), (2, None)]
    )
    masked = [row["text"] for row in collect_rows(mask_personal_data(docs))]
    assert masked == ["write to [EMAIL] or [PHONE]!", ""]
