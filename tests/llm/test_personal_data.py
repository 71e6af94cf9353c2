"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

from flagfall.llm import queries
from flagfall.llm.personal_data import find_personal_data, redact_personal_data
from tests.compare import assert_rows_equal
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    read_corpus_texts,
    with_conflicting_columns,
    write_corpus,
)

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
FRAGMENTS = [
    *"@@..++--  ()_é😀\n",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2.3",
    CARD,
    "555 0100",
]


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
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


def expected_summary(doc_id, text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    digest = hashlib.sha256(
        ",".join(span[2] for span in sorted(spans)).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(span[1] == rank for span in spans) for rank in range(4)),
        digest,
    )


def detect_pii_spans(spark, texts):
    rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, row.text[s.start : s.end], s.score) for s in row.spans]
        for row in rows
    ]


def test_basic_spans_match_reference_regexes(spark, small_data, tmp_path):
    rng = Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    edge_cases = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000000000000001.2.3.4",
    ]
    rows = list(
        enumerate([*read_corpus_texts(small_data).values(), *fuzz_texts, *edge_cases])
    )
    result_df = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert_rows_equal(result_df.drop("spans"), [expected_summary(*row) for row in rows])


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        f"pay {CARD}": [("card", CARD, 0.8)],
        f"Visa: {CARD}": [("card", CARD, 1.0)],
        f"{CARD} is the order": [("card", CARD, 0.65)],
        "card 4111 1111 1111 1112": [],
        f"to {IBAN}.": [("iban", IBAN, 0.85)],
        f"IBAN {IBAN[:-1]}3": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN 000-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": [("tel", "(212) 555-0100", 0.6)],
        "recall (212) 555-0100": [],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
    }
    assert detect_pii_spans(spark, cases) == list(cases.values())


def test_detects_pii_adjacent_to_other_numbers(spark):
    card_digits = CARD.replace(" ", "")
    phone = "+1 (212) 555-0100"
    belgian_iban = "BE68 5390 0754 7034"
    cases = {
        f"card {CARD} 12/29": [("pan", CARD, 0.9)],
        f"{card_digits} {card_digits}": [("pan", card_digits, 0.6)] * 2,
        f"{phone} 10.20.30.40": [("msisdn", phone, 0.6), ("ip", "10.20.30.40", 0.7)],
        f"{phone} {card_digits}": [("msisdn", phone, 0.6), ("pan", card_digits, 0.6)],
        f"{belgian_iban} BIC ABCDBEBB": [("iban", belgian_iban, 0.85)],
        f"order {card_digits} 2024": [],
        f"{card_digits[:-1]}2 2024": [],
        " ".join(map(str, range(1900, 2100))): [],
    }
    assert detect_pii_spans(spark, cases) == list(cases.values())


def test_scales_to_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 20_000,
    ]
    assert [len(spans) for spans in detect_pii_spans(spark, texts)] == [0, 0, 1, 20_000]


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 a@b.cd\ufeff, é 10.0.0.1": "😀 <EMAIL>\ufeff, é <IP>",
        f"1.2.3.4@b.cd and {CARD}!": "<EMAIL> and <CARD>!",
        "+1 10.20.30.40@b.cd": "<PHONE>",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *enumerate(cases, 100)])
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*edge_case_rows(), *enumerate(cases.values(), 100)]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    assert find_personal_data(redacted_df).where("size(spans) = 0").count() == len(
        expected
    )
