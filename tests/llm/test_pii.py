"""Tests for PII detection and redaction, using backtracking regexes as the reference.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import pyarrow.parquet as pq

from ridelake.llm.pii import find_pii, redact_pii
from ridelake.llm.queries import BASE_PII_KINDS, personal_data
from tests.llm.corpus import assert_no_python_udfs, documents, make_documents_df
from tests.support import collect_in_order, get_physical_plan, values

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(text)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, *fields: str) -> list[list[tuple]]:
    spans_per_doc = collect_in_order(find_pii(documents(spark, texts)), "spans")
    return [
        [tuple(span[field] for field in fields) for span in spans]
        for spans in spans_per_doc
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"0159..--  @@++()a_é🚲\n٣",
        "255",
        "256",
        "007",
        CARD,
        "1.2.3.4",
        "b@c.de",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.1.1.1",
        "9" * 30 + ".1.1.1",
    ]
    detected = detect_spans(spark, texts, "kind", "start", "end")
    base_spans = [
        [span for span in spans if span[0] in REFERENCE_RULES] for spans in detected
    ]
    assert base_spans == [plain_spans(text) for text in texts]
    assert {
        kind for spans in base_spans for kind, _, _ in spans
    } == REFERENCE_RULES.keys()


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        CARD: [("card", 0.75)],
        f"My VISA is {CARD}": [("card", 1.0)],
        f"{CARD} is the order": [("card", 0.55)],
        f"card {'far ' * 11}{CARD}": [("card", 0.75)],
        "card 4111 1111 1111 1112": [],
        "4111111111111111 12/29": [("card_among_numbers", 0.55)],
        f"token = '{'a1' * 20}'": [("credential", 0.6)],
        f"commit {'a1' * 20}": [],
        f"pay to {IBAN}.": [("iban", 0.85)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "SSN 123-45-6789, not 666-45-6789": [("ssn", 0.8)],
        "serial 123-45-6789": [],
        "routing number 123456780": [("routing_number", 0.6)],
        "routing number 123456781": [],
        "there were 123456780": [],
        "Téléphone: (202) 555-0143": [("local_phone", 0.6)],
        "sold 202 555 0143": [],
        "call +1 (202) 555-0143": [("phone", 1.0)],
    }
    assert (
        dict(zip(expected, detect_spans(spark, expected, "kind", "score"))) == expected
    )


def test_redacts_iban_and_card_numbers_with_trailing_text(spark):
    expected = {
        "BE68 5390 0754 7034 BIC ABCDBEBB": "<IBAN> BIC ABCDBEBB",
        "AT611904300234573201 EUR": "<IBAN> EUR",
        "ES91 2100 0418 4502 0005 1332 2020": "<IBAN> 2020",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
        f"{CARD} 12/29": "<CARD_AMONG_NUMBERS> 12/29",
        f"{CARD} 123 1/2029": "<CARD_AMONG_NUMBERS> 123 1/2029",
        "3782-822463-10005 12/29": "<CARD_AMONG_NUMBERS> 12/29",
        f"{CARD} 1111 2222": f"{CARD} 1111 2222",
    }
    redacted = collect_in_order(redact_pii(documents(spark, expected)), "text")
    assert dict(zip(expected, redacted)) == expected


def test_distinguishes_ipv6_addresses_from_timestamps_and_code(spark):
    full_address = "2001:0db8:85a3:0000:0000:8a2e:0370:7334"
    non_addresses = [
        "at 2020:10:30",
        "rows[2000::2]",
        "2001:db8::1::2",
        f"{full_address}:1",
        "2001:db8::12345",
    ]
    texts = [
        f"from {full_address}.",
        "[2001:DB8::7]:443",
        "fe80::1ff:fe23:4567:890a: down",
        *non_addresses,
    ]
    redacted = collect_in_order(redact_pii(documents(spark, texts)), "text")
    assert redacted == ["from <IPV6>.", "[<IPV6>]:443", "<IPV6>: down", *non_addresses]


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 200_000, "🚲 10.0.0.1 " * 30_000]
    *long_run_spans, email_spans, ip_spans = detect_spans(
        spark, texts, "kind", "start", "end"
    )
    assert long_run_spans == [[]] * len(long_runs)
    assert email_spans == [("email", 0, 400_003)]
    assert ip_spans == [("ip", 11 * n + 2, 11 * n + 10) for n in range(30_000)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        f"é🚲 a@b.de, {CARD};1.2.3.4 ü": "é🚲 <EMAIL>, <CARD>;<IP> ü",
        "x root@10.0.0.1.example+1 202 555 0143!": "x <EMAIL><PHONE>!",
        "+1 202 555 0143@fax.example y": "<PHONE> y",
        "version 3.1 of 2020": "version 3.1 of 2020",
        "": "",
        None: None,
    }
    docs = make_documents_df(spark, [(None, text) for text in expected] * 2)
    result = redact_pii(docs)
    assert_no_python_udfs(result)
    assert (
        "Exchange" not in get_physical_plan(result) and result.columns == docs.columns
    )
    assert collect_in_order(result, "text") == list(expected.values()) * 2
    assert (
        values(redact_pii(documents(spark, [])))
        == values(find_pii(documents(spark, [])))
        == []
    )


def test_query_span_counts_and_digests_match_reference_on_sample(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans in zip(docs["doc_id"], map(plain_spans, docs["text"])):
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    for (*actual_fields, spans), (*expected_fields, base_spans) in zip(
        values(personal_data(spark, sample)), sorted(expected), strict=True
    ):
        assert actual_fields == expected_fields and spans.startswith(base_spans)
