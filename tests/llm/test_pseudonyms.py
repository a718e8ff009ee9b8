"""Test pseudonymisation. All keys, card numbers, accounts and contacts are synthetic."""

import datetime
import ipaddress
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, sample_rows
from tillhouse.llm import pseudonyms, queries
from tillhouse.llm.feistel import FeistelPermutation
from tillhouse.llm.identifiers import iban_remainder, luhn_remainder

KEY = b"a key for the tests"
FORWARD = FeistelPermutation(KEY)
BACK = FeistelPermutation(KEY, step=-1)


def pseudonymise_text(text):
    return pseudonyms.rewrite_identifiers(text, FORWARD)[0]


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_feistel_permutation_is_invertible_with_no_fixed_points(size):
    outputs = [FORWARD.number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [BACK.number(output, size, "test") for output in outputs] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("value", "kind", "is_valid"),
    [
        (
            "4111 1111 1111 1111",
            "card",
            lambda pseudonym: luhn_remainder(digits(pseudonym)) == 0,
        ),
        ("378282246310005", "card", lambda pseudonym: luhn_remainder(pseudonym) == 0),
        (
            "4111111111111112",
            "account",
            lambda pseudonym: luhn_remainder(pseudonym) != 0,
        ),
        (
            "GB82 WEST 1234 5698 7654 32",
            "iban",
            lambda pseudonym: iban_remainder(pseudonym) == 1,
        ),
        (
            "DE89370400440532013000",
            "iban",
            lambda pseudonym: iban_remainder(pseudonym) == 1,
        ),
        ("123-45-6789", "ssn", lambda pseudonym: "000" < pseudonym[:3] < "900"),
        ("+1 (017) 555-0142", "phone", lambda pseudonym: pseudonym.startswith("+1 (")),
        ("+44 20 7946 0958", "phone", lambda pseudonym: pseudonym.startswith("+44")),
        ("203.0.113.27", "ipv4", ipaddress.ip_address),
        ("2024-02-29", "date", datetime.date.fromisoformat),
        (
            "29.02.2024",
            "date",
            lambda pseudonym: datetime.datetime.strptime(pseudonym, "%d.%m.%Y"),
        ),
        (
            "12/31/1999",
            "date",
            lambda pseudonym: datetime.datetime.strptime(pseudonym, "%m/%d/%Y"),
        ),
        (
            "Ana.rio7@mail.example",
            "email",
            lambda pseudonym: pseudonym.endswith("@mail.example"),
        ),
    ],
)
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind, is_valid):
    text, spans = pseudonyms.rewrite_identifiers(f"é: {value}!!", FORWARD)
    pseudonym = text[3:-2]
    assert spans == [(kind, 3, 3 + len(value))]
    assert (
        pseudonym != value and shape(pseudonym) == shape(value) and is_valid(pseudonym)
    )
    assert pseudonyms.rewrite_identifiers(pseudonym, BACK)[0] == value
    assert (
        pseudonyms.rewrite_identifiers(value, FeistelPermutation(b"another key"))[0]
        != pseudonym
    )


def test_pseudonyms_are_consistent_across_formats():
    assert digits(pseudonymise_text("4111-1111-1111-1111")) == pseudonymise_text(
        "4111111111111111"
    )
    assert (
        digits(pseudonymise_text("(415) 555-0142"))
        == pseudonymise_text("+14155550142")[2:]
    )
    assert pseudonymise_text("ANA@X.EXAMPLE").lower() == pseudonymise_text(
        "ana@x.example"
    )
    day = datetime.date.fromisoformat(pseudonymise_text("1990-03-15"))
    assert pseudonymise_text("15/03/1990") == f"{day:%d/%m/%Y}"
    assert pseudonymise_text("March 15, 1990") == f"{day:%B} {day.day}, {day.year}"
    assert pseudonymise_text("1990-03-15T10:00") == f"{day}T10:00"


def test_invalid_identifiers_are_unchanged():
    text = (
        "31/02/2020 999.1.1.1 1.2.3.4.5 01.2.3.4 000-12-3456 1700000000001 GB00WEST12345698765432"
        " version 2.0, 3.1415926535897932, sha f4111111111111111f, 12:30, @home"
    )
    assert pseudonyms.rewrite_identifiers(text, FORWARD) == (text, [])


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("0123456789 .-/+()@aÉ٣", max_size=40))
def test_text_outside_spans_is_unchanged(text):
    rewritten, spans = pseudonyms.rewrite_identifiers(text, FORWARD)
    start, end = (spans[0][1], spans[-1][2]) if spans else (len(rewritten), 0)
    assert text.startswith(rewritten[:start]) and text.endswith(rewritten[end:])


def test_handles_edge_case_rows(spark):
    long_text = "word " * 600_000 + "203.0.113.27"
    rows = [(1, None), (2, ""), (None, "203.0.113.27"), (3, long_text), (3, long_text)]
    result_df = pseudonyms.pseudonymise(documents(spark, rows), KEY).drop("spans")
    assert_rows_equal(
        result_df,
        [(id, text and pseudonymise_text(text), int(bool(text))) for id, text in rows],
    )
    assert pseudonyms.pseudonymise(documents(spark, []), KEY).isEmpty()
    # Intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert pseudonyms.pseudonymise(invalid_utf8_df, KEY).first().text == "a\ufffd"


def test_sample_identifiers_are_replaced_and_restored_with_key(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    originals = dict(sample_rows(data_dir, "documents", "doc_id", "text"))
    result_df = queries.pseudonymised_documents(spark, data_dir)
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@\w+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    for row in result_df.collect():
        identifiers = pii_pattern.findall(originals[row.doc_id])
        assert row.n_replaced == len(identifiers) and not any(
            value in row.text for value in identifiers
        )
    restored_df = pseudonyms.restore(result_df, queries.DEMO_KEY.encode())
    assert_rows_equal(restored_df.select("doc_id", "text"), originals.items())
