"""Test the secret scanner against a naive regex scan. All credentials are fake."""

import hashlib
import re
import string
import time
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import queries, secrets
from tests.llm.support import ODD_TEXTS, documents, with_conflicting_columns

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def encode_base_n(number: int, alphabet: str, digits: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(digits))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUp" * 5
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data), re.sub("[0IOl]", "", BASE62), 111)


CHECKSUMMED_SECRETS = [
    ("github_token", make_crc32_token("ghp_")),
    ("npm_token", make_crc32_token("npm_")),
    ("wallet_key", wallet_key()),
    ("payment_card", "4111 1111 1111 1111"),
    ("payment_card", "378282246310005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "GB82WEST12345698765432"),
]
FRAGMENTS = [
    *(
        "token",
        "SECRET",
        "passWD",
        "password",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "akia",
    ),
    *(
        " ",
        "=",
        ":",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "-",
        "0123abcd",
        "ABCDEFG7",
        "deadbeef" * 2,
    ),
    *(example for _, example in CHECKSUMMED_SECRETS),
]


def naive_findings(text: str) -> list[tuple]:
    findings = [
        (
            match.start(),
            rule_index,
            rule.kind,
            match.end(),
            match.start(match.lastindex or 0),
        )
        for rule_index, rule in enumerate(secrets.RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.is_valid(match[match.lastindex or 0])
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(findings)
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_keyword_prefilter_has_no_false_negatives(text):
    assert secrets.Scanner().find(text) == naive_findings(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 Token: '0123456789abcdef'", [("assign", 2, 26), ("hex", 10, 26)]),
        ("token=secret = abcdefghijklmnop", []),
        ("api_key=elevenchars " + "f" * 15, []),
        ("xAKIA" + "Z" * 14 + " AKIA" + "Z" * 13, [("access", 1, 19)]),
    ],
)
def test_spans_use_code_point_offsets_and_short_matches_consume_input(text, spans):
    assert [finding[:3] for finding in secrets.Scanner().find(text)] == spans


@pytest.mark.parametrize(("kind", "example"), CHECKSUMMED_SECRETS)
def test_checksum_validation_rejects_false_positives(kind, example):
    scanner = secrets.Scanner()
    mistyped = example[:-1] + ("8" if example[-1] == "7" else "7")
    assert scanner.find(f"é {example}.") == [(kind, 2, 2 + len(example), 2)]
    assert scanner.find(f"é {mistyped}.") == []


def test_private_key_block_is_redacted_as_one_secret():
    block = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", "MadeUp+/" * 9, "-----END PRIVATE KEY-----"]
    )
    assert secrets.Scanner().redacted(f"a\n{block}\nb", "#") == "a\n#\nb"


@pytest.mark.parametrize("unit", ["a", "AKIA", "token=", "1111 ", "-----BEGIN "])
def test_scans_adversarial_texts_in_linear_time(unit):
    start_time = time.process_time()
    secrets.Scanner().find(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redacts_secrets_and_preserves_edge_case_texts(spark):
    text_with_secrets = (
        ODD_TEXTS[-1] + ' token = "' + "ab12" * 10 + '" and 4111111111111111'
    )
    docs = with_conflicting_columns(
        documents(spark, [*ODD_TEXTS, text_with_secrets, text_with_secrets]), "secrets"
    )
    kinds = [
        [finding.kind for finding in row.secrets]
        for row in sorted(secrets.scan(docs).collect())
    ]
    assert (
        kinds == [[]] * len(ODD_TEXTS) + [["assign", "hex", "hex", "payment_card"]] * 2
    )

    redacted = secrets.redact(docs)
    expected_text = ODD_TEXTS[-1] + ' token = "[SECRET]" and [SECRET]'
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == [
        *ODD_TEXTS,
        expected_text,
        expected_text,
    ]
    assert secrets.Scanner().find(expected_text) == []


def test_digest_covers_generic_kinds_and_spans_cover_all_kinds(spark, tmp_path):
    texts = [None, "é passwd=4111111111111111 AKIA" + "Z" * 16]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    generic_spans = ["", "assign:2:25,hex:9:25,access:26:46"]
    empty_digest, digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in generic_spans
    )
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (0, 0, 0, 0, empty_digest, ""),
        (1, 1, 1, 1, digest, "assign:2:25,hex:9:25,payment_card:9:25,access:26:46"),
    ]
