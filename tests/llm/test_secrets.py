"""Tests for secret detection. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import re
import string
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_sorted_rows
from trophylake.llm.secrets import (
    RANKS_FILE,
    SecretScanner,
    find_secrets,
    redact_secrets,
    secret_report,
)
from trophylake.llm.tokenizing import resolve_vocabulary_path

RANDOM_KEY = "q7ZxK2mV9bT4wRj8LpN3cYh6"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(resolve_vocabulary_path(None, RANKS_FILE).read_bytes())


def reference_pattern_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_report_spans_match_regex_reference(spark, tmp_path):
    rng = Random(5)
    fragments = [*"\"' =:\n😀é", "token=", "API_KEY", "PassWd: ", "ſecret=", "toKen="]
    fragments += ["AKIA", "0A1B2C3D", "0a1b2c3d4e5f", "abc"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (None, "token=abcdef"),
        (0, texts[0]),
        (-1, f"{random_text(rng, 300_000)} secret: abcdef"),
    ]
    documents(spark, rows, "spans n_hex").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = ",".join(reference_pattern_spans(text or ""))
        return (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    report = collect_sorted_rows(secret_report(spark, str(tmp_path)))
    pattern_rows = [
        (*row[:5], ",".join(re.findall(r"(?:assign|access|hex)[:\d]+", row[5])))
        for row in report
    ]
    assert sorted(pattern_rows, key=str) == sorted(
        (make_expected_row(*row) for row in rows), key=str
    )
    assert all(any(row[column] for row in report) for column in (1, 2, 3, 6))


def test_detects_random_base64_keys(scanner):
    rng = Random(6)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(1000)
    ]
    assert (
        sum(
            scanner.spans(f"use {key} here") == [("random", 4, 4 + len(key))]
            for key in keys
        )
        >= 970
    )


@pytest.mark.parametrize(
    ("alphabet", "least_found"),
    [
        (string.ascii_uppercase + "234567", 970),
        (string.ascii_lowercase + string.digits, 970),
        (string.ascii_letters, 970),
        (string.ascii_lowercase, 850),
        (string.ascii_uppercase, 850),
    ],
)
def test_detects_random_keys_with_few_case_changes(scanner, alphabet, least_found):
    rng = Random(6)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert (
        sum(("random", 4, 36) in scanner.spans(f"use {key} here") for key in keys)
        >= least_found
    )


@pytest.mark.parametrize(
    "text",
    [
        "AbstractSingletonProxyFactoryBean getHTTPResponseCode2XX MAX_CONNECTIONS_PER_HOST_V2",
        "Donaudampfschifffahrtsgesellschaft /usr/local/lib/python3/site-packages 12345678901234567890123",
        "NOT_STR_OR_LIST_OF_RDD HAVE_GCC_ASM_FOR_X87 _ipv4_mapped_ipv6_to_str HAVE_BROKEN_PIPE_BUF",
        f"{string.ascii_letters} {string.ascii_uppercase}234567 {'j' * 30} {'zxq' * 10}",
        "id 3f2b8c1e-9d4a-4e7b-a1c5-0f6d2e8b7a93 ------------------------------",
        "SHA256: 9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B2B0B822CD15D6C15B0F00A08",
        f'integrity="sha384-{RANDOM_KEY}" src="data:image/png;base64,{RANDOM_KEY}"',
    ],
)
def test_ignores_identifiers_and_known_digests(scanner, text):
    assert scanner.spans(text) == []


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    rows = [
        (1, f"é token={RANDOM_KEY} and {RANDOM_KEY}."),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    corpus_df = documents(spark, rows, "spans")
    redacted_df = redact_secrets(corpus_df)
    assert redacted_df.columns == corpus_df.columns
    assert collect_sorted_rows(redacted_df.drop("spans")) == [
        (1, "é [SECRET] and [SECRET]."),
        *rows[1:],
    ]
    assert find_secrets(corpus_df.limit(0)).isEmpty()
